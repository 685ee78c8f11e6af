"""Staging and time-series aggregation of user activity: recipes cooked, recipes saved and venue check-ins."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.execution import materialize, spread
from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.dates import month_start, offset_stamp_time, weekday_name
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import top_k
from tallyloom.operators.timeseries import resample, seasonal_profile
from tallyloom.plans.catalog import is_rated
from tallyloom.plans.venues import get_recent_checkins
from tallyloom.sources import schemas
from tallyloom.sources.files import read_json_lines
from tallyloom.sources.named_tables import BucketLayout, NamedTable, choose_bucket_count
from tallyloom.sources.tables import JobOutputs, StagedTable, query_tables, read_table

# Reporting days use a fixed UTC offset, with no daylight saving adjustment.
REPORTING_OFFSET = timedelta(hours=-5)
FIRST_DAY = date(2014, 1, 1)
CROSS_TAB_YEARS = range(2014, 2018)
TREND_KEYWORD = "romantic"
PEAK_DAYS = 10
TOP_TITLES = 5
REVIEWS_TABLE = "staged_reviews"
RECIPES_TABLE = "staged_recipes"
SETTLED_TABLE = "settled_reviews"
CORRECTED_YEAR = 2017
MONTHLY_PUBLISHER_REPORT = f"""
WITH active AS (
    SELECT coalesce(publisher, '') AS publisher, added_month, count(*) AS n_rows,
           count(DISTINCT if(is_made = 1, added_at, NULL)) AS n_made_moments,
           avg(if(rating BETWEEN 1 AND 5, rating, NULL)) AS mean_rating
    FROM reviews LEFT JOIN recipes USING (recipe_id)
    WHERE added_month >= DATE '{FIRST_DAY}'
    GROUP BY 1, 2
), reaching AS (
    SELECT *, add_months(lead(added_month) OVER (PARTITION BY publisher ORDER BY added_month), -1) AS until
    FROM active
)
SELECT publisher, month, if(month = added_month, n_rows, 0) AS n_rows,
       if(month = added_month, n_made_moments, 0) AS n_made_moments,
       if(month = added_month, mean_rating, NULL) AS mean_rating
FROM reaching LATERAL VIEW explode(sequence(added_month, coalesce(until, added_month), INTERVAL 1 MONTH)) AS month
"""


def added_at() -> Column:
    """Parse ``date_added`` as a local timestamp at the reporting offset, or null if it is malformed."""
    return offset_stamp_time("date_added", REPORTING_OFFSET)


def is_made() -> Column:
    """Return whether the user cooked the recipe rather than only saving it."""
    return F.col("is_made") == 1


def _parse_reviews(reviews: DataFrame) -> DataFrame:
    return (
        reviews.withColumn("added_at", added_at())
        .withColumns(
            {
                "added_month": month_start("added_at"),
                "added_weekday": weekday_name("added_at"),
            }
        )
        .drop("review_text", "date_added")
    )


def stage_reviews(spark: SparkSession, source_dir: str, table_dir: str) -> DataFrame:
    """Stage interactions from JSON Lines files, dropping the review text, unless the table already exists."""
    parsed_reviews = _parse_reviews(read_json_lines(spark, source_dir, schemas.REVIEWS))
    return StagedTable(spark, table_dir, parsed_reviews.schema).create(parsed_reviews)


def query_staged_tables(
    spark: SparkSession, staging_dir: str, statement: str
) -> DataFrame:
    """Run a SQL query against only the tables in ``staging_dir``, using their directory names as table names."""
    return query_tables(spark, staging_dir, statement)


def staged_tables_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage reviews and recipes if not already staged, and report gap-filled monthly activity per publisher."""
    outputs = JobOutputs(spark, output_dir, "staging")
    outputs.save_once(
        "reviews", _parse_reviews(spread(read_table(spark, data_dir, "reviews")))
    )
    outputs.save_once("recipes", read_table(spark, data_dir, "recipes"))
    return query_staged_tables(spark, outputs.folder, MONTHLY_PUBLISHER_REPORT)


def create_bucketed_tables(
    reviews: DataFrame, recipes: DataFrame, outputs: JobOutputs
) -> tuple[NamedTable, NamedTable]:
    """Save recipes and month-partitioned parsed reviews as tables bucketed by ``recipe_id`` for shuffle-free joins."""
    reviews_table, recipes_table = (
        NamedTable(outputs.spark, name) for name in (REVIEWS_TABLE, RECIPES_TABLE)
    )
    parsed_reviews = _parse_reviews(spread(reviews))
    n_buckets = choose_bucket_count(reviews)
    reviews_table.replace(
        parsed_reviews,
        BucketLayout("recipe_id", n_buckets, "added_month"),
        outputs.path(REVIEWS_TABLE),
    )
    recipes_table.replace(
        recipes, BucketLayout("recipe_id", n_buckets), outputs.path(RECIPES_TABLE)
    )
    return reviews_table, recipes_table


def overwrite_month_partitions(
    spark: SparkSession, table_name: str, batch_path: str
) -> DataFrame:
    """Overwrite the table's month partitions that appear in a Parquet batch and return their new row counts."""
    table = NamedTable(spark, table_name)
    months = table.replace_partitions(spark.read.parquet(batch_path))
    month_col = F.col(table.layout().partition)
    return (
        table.read()
        .where(month_col.cast("string").isin(months))
        .groupBy(month_col)
        .agg(F.count("*").alias("n_rows"))
    )


def staged_months_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create bucketed review and recipe tables, drop duplicate and unrated reviews from 2017, and join the tables."""
    sources = (read_table(spark, data_dir, name) for name in ("reviews", "recipes"))
    reviews, recipes = create_bucketed_tables(
        *sources, JobOutputs(spark, output_dir, "named_tables")
    )
    reviews.replace_partitions(
        reviews.read()
        .where((F.year("added_month") == CORRECTED_YEAR) & is_rated())
        .distinct()
    )
    return reviews.join(recipes, "left").select(
        "review_id",
        "user_id",
        "recipe_id",
        "rating",
        "is_made",
        "added_at",
        "added_month",
        "title",
        "publisher",
    )


def staged_rows_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a reviews table, deduplicate IDs repeated in 2017 by upsert, and delete 2017 rows with a null user.

    For each duplicate ID, the latest row across all years is kept. Ties are broken by the highest values in the
    other columns, with nulls sorting lowest. Only month partitions that gain or lose a row are rewritten.
    """
    source = read_table(spark, data_dir, "reviews")
    reviews = NamedTable(spark, SETTLED_TABLE)
    layout = BucketLayout("recipe_id", choose_bucket_count(source), "added_month")
    reviews.replace(
        _parse_reviews(spread(source)),
        layout,
        JobOutputs(spark, output_dir, "named_tables").path(SETTLED_TABLE),
    )

    in_corrected_year = F.year("added_month") == CORRECTED_YEAR
    duplicate_ids = (
        reviews.read()
        .where(in_corrected_year)
        .groupBy("review_id")
        .count()
        .where("count > 1")
    )
    row = F.struct(
        "added_at",
        "rating",
        "is_made",
        "user_id",
        "recipe_id",
        "added_month",
        "added_weekday",
    )
    latest_rows = (
        reviews.read()
        .join(duplicate_ids, "review_id", "left_semi")
        .groupBy("review_id")
        .agg(F.max(row).alias("row"))
    )
    reviews.upsert(latest_rows.select("review_id", "row.*"), ["review_id"])
    reviews.delete(in_corrected_year & F.isnull("user_id"))
    return reviews.read().select(
        "review_id",
        "user_id",
        "recipe_id",
        "rating",
        "is_made",
        "added_at",
        "added_month",
    )


def _read_recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the interactions on or after ``FIRST_DAY`` and add a ``day`` column."""
    day = evaluate_once(F.to_date(added_at()))
    return (
        spread(read_table(spark, data_dir, "reviews"))
        .withColumn("day", day)
        .where(F.col("day") >= FIRST_DAY)
    )


def _count_made_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_recent_reviews(spark, data_dir)
        .where(is_made())
        .groupBy("day")
        .agg(F.count("*").alias("n_made"))
    )


def activity_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of cooked recipes by calendar month and by weekday, counting empty periods as zero."""
    return seasonal_profile(
        materialize(_count_made_per_day(spark, data_dir)), "day", "n_made"
    )


def activity_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the most cooked recipes, flagging the top-ranked day of each year."""
    peaks = top_k(
        _count_made_per_day(spark, data_dir), PEAK_DAYS, [F.desc("n_made"), "day"]
    )
    is_year_peak = F.col("rank") == F.min("rank").over(
        Window.partitionBy(F.year("day"))
    )
    return peaks.select("rank", "day", "n_made", is_year_peak.alias("is_year_peak"))


def activity_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly interactions for video vs. no video and cooked vs. only saved, with each pair's difference."""
    video_flags = read_table(spark, data_dir, "recipes").select(
        "recipe_id", "has_video"
    )

    def compare_counts(
        name: str, condition: Column, other_name: str, other_condition: Column
    ) -> list[Column]:
        n_matching = F.count_if(condition)
        n_other = F.count_if(other_condition)
        gap = n_other - n_matching
        return [
            n_matching.alias(f"n_{name}"),
            n_other.alias(f"n_{other_name}"),
            gap.alias(f"{name}_gap"),
        ]

    return (
        _read_recent_reviews(spark, data_dir)
        .join(video_flags, "recipe_id", "left")
        .groupBy(month_start("day").alias("month"))
        .agg(
            *compare_counts(
                "video",
                F.col("has_video") == "true",
                "no_video",
                F.col("has_video") == "false",
            ),
            *compare_counts("made", is_made(), "not_made", F.col("is_made") == 0),
        )
    )


def activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and mean of the number of recipes cooked per user."""
    made_reviews = _read_recent_reviews(spark, data_dir).where(
        is_made() & F.col("user_id").isNotNull()
    )
    per_user = made_reviews.groupBy("user_id").agg(F.count("*").alias("n_made"))
    histogram = materialize(
        per_user.groupBy("n_made").agg(F.count("*").alias("n_users"))
    )
    mean = F.sum(F.col("n_made") * F.col("n_users")) / F.sum("n_users")
    return join_group_summary(histogram, histogram.agg(mean.alias("mean_per_user")))


def popular_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per title and year, add totals and flag the five most popular titles."""
    titles = (
        read_table(spark, data_dir, "recipes").select("recipe_id", "title").dropna()
    )
    per_recipe = (
        _read_recent_reviews(spark, data_dir)
        .groupBy("recipe_id", F.year("day").alias("year"))
        .count()
    )
    yearly_counts = [
        F.sum(F.col("count") * (F.col("year") == year).cast("int")).alias(f"n_{year}")
        for year in CROSS_TAB_YEARS
    ]
    total = F.sum("count").alias("total")
    crosstab = materialize(
        per_recipe.join(titles, "recipe_id").groupBy("title").agg(*yearly_counts, total)
    )
    top_titles = (
        crosstab.orderBy(F.desc("total"), "title")
        .limit(TOP_TITLES)
        .agg(F.collect_list("title"))
    )
    return crosstab.withColumn(
        "is_top5", F.array_contains(top_titles.scalar(), F.col("title"))
    )


def keyword_trend_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align monthly counts of cooked recipes, reviews mentioning "romantic" and venue check-ins.

    Each series is gap-filled only within its own date range.
    """
    has_keyword = F.lower("review_text").contains(TREND_KEYWORD)
    daily_reviews = materialize(
        _read_recent_reviews(spark, data_dir)
        .groupBy("day")
        .agg(
            F.count_if(is_made()).alias("n_made"),
            F.count_if(has_keyword).alias("n_romantic"),
        )
    )
    checkins = get_recent_checkins(read_table(spark, data_dir, "venues"))
    sources = {
        "n_made": daily_reviews,
        "n_romantic": daily_reviews,
        "n_checkins": checkins,
    }
    monthly_series = [
        resample(df.where(F.col(name) > 0), "day", name, "month")
        for name, df in sources.items()
    ]
    return reduce(lambda left, right: left.join(right, "month", "full"), monthly_series)
