"""Recipe catalog and review jobs: staging, cleaning, profiling, leaderboards and text analysis."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import run_concurrently, materialize, spread
from tallyloom.functions.numbers import parse_decimal
from tallyloom.functions.strings import path_piece
from tallyloom.functions.tokens import tokenize_letters
from tallyloom.operators.aggregates import filter_large_groups, with_shares
from tallyloom.operators.cleaning import (
    fill_nulls_across_columns,
    keep_first,
    profile_nulls,
)
from tallyloom.operators.ordering import top_k
from tallyloom.operators.statistics import fit_gamma
from tallyloom.operators.text.terms import score_sentiment, top_terms
from tallyloom.sources import schemas
from tallyloom.sources.split_csv import read_split_csv
from tallyloom.sources.tables import StagedTable, read_table

TIME_COLUMNS = ("prep_minutes", "cook_minutes", "ready_minutes")
ACTIVE_USER_RATING_THRESHOLD = 100
VALID_YEAR_RANGE = (1970, 2022)
LEADERBOARD_SIZE = 10
TOP_TERMS = 100
MIN_HIGH_RATING = 3
# Words that are common in reviews regardless of rating.
REVIEW_STOP_WORDS = (
    "the and it this was to of for with my but recipe really much".split()
)
# Sentiment polarity score for each word.
SENTIMENT_LEXICON = {
    "great": 3,
    "love": 3,
    "perfect": 3,
    "good": 2,
    "tasty": 2,
    "fine": 1,
    "bland": -1,
    "dry": -1,
    "bad": -2,
    "soggy": -2,
    "awful": -3,
}
NEGATIONS = ("not", "never")


def is_rated() -> Column:
    """Return whether a review has a rating from 1 to 5; 0 means unrated."""
    return F.col("rating").between(1, 5)


def filter_valid_ratings(reviews: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return ``recipe_id, user_id, rating`` for rated reviews with a non-null user and a match in ``recipes``."""
    rated_reviews = reviews.where(is_rated() & F.col("user_id").isNotNull())
    return rated_reviews.join(recipes, "recipe_id", "left_semi").select(
        "recipe_id", "user_id", "rating"
    )


def clean_recipes(recipes: DataFrame) -> DataFrame:
    """Deduplicate recipes by scraped page, fill null times from adjacent columns and parse sodium as a number."""
    keyed_recipes = recipes.withColumn("page_key", path_piece("url", 5)).dropna(
        subset="page_key"
    )
    filled_recipes = fill_nulls_across_columns(
        keep_first(keyed_recipes, ["page_key"], "recipe_id"), TIME_COLUMNS
    )
    return filled_recipes.withColumn("sodium_mg", parse_decimal("sodium_mg"))


def prepare_catalog_reviews(
    spark: SparkSession, recipes_csv: str, reviews_csv: str, table_dir: str
) -> DataFrame:
    """Join the recipe and review CSVs and overwrite the staged table at ``table_dir``."""
    sources = (recipes_csv, schemas.RECIPES), (reviews_csv, schemas.REVIEWS)
    recipes, reviews = run_concurrently(
        spark, [partial(read_split_csv, spark, *source) for source in sources]
    )
    joined = recipes.select("recipe_id", "title", "publisher", "url").join(
        reviews.drop("is_made"), "recipe_id"
    )
    return StagedTable(spark, table_dir, joined.schema).replace(joined)


def recipes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog deduplicated by page, with missing times filled and invalid sodium values set to null."""
    recipes = read_table(spark, data_dir, "recipes").withColumnRenamed("title", "name")
    columns = ["recipe_id", "name", *TIME_COLUMNS, "servings", "sodium_mg"]
    return clean_recipes(recipes.select("url", *columns)).select("page_key", *columns)


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of catalog recipes from users with more than 100 such ratings."""
    ratings = filter_valid_ratings(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "recipes")
    )
    return filter_large_groups(ratings, "user_id", ACTIVE_USER_RATING_THRESHOLD)


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values for every column of the recipes and reviews tables."""
    recipes, reviews = (
        profile_nulls(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("recipes", "reviews")
    )
    return recipes.unionByName(reviews)


def review_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and percentages by rating and by recipe publication year."""
    year = F.when(
        F.col("publication_year").rlike(r"\A[0-9]{4}\z"),
        F.col("publication_year").try_cast("int"),
    )
    dated_recipes = read_table(spark, data_dir, "recipes").where(
        year.between(*VALID_YEAR_RANGE)
    )
    counts = (
        read_table(spark, data_dir, "reviews")
        .groupBy("recipe_id", "rating")
        .count()
        .join(
            dated_recipes.select("recipe_id", year.alias("publication_year")),
            "recipe_id",
            "left",
        )
        .unpivot("count", ["rating", "publication_year"], "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .agg(F.sum("count").alias("n"))
    )
    return (
        with_shares(counts, "n", ["attribute"])
        .withColumn("percent", 100 * F.col("share"))
        .drop("share")
    )


def rating_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten titles and publishers by text review count and by mean rating, and recipes by rating count."""
    rating = F.when(is_rated(), F.col("rating"))
    per_recipe = materialize(
        read_table(spark, data_dir, "reviews")
        .groupBy("recipe_id")
        .agg(
            F.count("review_text").alias("n_texts"),
            F.count(rating).alias("n_ratings"),
            F.sum(rating).alias("stars"),
        )
        .join(
            read_table(spark, data_dir, "recipes").select(
                "recipe_id", "title", "publisher"
            ),
            "recipe_id",
        )
    )
    per_label = (
        per_recipe.unpivot(
            ["n_texts", "n_ratings", "stars"],
            ["title", "publisher"],
            "grouping",
            "label",
        )
        .groupBy("grouping", "label")
        .agg(
            F.sum("n_texts").alias("texts"),
            F.try_divide(F.sum("stars"), F.sum("n_ratings")).alias("rating"),
        )
        .unpivot(["grouping", "label"], ["texts", "rating"], "measure", "score")
        .where(F.col("label").isNotNull() & (F.col("score") > 0))
        .withColumn("board", F.concat_ws("_", "grouping", "measure"))
    )
    most_rated = top_k(
        per_recipe.where(F.col("n_ratings") > 0),
        LEADERBOARD_SIZE,
        [F.desc("n_ratings"), F.desc("stars"), "recipe_id"],
    ).select(
        F.lit("recipe_ratings"),
        "rank",
        F.col("recipe_id").cast("string"),
        F.col("n_ratings").cast("double"),
    )
    top_labels = top_k(
        per_label, LEADERBOARD_SIZE, [F.desc("score"), "label"], ["board"]
    )
    return top_labels.select("board", "rank", "label", "score").union(most_rated)


def rating_gamma_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gamma distribution to the ratings of catalog recipes by maximum likelihood, overall and per publisher."""
    per_recipe = (
        read_table(spark, data_dir, "reviews")
        .where(is_rated())
        .groupBy("recipe_id", "rating")
        .count()
    )
    with_publisher = per_recipe.join(
        read_table(spark, data_dir, "recipes").select("recipe_id", "publisher"),
        "recipe_id",
    )
    scopes = F.stack(
        F.lit(2), F.lit("all"), F.lit(""), F.lit("publisher"), "publisher"
    ).alias("scope", "publisher")
    grouped = (
        with_publisher.select(scopes, "rating", "count")
        .dropna()
        .groupBy("scope", "publisher", "rating")
    )
    return fit_gamma(
        materialize(grouped.agg(F.sum("count").alias("count"))),
        "rating",
        "count",
        ["scope", "publisher"],
    )


def recipe_sodium_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten recipes by highest total sodium, and by highest and lowest sodium per serving."""
    recipes = read_table(spark, data_dir, "recipes")
    sodium = parse_decimal("sodium_mg")
    per_serving = F.when(F.col("servings") > 0, sodium / F.col("servings"))
    metrics = {
        "highest": sodium,
        "highest_per_serving": per_serving,
        "lowest_per_serving": per_serving,
    }
    entries = recipes.withColumns(metrics).unpivot(
        ["recipe_id", "title"], list(metrics), "board", "value"
    )
    sort_key = F.round("value", 9) * F.when(
        F.col("board").startswith("highest"), -1
    ).otherwise(1)
    ranked = top_k(
        entries.dropna(subset="value"),
        LEADERBOARD_SIZE,
        [sort_key, "recipe_id"],
        ["board"],
    )
    return ranked.select("board", "rank", "recipe_id", "title", "value")


def review_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms in each rating band (low and high), excluding stop words."""
    text_reviews = read_table(spark, data_dir, "reviews").where(
        is_rated() & F.col("review_text").isNotNull()
    )
    band = F.when(F.col("rating") >= MIN_HIGH_RATING, "high").otherwise("low")
    terms = spread(text_reviews).select(
        band.alias("band"), F.explode(tokenize_letters("review_text")).alias("term")
    )
    filtered_terms = terms.where(
        (F.length("term") > 1) & ~F.col("term").isin(REVIEW_STOP_WORDS)
    )
    return top_terms(filtered_terms, TOP_TERMS, ["band"], F.lit(1))


def review_sentiment(
    spark: SparkSession, data_dir: str, lexicon: Mapping[str, float] = SENTIMENT_LEXICON
) -> DataFrame:
    """Compute negative, neutral and positive sentiment scores for each review's text."""
    reviews = spread(
        read_table(spark, data_dir, "reviews").select("review_id", "review_text")
    )
    return score_sentiment(reviews, "review_text", lexicon, NEGATIONS)
