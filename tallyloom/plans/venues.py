"""Venues: flattening nested details, check-in statistics and spatial joins to areas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import materialize, spread
from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.dates import iso_time
from tallyloom.functions.strings import like_any
from tallyloom.operators.aggregates import quantiles
from tallyloom.operators.cleaning import flatten_json
from tallyloom.operators.ordering import with_row_number
from tallyloom.operators.spatial import points_in_polygons
from tallyloom.operators.timeseries import resample
from tallyloom.sources import schemas
from tallyloom.sources.tables import JobOutputs, read_table

CHECKINS_AFTER = "2014-01-01 00:00:00"
RATES_AS_OF = date(2023, 3, 1)
DAYS_PER_YEAR = 365
CHAIN_PROVINCE = "Capital District"
# LIKE patterns matching the spelling variants of each chain's name.
CHAINS = {"pellibun": ("Pel%ibun%", "pel%ibun%"), "orkavel": ("Or%avel%", "or%avel%")}


def explode_checkin_times(venues: DataFrame) -> DataFrame:
    """Explode the check-in lists into ``venue_id, city, time`` rows; ``time`` is null if it cannot be parsed."""
    exploded = spread(venues).select(
        "venue_id", "city", F.explode(F.split("checkins", ",")).alias("entry")
    )
    return exploded.fillna({"city": ""}).select(
        "venue_id", "city", evaluate_once(iso_time(F.trim("entry"))).alias("time")
    )


def get_recent_checkins(venues: DataFrame) -> DataFrame:
    """Return one ``city, day`` row per check-in after ``CHECKINS_AFTER``, with ``n_checkins`` set to 1."""
    recent = explode_checkin_times(venues).where(
        F.col("time") > F.lit(CHECKINS_AFTER).cast("timestamp_ntz")
    )
    return recent.select(
        "city", F.to_date("time").alias("day"), F.lit(1).alias("n_checkins")
    )


def venues_stage_flat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the venues' JSON details into top-level columns and stage the table, unless it already exists."""
    venues = spread(
        read_table(spark, data_dir, "venues").select(
            "venue_id", "venue_name", "city", "details"
        )
    )
    flattened = flatten_json(venues, "details", schemas.VENUE_DETAILS)
    return JobOutputs(spark, output_dir, "venues_stage_flat").save_once(
        "venues", flattened
    )


def checkins_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count check-ins per city and day, filling date gaps; also write the daily totals across all cities."""
    checkins = get_recent_checkins(read_table(spark, data_dir, "venues"))
    daily = materialize(resample(checkins, "day", "n_checkins", "day", ["city"]))
    JobOutputs(spark, output_dir, "checkins_daily").save(
        "daily_totals", resample(daily, "day", "n_checkins", "day")
    )
    return daily


def venue_annualized_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median annualized venue check-in rate per city and its ratio to the overall median."""
    years_active = F.datediff(F.lit(RATES_AS_OF), F.min("day")) / DAYS_PER_YEAR
    rates = (
        explode_checkin_times(read_table(spark, data_dir, "venues"))
        .withColumn("day", F.to_date("time"))
        .where(F.col("day") < RATES_AS_OF)
        .groupBy("venue_id", "city")
        .agg((F.count("*") / years_active).alias("rate"))
    )
    # Duplicate each venue into a null-city rollup group, so a single sort also yields the overall median.
    rates_with_rollup = rates.withColumn(
        "city", F.explode(F.array("city", F.lit(None)))
    )
    medians = materialize(
        quantiles(rates_with_rollup, "rate", {"median_rate": 0.5}, ["city"])
    )
    overall_median = (
        medians.where(F.col("city").isNull()).select("median_rate").scalar()
    )
    return medians.where(F.col("city").isNotNull()).select(
        "city",
        F.col("n").alias("n_venues"),
        "median_rate",
        (F.col("median_rate") / overall_median).alias("ratio"),
    )


def venues_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each venue to the areas that strictly contain it."""
    venues = spread(read_table(spark, data_dir, "venues").select("venue_id", "x", "y"))
    areas = read_table(spark, data_dir, "locations").select(
        "location_id", "loc_name", "province", "boundary"
    )
    return points_in_polygons(venues, areas).drop("x", "y")


def chain_outlets_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chain's outlets per area in ``CHAIN_PROVINCE`` and rank areas by outlets per capita, ascending."""
    chain_flags = {
        chain: like_any("venue_name", patterns) for chain, patterns in CHAINS.items()
    }
    venues = read_table(spark, data_dir, "venues").withColumns(chain_flags)
    outlets = venues.where(F.array_contains(F.array(*CHAINS), True)).select(
        "x", "y", *CHAINS
    )
    areas = read_table(spark, data_dir, "locations").where(
        F.col("province") == CHAIN_PROVINCE
    )
    total_outlets = sum(F.col(f"n_{chain}") for chain in CHAINS)
    outlet_counts = (
        points_in_polygons(outlets, areas)
        .groupBy("location_id", "loc_name", "population")
        .agg(*[F.count_if(chain).alias(f"n_{chain}") for chain in CHAINS])
        .withColumn(
            "per_capita",
            F.when(F.col("population") > 0, total_outlets / F.col("population")),
        )
        .drop("population")
    )
    ranked = with_row_number(
        outlet_counts, [F.asc_nulls_last("per_capita"), "location_id"], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))
