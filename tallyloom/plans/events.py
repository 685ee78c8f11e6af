"""User event log jobs: waiting-time statistics and value banding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_first_matching_band
from tallyloom.operators.sequences import (
    nth_occurrence_stats,
    waiting_time_distribution,
)
from tallyloom.sources.tables import read_table, small_table

MAX_OCCURRENCES = 7
TARGET_EVENT_TYPE = "purchase"
# Centre and label of each band, in priority order. The labels are note names for positions on a musical staff.
BANDS = (
    (12.5, "A"),
    (17.25, "G"),
    (21.5, "F"),
    (26.75, "E"),
    (31.5, "D"),
    (36.25, "C"),
    (41.0, "B"),
    (50.5, "G"),
    (45.75, "A"),
    (55.25, "F"),
    (60.0, "E"),
    (64.75, "D"),
    (69.5, "C"),
)
BAND_HALF_WIDTH = 3


def _read_sequenced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events")
    return events.where(
        F.isnotnull("user_id") & F.isnotnull("ts") & F.isnotnull("event_type")
    )


def event_nth_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of events a user takes to reach the first through seventh occurrence of each type."""
    stats = nth_occurrence_stats(
        _read_sequenced_events(spark, data_dir),
        "user_id",
        ["ts", "event_id"],
        "event_type",
        MAX_OCCURRENCES,
    )
    return stats.withColumnRenamed("n_entities", "n_users")


def event_waiting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the number of events from one purchase to the next."""
    order_cols = ["ts", "event_id", "event_type"]
    return waiting_time_distribution(
        _read_sequenced_events(spark, data_dir),
        "user_id",
        order_cols,
        F.col("event_type") == TARGET_EVENT_TYPE,
    )


def event_value_bands(
    spark: SparkSession, data_dir: str, centres: Sequence[tuple[float, str]] = BANDS
) -> DataFrame:
    """Label each event with the first band that contains its value. Bands may overlap."""
    rows = [
        (band_no, label, centre - BAND_HALF_WIDTH, centre + BAND_HALF_WIDTH)
        for band_no, (centre, label) in enumerate(centres, 1)
    ]
    bands = small_table(
        spark, rows, "band_no int, label string, low double, high double"
    )
    return join_first_matching_band(
        read_table(spark, data_dir, "events").select("event_id", "value"),
        "value",
        bands,
    )
