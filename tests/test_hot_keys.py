"""Test that AQE can split a skewed join when broadcasts are disabled and one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.operators.aggregates import histogram
from tallyloom.operators.joins import co_membership_pairs
from tallyloom.operators.trips.ingest import resolve_feed
from tallyloom.sources.tables import read_table


@pytest.fixture
def is_split(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")

    def uses_skew_join(df):
        df.collect()
        return "skew=true" in df._jdf.queryExecution().executedPlan().toString()

    return uses_skew_join


@pytest.fixture(scope="module")
def pairs(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1000).otherwise(-(F.col("id") % 500))
    return as_table(
        spark.range(1, 1500, 1, 8).select(skewed_key.alias("a"), F.col("id").alias("b"))
    )


def test_hot_driver_key_triggers_skew_join(spark, rough, is_split):
    feed_df, drivers_df, locations_df = (
        read_table(spark, rough, name) for name in ("trip_feed", "drivers", "locations")
    )
    resolved_df = resolve_feed(feed_df.repartition(8), drivers_df, locations_df)
    assert is_split(resolved_df.select("feed_index", "driver_id"))
