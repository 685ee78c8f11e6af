"""Tests for the correctness and write amplification of staged table deletes. The trips are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable
from tallyloom.sources.trip_store import TripStore
from tests.support import assert_rows_equal


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a staged table of IDs 0-99 and their squares, stored in four files."""
    staged_table = StagedTable(spark, f"{tmp_path}/my numbers")
    staged_table.replace(
        spark.range(0, 100, 1, 4).selectExpr("id * id AS square", "id")
    )
    return staged_table


def test_delete_rewrites_only_files_with_matching_keys(
    table, tmp_path, numbers, configure
):
    before_df = numbers.read()
    numbers.delete(table([(3,), (3,), (7,), (None,), (500,)], "id bigint"))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/*-changed/*.parquet")
        )
        == 23
    )
    numbers.append(table([(9, 3)], "square bigint, id bigint"))
    numbers.delete(table(zip([8, *range(75, 100)]), "id bigint"))

    configure("spark.sql.adaptive.enabled", "false")
    after_df = numbers.read()
    assert_rows_equal(after_df, [(n * n, n) for n in range(75) if n not in (7, 8)])
    scan = after_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 73
    assert before_df.count() == 100


def test_interrupted_delete_leaves_table_unchanged(table, numbers, monkeypatch):
    original_write = numbers._write_files
    keys_df = table([(3,)], "id bigint")

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(numbers, "_write_files", write_then_fail)
        numbers.delete(keys_df)
    assert numbers.read().count() == 100
    numbers.delete(keys_df)
    assert numbers.read().count() == 99


def test_delete_rejects_partitioned_table(spark, table, tmp_path):
    staged_table = StagedTable(spark, str(tmp_path))
    staged_table.replace(
        spark.range(0, 4, 1, 1).withColumn("half", F.col("id") % 2),
        partition_by=["half"],
    )
    with pytest.raises(ValueError, match="partitioned"):
        staged_table.delete(table([(3,)], "id bigint"))


def test_trip_store_date_lookup_and_max_ids_are_correct_after_delete(
    spark, table, tmp_path
):
    trips = [
        (n, 10 * n, "08:05:00,02-01-2023", "08:30:00,02-01-2023", 1, 1, 2, 900.0, 50.0)
        for n in (1, 2, 3)
    ]
    store = TripStore(spark, str(tmp_path))
    store.trips.append(table(trips[:1], schemas.TRIPS))
    store.trips.append(table(trips[1:], schemas.TRIPS))
    assert_rows_equal(store.delete(table([(3,)], "trip_id bigint")), trips[:2])
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("trips/*-changed/*.parquet")
        )
        == 1
    )
    assert store.trips.highest_ids() == {"trip_id": 2, "driver_id": 20}
    assert_rows_equal(store.trips.on_days([date(2023, 1, 2)]), trips[:2])
