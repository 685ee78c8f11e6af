"""File-based store for trips, drivers and locations that supports feed ingestion and trip deletion."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import run_concurrently, materialize, spread
from tallyloom.functions.dates import clock_first_time
from tallyloom.operators.trips.ingest import (
    build_feed_report,
    new_drivers,
    new_trips,
    next_id,
    resolve_feed,
)
from tallyloom.operators.trips.queries import Criteria, TripError, search_trips
from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable

_MAX_ERROR_EXAMPLES = 5
_HIGHEST_IDS = "_HIGHEST_IDS"


class TripTable(StagedTable):
    """A staged trips table that feeds can be deduplicated against without a full scan.

    Files are clustered by pickup day, so scans can skip other days using Parquet statistics. Every write except
    a delete also records the maximum IDs so far before it commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.TRIPS)

    def highest_ids(self) -> dict[str, int | None]:
        """Return the maximum ``trip_id`` and ``driver_id``. Both are None if the table is empty."""
        version_dirs = self._current_folders()
        max_ids_path = (
            self._hadoop_path(f"{version_dirs[0]}/{_HIGHEST_IDS}")
            if version_dirs
            else None
        )
        if max_ids_path is None or not self._files.exists(max_ids_path):
            return _get_max_ids(self.read(), {})
        with closing(self._files.open(max_ids_path)) as stream:
            return json.loads(stream.readUTF())

    def on_days(self, days: list[date]) -> DataFrame:
        """Return trips that may have started on one of ``days``: those whose pickup day matches or is null."""
        df = StagedTable(
            self.spark, self.path, f"{schemas.TRIPS}, pickup_day date"
        ).read()
        return df.where(
            F.col("pickup_day").isin(days) | F.col("pickup_day").isNull()
        ).drop("pickup_day")

    def compact(self) -> None:
        """Compact all appends and deletes into a single full write."""
        self.replace(self.read())

    def _write_files(
        self, rows: DataFrame, version_dir: str, partition_by: Sequence[str]
    ) -> None:
        prev_max_ids = self.highest_ids() if version_dir.endswith("added") else {}
        df = spread(rows).withColumn(
            "pickup_day", F.to_date(clock_first_time("pickup_datetime"))
        )
        df.hint("rebalance", "pickup_day").sortWithinPartitions(
            "pickup_day"
        ).write.parquet(version_dir)
        if version_dir.endswith("changed"):
            return
        with closing(
            self._files.create(self._hadoop_path(f"{version_dir}/{_HIGHEST_IDS}"))
        ) as stream:
            stream.writeUTF(
                json.dumps(_get_max_ids(self._read_files([version_dir]), prev_max_ids))
            )


def _get_max_ids(
    trips: DataFrame, prev_max_ids: Mapping[str, int | None]
) -> dict[str, int | None]:
    max_exprs = [
        F.greatest(F.max(name), F.lit(prev_max_ids.get(name))).alias(name)
        for name in ("trip_id", "driver_id")
    ]
    return trips.agg(*max_exprs).first().asDict()


class TripStore:
    """Staged tables under one directory. Missing tables read as empty. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir
        self.trips = TripTable(spark, f"{base_dir}/trips")
        self.drivers = StagedTable(spark, f"{base_dir}/drivers", schemas.DRIVERS)
        self.locations = StagedTable(
            spark, f"{base_dir}/locations", schemas.LOCATION_NAMES
        )
        self.skipped = StagedTable(
            spark,
            f"{base_dir}/skipped",
            "feed_index bigint, status string, reason string",
        )

    def load(self, **tables: DataFrame) -> None:
        """Seed ``trips``, ``drivers`` or ``locations`` with existing data, skipping tables that already exist."""
        run_concurrently(
            self.spark,
            [partial(getattr(self, name).create, df) for name, df in tables.items()],
        )

    def ingest(self, feed: DataFrame, strict: bool = False) -> DataFrame:
        """Append the feed's new trips and drivers, and return ``feed_index, status, trip_id, reason`` per row.

        The ``skipped`` table is overwritten with the feed rows that were not added. In strict mode, any such row
        raises ``TripError`` before the store is modified. Drivers are written before their trips, and trips are
        deduplicated by content, so rerunning a feed creates no duplicates, even after a failure.
        """
        drivers = self.drivers.read()
        max_ids = self.trips.highest_ids()
        resolved = materialize(
            resolve_feed(spread(feed), drivers, self.locations.read())
        )
        # Safe to collect: the number of distinct days is bounded regardless of feed size.
        trips = self.trips.on_days(
            resolved.agg(F.collect_set(F.to_date("pickup_time"))).first()[0]
        )
        # Stored trips may reference IDs missing from the drivers table; new drivers must not reuse those IDs.
        first_driver_id = next_id(drivers.select("driver_id"), max_ids["driver_id"])
        new_drivers_df, new_trips_df = run_concurrently(
            self.spark,
            [
                partial(new_drivers, resolved, first_driver_id),
                partial(new_trips, resolved, trips, (max_ids["trip_id"] or 0) + 1),
            ],
        )
        report = build_feed_report(resolved, new_trips_df)
        skipped = report.where(F.col("status") != "added").drop("trip_id")
        if strict and (
            examples := skipped.orderBy("feed_index").take(_MAX_ERROR_EXAMPLES)
        ):
            raise TripError(
                "; ".join(
                    f"row {row.feed_index} is {row.status}: {row.reason}"
                    for row in examples
                )
            )

        run_concurrently(
            self.spark,
            [
                partial(self.skipped.replace, skipped),
                partial(self.drivers.append, new_drivers_df.select(drivers.columns)),
            ],
        )
        new_ids = new_drivers_df.select(
            "driver_key", F.col("driver_id").alias("new_id")
        )
        inserts_df = new_trips_df.join(new_ids, "driver_key", "left").withColumn(
            "driver_id", F.coalesce("driver_id", "new_id")
        )
        self.trips.append(inserts_df.select(trips.columns))
        return report

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Delete every trip whose ``trip_id`` is in ``keys_df`` and return the remaining trips.

        Only files that contain a matching trip are rewritten. Raises ``TripError`` without modifying the store if
        any ID is not found.
        """
        trips = self.trips.read()
        ids = keys_df.select("trip_id").distinct()
        if unknown_ids := ids.join(
            trips.select("trip_id").distinct(), "trip_id", "left_anti"
        ).take(_MAX_ERROR_EXAMPLES):
            raise TripError(
                f"Unknown trip ids, among them {[row.trip_id for row in unknown_ids]}"
            )
        self.trips.delete(ids)
        return self.trips.read()

    def search(self, criteria: Criteria) -> DataFrame:
        """Return the trips that match all ``criteria``, each with its ``position`` in the sort order."""
        return search_trips(self.trips.read(), {"search": criteria}).drop("search_name")
