"""Ride-hailing trips: ingestion, store maintenance, search and traffic statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import materialize, new_checkpoint_path, spread
from tallyloom.operators.aggregates import cross_tab
from tallyloom.operators.ordering import top_k
from tallyloom.operators.trips.ingest import new_drivers, next_id, resolve_feed
from tallyloom.operators.trips.queries import (
    origin_destination_stats,
    search_trips,
    weekday_statistics,
    with_names,
)
from tallyloom.sources import schemas
from tallyloom.sources.tables import JobOutputs, StagedCsvTable, read_table
from tallyloom.sources.trip_store import TripStore

SAVED_SEARCHES = {
    "fare": {"fare_amount": (100, 250)},
    "long_shared": {"passenger_count": (2, 4), "trip_distance": (10_000, None)},
    "new_year": {
        "pickup_datetime": ("18:00:00,30-12-2022", None),
        "dropoff_datetime": (None, "06:00:00,02-01-2023"),
    },
}
TRAFFIC_PERIODS = {
    "all": (None, None),
    "december": ("00:00:00,01-12-2022", "23:59:59,31-12-2022"),
    "from_2023": ("00:00:00,01-01-2023", None),
}
TOP_DRIVERS = 5


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> TripStore:
    """Open the trip store in ``store_dir``, initializing it from the tables in ``data_dir`` on first use."""
    store = TripStore(spark, store_dir or new_checkpoint_path(spark, "trip_store"))
    store.load(
        trips=read_table(spark, data_dir, "trips"),
        drivers=read_table(spark, data_dir, "drivers"),
        locations=read_table(spark, data_dir, "locations").select(
            "location_id", "loc_name"
        ),
    )
    return store


def ingest_feed(
    spark: SparkSession, store_dir: str, feed_path: str, strict: bool = False
) -> DataFrame:
    """Ingest a Parquet trip feed into the store in ``store_dir`` and return each row's status and reason."""
    return TripStore(spark, store_dir).ingest(
        spark.read.schema(schemas.TRIP_FEED).parquet(feed_path), strict
    )


def trips_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the ``trip_feed`` table into the store and report each row as added, duplicate or invalid."""
    return (
        open_store(spark, data_dir, output_dir)
        .ingest(read_table(spark, data_dir, "trip_feed"))
        .drop("reason")
    )


def drivers_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new drivers from the trip feed with the existing drivers, assigning them the next available ids."""
    feed, drivers, locations = (
        read_table(spark, data_dir, name)
        for name in ("trip_feed", "drivers", "locations")
    )
    drivers_to_insert = new_drivers(
        resolve_feed(feed, drivers, locations), next_id(drivers.select("driver_id"))
    )
    merged = drivers.withColumn("is_new", F.lit(False)).unionByName(
        drivers_to_insert.select(*drivers.columns, F.lit(True).alias("is_new"))
    )
    return JobOutputs(spark, output_dir, "drivers_upsert").save("drivers", merged)


def trips_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete voided trips (all rows of any id with a fare of 0 or less) from the store and return the rest."""
    store = TripStore(spark, output_dir or new_checkpoint_path(spark, "trip_store"))
    trips = store.trips.create(read_table(spark, data_dir, "trips"))
    return store.delete(trips.where(F.col("fare_amount") <= 0))


def trips_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches, plus a search for the lowest driver id's trips, in a single scan."""
    trips = read_table(spark, data_dir, "trips")
    min_driver_id = trips.agg(F.min("driver_id")).first()[0]
    return search_trips(
        spread(trips), {"driver": {"driver_id": min_driver_id or 0}, **SAVED_SEARCHES}
    )


def trips_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all trips to CSV in id order, with driver and location ids resolved to names, and read them back."""
    enriched_trips = with_names(
        *(
            read_table(spark, data_dir, name)
            for name in ("trips", "drivers", "locations")
        )
    )
    path = JobOutputs(spark, output_dir, "trips_export").path("trips_csv")
    return StagedCsvTable(spark, path, enriched_trips.schema).replace(
        enriched_trips.orderBy("trip_id", "pickup_datetime")
    )


def trips_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily trips for each weekday: overall, by passenger count and by driver."""
    return weekday_statistics(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "drivers")
    )


def trips_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drivers for each weekday by mean daily trips."""
    driver_stats = weekday_statistics(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "drivers"),
        "driver",
    )
    top_drivers = top_k(
        driver_stats, TOP_DRIVERS, [F.desc("avg_trips"), "group_key"], ["weekday"]
    )
    return top_drivers.select(
        "weekday", "rank", F.col("group_key").alias("driver"), "avg_trips"
    )


def trips_od_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean daily trips per origin-destination pair and period; write the ``all`` period as a matrix."""
    trips = read_table(spark, data_dir, "trips")
    locations = read_table(spark, data_dir, "locations")
    flows = materialize(
        origin_destination_stats(spread(trips), locations, TRAFFIC_PERIODS)
    )
    matrix = cross_tab(
        flows.where(F.col("period") == "all"),
        "dropoff_loc_name",
        "pickup_loc_name",
        "avg_daily_trips",
    )
    JobOutputs(spark, output_dir, "trips_od_matrix").save("matrix", matrix)
    return flows
