"""Validate and deduplicate a trip feed to find the new trips and drivers to insert."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, run_concurrently
from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.dates import clock_first_time
from tallyloom.functions.numbers import finite_or_null
from tallyloom.functions.strings import match_key, person_match_key, strip, title_case
from tallyloom.operators.cleaning import keep_first
from tallyloom.operators.ordering import with_row_number

# Together with the driver, these fields form the deduplication key for trips.
RIDE_FIELDS = (
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "pickup_loc_id",
    "dropoff_loc_id",
    "trip_distance",
    "fare_amount",
)


def with_parsed_times(
    trips: DataFrame, prefixes: Sequence[str] = ("pickup", "dropoff")
) -> DataFrame:
    """Add ``pickup_time`` and ``dropoff_time``, null where the source string cannot be parsed."""
    for prefix in prefixes:
        trips = trips.withColumn(
            f"{prefix}_time", evaluate_once(clock_first_time(f"{prefix}_datetime"))
        )
    return trips


def driver_key() -> Column:
    """Return the join key for a stored driver's name: ``last, given`` in lower case."""
    return person_match_key(F.concat_ws(", ", "last_name", "given_name"))


def next_id(ids: DataFrame, reserved_id: int | None = None) -> Column:
    """Return the maximum of the single-column ``ids`` and ``reserved_id`` plus one, or 1 if there are no ids."""
    return ids.agg(
        F.zeroifnull(F.greatest(F.max(ids.columns[0]), F.lit(reserved_id))) + 1
    ).scalar()


def resolve_feed(
    feed: DataFrame, drivers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add parsed times, location ids, ``driver_key``, ``driver_id`` (null for new drivers) and ``problem``.

    ``problem`` holds the validation error and is null for valid rows. Duplicate stored names resolve to the lowest id.
    """
    lookups = (
        drivers.groupBy(driver_key().alias("driver_key")).agg(
            F.min("driver_id").alias("driver_id")
        ),
        locations.groupBy(match_key("loc_name").alias("place_key")).agg(
            F.min("location_id").alias("location_id")
        ),
    )
    driver_lookup, location_lookup = run_concurrently(
        feed.sparkSession, [partial(as_table, df) for df in lookups]
    )
    rides = with_parsed_times(feed).withColumn("driver_key", person_match_key("driver"))
    rides = rides.join(driver_lookup, "driver_key", "left")
    for prefix in ("pickup", "dropoff"):
        loc_ids = location_lookup.toDF("place_key", f"{prefix}_loc_id")
        rides = rides.withColumn("place_key", match_key(f"{prefix}_loc_name")).join(
            loc_ids, "place_key", "left"
        )

    name_parts = F.split("driver_key", ", ")
    null_checks = {
        "driver is not 'Last, Given'": F.when(
            (F.size(name_parts) == 2) & ~F.array_contains(name_parts, ""), True
        ),
        "unreadable pickup time": F.col("pickup_time"),
        "unreadable drop-off time": F.col("dropoff_time"),
        "no passenger count": F.col("passenger_count"),
        "unknown pickup location": F.col("pickup_loc_id"),
        "unknown drop-off location": F.col("dropoff_loc_id"),
        "no finite distance": finite_or_null("trip_distance"),
        "no finite fare": finite_or_null("fare_amount"),
    }
    first_error = F.coalesce(
        *[F.when(value.isNull(), reason) for reason, value in null_checks.items()]
    )
    return rides.drop("place_key").withColumn("problem", first_error)


def new_drivers(resolved: DataFrame, first_id: Column) -> DataFrame:
    """Return the new drivers in valid feed rows, with normalized names and ids in order of first appearance."""
    unmatched = resolved.where(F.col("problem").isNull() & F.col("driver_id").isNull())
    deduped = keep_first(
        unmatched.select("driver_key", "feed_index", "driver"),
        ["driver_key"],
        "feed_index",
    )
    name_parts = F.split(title_case(strip("driver")), ", ")
    return with_row_number(deduped, ["feed_index"], "driver_id", start=first_id).select(
        "driver_id",
        name_parts[1].alias("given_name"),
        name_parts[0].alias("last_name"),
        "driver_key",
    )


def new_trips(resolved: DataFrame, trips: DataFrame, first_id: int) -> DataFrame:
    """Return valid, deduplicated rides not in ``trips``, with a ``trip_id`` from ``first_id`` on in feed order.

    The first occurrence of each ride is kept. Stored trips are prefiltered by a semi join on their numeric columns.
    With a small feed this is a filter on the scan, which avoids shuffling the table and parsing all its timestamps.
    """
    valid = resolved.where(F.col("problem").isNull())
    rides = valid.select(
        "feed_index",
        "driver_key",
        "driver_id",
        "pickup_datetime",
        "dropoff_datetime",
        *RIDE_FIELDS,
    )
    deduped = as_table(keep_first(rides, ["driver_key", *RIDE_FIELDS], "feed_index"))
    numeric_keys = [
        name for name in ("driver_id", *RIDE_FIELDS) if name in trips.columns
    ]
    candidates = with_parsed_times(trips.join(deduped, numeric_keys, "left_semi"))
    new_rides = deduped.join(candidates, ["driver_id", *RIDE_FIELDS], "left_anti")
    return with_row_number(new_rides, ["feed_index"], "trip_id", start=first_id)


def build_feed_report(resolved: DataFrame, added: DataFrame) -> DataFrame:
    """Return each feed row's ``status`` (added, duplicate or invalid) with its ``trip_id`` or rejection ``reason``."""
    is_duplicate = F.col("problem").isNull() & F.col("trip_id").isNull()
    status = (
        F.when(is_duplicate, "duplicate")
        .when(F.col("problem").isNull(), "added")
        .otherwise("invalid")
    )
    reason = F.when(is_duplicate, "stored or sent before").otherwise(F.col("problem"))
    outcomes = resolved.join(
        added.select("feed_index", "trip_id"), "feed_index", "left"
    )
    return outcomes.select(
        "feed_index", status.alias("status"), "trip_id", reason.alias("reason")
    )
