"""Searches, exports and traffic statistics over stored trips."""

import math
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from numbers import Real
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import materialize
from tallyloom.functions.dates import weekday_name
from tallyloom.functions.strings import capitalize
from tallyloom.operators.ordering import with_rank
from tallyloom.operators.trips.ingest import RIDE_FIELDS, with_parsed_times

TIME_FORMAT = "%H:%M:%S,%d-%m-%Y"
TIME_FIELDS = {"pickup_datetime": "pickup_time", "dropoff_datetime": "dropoff_time"}
NUMBER_FIELDS = ("driver_id", "passenger_count", "trip_distance", "fare_amount")

Criteria = Mapping[str, object]
TimeRange = tuple[str | None, str | None]


class TripError(ValueError):
    """Raised for an invalid request to the trip store."""


def _parse_time_bound(text: object) -> Column:
    try:
        return F.lit(datetime.strptime(text, TIME_FORMAT).isoformat()).cast(
            "timestamp_ntz"
        )
    except (TypeError, ValueError):
        raise TripError(f"{text!r} is not a time like '08:05:00,02-01-2023'") from None


def _number_bound(number: object) -> Column:
    if isinstance(number, bool) or not isinstance(number, Real) or math.isnan(number):
        raise TripError(f"{number!r} is not a number")
    return F.lit(number)


def _ends(bounds: object) -> tuple[object, object]:
    if not isinstance(bounds, tuple | list) or len(bounds) != 2:
        raise TripError(
            f"A range is a (low, high) pair with None for an open end, not {bounds!r}"
        )
    return bounds[0], bounds[1]


def _build_search_condition(criteria: Criteria) -> Column:
    conditions = []
    for field, criterion in criteria.items():
        if field not in (*TIME_FIELDS, *NUMBER_FIELDS):
            raise TripError(f"Trips cannot be searched by {field!r}")
        parse = _parse_time_bound if field in TIME_FIELDS else _number_bound
        value = F.col(TIME_FIELDS.get(field, field))
        if not isinstance(criterion, tuple | list):
            conditions.append(value == parse(criterion))
            continue
        low, high = _ends(criterion)
        if low is not None:
            # Spark orders NaN above every number, so a lower bound alone would not filter it out.
            conditions.append(
                value >= parse(low)
                if field in TIME_FIELDS
                else (value >= parse(low)) & ~F.isnan(value)
            )
        if high is not None:
            conditions.append(value <= parse(high))
    if not conditions:
        raise TripError("A search needs at least one condition")
    return reduce(and_, conditions)


def _explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode to one row per matching condition name, so all conditions are evaluated in a single scan."""
    return F.explode(
        F.array_compact(
            F.array(
                *[F.when(condition, name) for name, condition in conditions.items()]
            )
        )
    )


def search_trips(trips: DataFrame, searches: Mapping[str, Criteria]) -> DataFrame:
    """Run named searches in one scan, returning each match with ``search_name``, ``position`` and parsed times.

    A search maps fields to an exact value or an inclusive ``(low, high)`` range, where None means
    unbounded. Its matches are ranked by the searched fields in the order given, then by ``trip_id``.
    """
    if not searches:
        raise TripError("There is nothing to search for")
    conditions = {
        name: _build_search_condition(criteria) for name, criteria in searches.items()
    }
    sort_keys = {
        f"_key_{i}": F.when(
            F.col("search_name") == name,
            F.struct(*[TIME_FIELDS.get(key, key) for key in criteria]),
        )
        for i, (name, criteria) in enumerate(searches.items())
    }
    columns = ["trip_id", "driver_id", *RIDE_FIELDS]
    matches = with_parsed_times(trips).where(reduce(or_, conditions.values()))
    tagged = materialize(
        matches.select(
            _explode_matching_names(conditions).alias("search_name"), *columns
        )
    )
    ranked = with_rank(
        tagged.withColumns(sort_keys),
        [*sort_keys, "trip_id"],
        "position",
        ["search_name"],
    )
    return ranked.select("search_name", "position", *columns)


def with_names(trips: DataFrame, drivers: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace driver and location ids with names. Rows with an unmatched id are kept with a null name."""
    driver_names = drivers.select(
        "driver_id",
        capitalize("last_name").alias("driver_lastname"),
        capitalize("given_name").alias("driver_givenname"),
    )
    return _with_location_names(
        trips.join(driver_names, "driver_id", "left"), locations, "left"
    ).select(
        "trip_id",
        "driver_lastname",
        "driver_givenname",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "pickup_loc_name",
        "dropoff_loc_name",
        "trip_distance",
        "fare_amount",
    )


def _with_location_names(df: DataFrame, locations: DataFrame, how: str) -> DataFrame:
    for prefix in ("pickup", "dropoff"):
        location_names = locations.select("location_id", "loc_name").toDF(
            f"{prefix}_loc_id", f"{prefix}_loc_name"
        )
        df = df.join(location_names, f"{prefix}_loc_id", how)
    return df


def weekday_statistics(
    trips: DataFrame, drivers: DataFrame, stat: str = "all"
) -> DataFrame:
    """Average trips per active date by weekday: overall (``trip``), per ``passenger`` count, per ``driver``, or all.

    Trips with a null fare make a date active but are excluded from the trip count.
    """
    groupings = {
        "trip": ([], F.lit("all")),
        "passenger": (["passenger_count"], F.col("passenger_count").cast("string")),
        "driver": (["driver_id"], F.col("driver_name")),
    }
    if stat != "all":
        if stat not in groupings:
            raise TripError(f"{stat!r} is not one of {', '.join(groupings)} and all")
        groupings = {stat: groupings[stat]}

    keys = [key for group_keys, _ in groupings.values() for key in group_keys]
    day = F.to_date("pickup_time").alias("day")
    daily = (
        with_parsed_times(trips, ["pickup"])
        .groupBy(day, *keys)
        .agg(F.count("fare_amount").alias("n"))
    )
    if "driver" in groupings:
        name = F.concat_ws(", ", capitalize("last_name"), capitalize("given_name"))
        daily = daily.join(
            drivers.select("driver_id", name.alias("driver_name")), "driver_id", "left"
        )
    labels = F.create_map(
        *[
            part
            for name, (_, label) in groupings.items()
            for part in (F.lit(name), label)
        ]
    )
    return (
        daily.select(F.explode(labels).alias("stat", "group_key"), "day", "n")
        .dropna()
        .groupBy("stat", "group_key", weekday_name("day").alias("weekday"))
        .agg(
            F.count_distinct("day").alias("n_dates"),
            (F.sum("n") / F.count_distinct("day")).alias("avg_trips"),
        )
    )


def origin_destination_stats(
    trips: DataFrame, locations: DataFrame, periods: Mapping[str, TimeRange]
) -> DataFrame:
    """Compute ``n_trips`` and ``avg_daily_trips`` (over dates with trips) per period and pair of location names.

    A period ``(start, end)`` includes trips picked up at or after ``start`` and dropped off at or before ``end``.
    """

    def in_period(bounds: TimeRange) -> Column:
        start, end = _ends(bounds)
        cond = (
            F.col("pickup_time").isNotNull()
            if start is None
            else F.col("pickup_time") >= _parse_time_bound(start)
        )
        return (
            cond
            if end is None
            else cond & (F.col("dropoff_time") <= _parse_time_bound(end))
        )

    daily = (
        with_parsed_times(trips)
        .withColumn(
            "period",
            _explode_matching_names(
                {name: in_period(bounds) for name, bounds in periods.items()}
            ),
        )
        .groupBy(
            "period",
            "pickup_loc_id",
            "dropoff_loc_id",
            F.to_date("pickup_time").alias("day"),
        )
        .count()
    )
    return (
        _with_location_names(daily, locations, "inner")
        .groupBy("period", "dropoff_loc_name", "pickup_loc_name")
        .agg(
            F.sum("count").alias("n_trips"),
            (F.sum("count") / F.count_distinct("day")).alias("avg_daily_trips"),
        )
    )
