"""Tests for the trip store and trip queries. All drivers and trips are synthetic."""

import math
from datetime import date

import pytest

from tallyloom.__main__ import main
from tallyloom.operators.trips.queries import (
    TripError,
    origin_destination_stats,
    weekday_statistics,
)
from tallyloom.plans import trips
from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable
from tallyloom.sources.trip_store import TripStore
from tests.support import assert_rows_equal, get_input_data_dir, write_table

LOCATIONS = [(1, "Alpha"), (2, "Beta"), (3, "ALPHA ")]
RIDE_TIMES = ("08:05:00,02-01-2023", "08:30:00,02-01-2023")


def stored(trip_id, driver_id=1, day=2, route=(1, 2), fare=50.0):
    return (
        trip_id,
        driver_id,
        f"08:05:00,{day:02}-01-2023",
        f"08:30:00,{day:02}-01-2023",
        1,
        *route,
        900.0,
        fare,
    )


def make_ride(feed_index, driver_name, times=RIDE_TIMES, pickup="alpha", fare=50.0):
    return feed_index, driver_name, *times, 1, pickup, "\tBETA", 900.0, fare


@pytest.fixture
def store(spark, table, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.load(
        trips=table(
            [stored(1), stored(3, driver_id=2, fare=math.nan), stored(3, driver_id=2)],
            schemas.TRIPS,
        ),
        drivers=table([(1, "Ana", "Del Mar")], schemas.DRIVERS),
        locations=table(LOCATIONS, schemas.LOCATION_NAMES),
    )
    return store


def test_ingest_reports_status_per_row_and_is_idempotent(store, table):
    rides = [
        make_ride(10, " del mar, ANA", times=("8:5:0,2-1-2023", RIDE_TIMES[1])),
        make_ride(11, "o'NEW, jo-ann"),
        make_ride(12, "O'new, Jo-Ann\t"),
        make_ride(13, "Del Mar, Ana", fare=51.0),
        make_ride(14, "Lost, Lee", pickup="Gamma"),
        make_ride(15, "Three, Part, Name"),
    ]
    feed_df = table(rides, schemas.TRIP_FEED)
    statuses = ["duplicate", "added", "duplicate", "added", "invalid", "invalid"]
    assert_rows_equal(
        store.ingest(feed_df).drop("reason"),
        zip(range(10, 16), statuses, [None, 4, None, 5, None, None]),
    )
    assert (
        store.skipped.read().where("feed_index = 14").first().reason
        == "unknown pickup location"
    )
    assert store.ingest(feed_df).where("status = 'added'").isEmpty()
    # Driver ID 2 is skipped because existing trips already reference it.
    assert_rows_equal(
        store.drivers.read(), [(1, "Ana", "Del Mar"), (3, "Jo-Ann", "O'New")]
    )
    assert_rows_equal(
        store.trips.read().where("trip_id > 3"),
        [stored(4, driver_id=3), stored(5, fare=51.0)],
    )


def test_retry_after_failed_trip_append_creates_no_duplicates(
    spark, table, tmp_path, monkeypatch
):
    store = TripStore(spark, str(tmp_path))
    feed_df = table([make_ride(1, "ışık, NIA")], schemas.TRIP_FEED)
    store.load(locations=table(LOCATIONS, schemas.LOCATION_NAMES))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store.trips, "append", None)
        store.ingest(feed_df)
    store.ingest(feed_df)
    assert_rows_equal(store.drivers.read(), [(1, "Nia", "Işık")])
    assert_rows_equal(store.trips.read(), [stored(1)])


def test_strict_mode_rejects_entire_feed(store, table):
    with pytest.raises(TripError, match="row 2 is duplicate"):
        store.ingest(
            table(
                [make_ride(1, "New, Nia"), make_ride(2, "Del Mar, Ana")],
                schemas.TRIP_FEED,
            ),
            strict=True,
        )
    assert (store.trips.read().count(), store.drivers.read().count()) == (3, 1)


def test_cli_ingests_feed(spark, store, tmp_path):
    write_table(tmp_path, "feed", schemas.TRIP_FEED, [make_ride(1, "New, Nia")])
    command = ["ingest_feed", store.folder, f"{tmp_path}/feed.parquet", "--strict"]
    main([*command, "--result", f"{tmp_path}/report"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/report"), [(1, "added", 4, None)])
    with pytest.raises(TripError):
        main(command)


def test_delete_is_all_or_nothing(store, table):
    with pytest.raises(TripError, match="99"):
        store.delete(table([(1,), (99,)], "trip_id bigint"))
    assert_rows_equal(store.delete(table([(3,)], "trip_id bigint")), [stored(1)])


def test_open_ended_range_search_excludes_nan(store):
    assert_rows_equal(
        store.search({"fare_amount": (10, None)}).select("position", "trip_id"),
        [(1, 1), (2, 3)],
    )


def test_search_on_missing_store_returns_no_rows(spark, tmp_path):
    assert (
        TripStore(spark, f"{tmp_path}/nowhere")
        .search({"pickup_datetime": RIDE_TIMES[0]})
        .isEmpty()
    )


@pytest.mark.parametrize(
    "criteria",
    [
        {},
        {"colour": 1},
        {"fare_amount": (1, 2, 3)},
        {"fare_amount": (None, None)},
        {"fare_amount": "cheap"},
        {"pickup_datetime": ("2023-01-02", None)},
    ],
)
def test_search_rejects_invalid_criteria(spark, tmp_path, criteria):
    with pytest.raises(TripError):
        TripStore(spark, str(tmp_path)).search(criteria)


def test_queries_reject_invalid_statistics_and_periods(table):
    empty_trips_df = table([], schemas.TRIPS)
    with pytest.raises(TripError):
        weekday_statistics(empty_trips_df, table([], schemas.DRIVERS), "fare")
    with pytest.raises(TripError):
        origin_destination_stats(
            empty_trips_df, table([], schemas.LOCATION_NAMES), {"odd": (RIDE_TIMES[0],)}
        )


def test_means_exclude_dates_without_trips(spark, table, tmp_path):
    rows = [
        stored(1),
        stored(2),
        stored(3),
        stored(4, day=16),
        stored(5, day=3, route=(2, 1)),
    ]
    means_df = weekday_statistics(
        table(rows, schemas.TRIPS), table([], schemas.DRIVERS), "trip"
    )
    assert_rows_equal(
        means_df,
        [("trip", "all", "Monday", 2, 2.0), ("trip", "all", "Tuesday", 1, 1.0)],
    )

    write_table(tmp_path, "locations", schemas.LOCATION_NAMES, LOCATIONS)
    trips.trips_od_matrix(
        spark, write_table(tmp_path, "trips", schemas.TRIPS, rows), f"{tmp_path}/out"
    )
    matrix_df = StagedTable(spark, f"{tmp_path}/out/matrix").read()
    assert matrix_df.columns == ["dropoff_loc_name", "Alpha", "Beta"]
    assert_rows_equal(matrix_df, [("Alpha", 0.0, 1.0), ("Beta", 2.0, 0.0)])


def test_export_is_sorted_by_id_across_part_files(spark, tmp_path, many_partitions):
    trips.trips_export(spark, get_input_data_dir("sf0.001"), str(tmp_path))
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("*.csv"))
    ]
    trip_ids = [
        int(line.partition(",")[0]) for _, *lines in lines_per_file for line in lines
    ]
    assert len(lines_per_file) > 1
    assert trip_ids == sorted(trip_ids)


def test_export_to_same_directory_is_idempotent(spark, tmp_path):
    first_df, second_df = (
        trips.trips_export(spark, get_input_data_dir("sf0.001"), str(tmp_path))
        for _ in range(2)
    )
    assert_rows_equal(second_df, first_df.collect())


def test_single_day_ingest_avoids_full_table_scan(
    spark, table, tmp_path, many_partitions, monkeypatch
):
    store = TripStore(spark, str(tmp_path))
    store.load(
        trips=table(
            [stored(n, day=n % 28 + 1, fare=float(n)) for n in range(1, 561)],
            schemas.TRIPS,
        ),
        drivers=table([(1, "Ana", "Del Mar")], schemas.DRIVERS),
        locations=table(LOCATIONS, schemas.LOCATION_NAMES),
    )
    single_day_df = store.trips.on_days([date(2023, 1, 2)])
    assert len(single_day_df.collect()) == 20
    scan = single_day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 560 / 3

    monkeypatch.setattr(store.trips, "read", None)
    feed_df = table(
        [
            make_ride(1, "Del Mar, Ana", fare=29.0),
            make_ride(2, "Del Mar, Ana", fare=30.0),
        ],
        schemas.TRIP_FEED,
    )
    assert_rows_equal(
        store.ingest(feed_df).drop("reason"),
        [(1, "duplicate", None), (2, "added", 561)],
    )
    assert store.trips.highest_ids() == {"trip_id": 561, "driver_id": 1}
