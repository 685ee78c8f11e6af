"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans.trips import open_store
from tallyloom.plans.trips_sql import RESOLVED_FEED_CTE
from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable
from tallyloom.streaming.arrivals import FileStreamConfig
from tallyloom.streaming.daily_totals import stream_daily_activity, stream_daily_prices
from tallyloom.streaming.trip_feed import stream_trips, read_trips_after
from tests.support import assert_rows_equal, get_input_data_dir, run_sql, write_table


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def arrivals(inbox):
    return FileStreamConfig(str(inbox), f"{inbox.parent}/progress", files_per_batch=1)


def run_with_failure_after(method_name, start_query):
    """Run the stream and inject a failure after a write, before the micro-batch is committed."""
    original_write = getattr(StagedTable, method_name)

    def write_then_fail(staged_table, *args):
        result = original_write(staged_table, *args)
        if not staged_table.path.endswith("drivers"):
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StagedTable, method_name, write_then_fail)
        start_query().awaitTermination()


def test_trips_are_stored_exactly_once(spark, inbox, arrivals):
    data_dir = get_input_data_dir("sf0.001")
    store = open_store(spark, data_dir)
    feed = pq.read_table(f"{data_dir}/trip_feed.parquet")
    pq.write_table(feed[80:], inbox / "late.parquet")
    run_with_failure_after("append", lambda: stream_trips(store, arrivals))
    pq.write_table(feed[:120], inbox / "early_and_overlapping.parquet")
    stream_trips(store, arrivals).awaitTermination()

    new_trips = read_trips_after(
        store, run_sql(data_dir, "SELECT max(trip_id) FROM trips")[1][0][0]
    ).collect()
    _, expected = run_sql(
        data_dir, f"WITH {RESOLVED_FEED_CTE} SELECT * EXCLUDE (feed_index) FROM added"
    )
    assert_rows_equal([row[1:] for row in new_trips], expected)
    assert len({row.trip_id for row in new_trips}) == len(new_trips)

    _, invalid_rows = run_sql(
        data_dir,
        f"WITH {RESOLVED_FEED_CTE} FROM trip_feed ANTI JOIN valid USING (feed_index)",
    )
    quarantined = [
        StagedTable(spark, f"{store.folder}/quarantine/{batch_id}").read().collect()
        for batch_id in (0, 1)
    ]
    assert {row.feed_index for rows in quarantined for row in rows} == {
        row[0] for row in invalid_rows
    }


def test_late_arriving_data_updates_daily_prices(spark, inbox, arrivals):
    def write_scrape(name, *nights):
        rows = [
            (1, day, "t", price, None, None, None, "qa", name) for day, price in nights
        ]
        write_table(inbox, name, schemas.LISTING_CALENDAR, rows)

    output_path = f"{inbox.parent}/result"
    write_scrape("first", ("2021-03-01", "$10"), ("2023-06-01", "ask"), ("soon", "$5"))
    run_with_failure_after(
        "upsert", lambda: stream_daily_prices(spark, arrivals, output_path)
    )
    write_scrape("second", ("2021-03-01", "$0"), ("2021-03-01", None))
    stream_daily_prices(spark, arrivals, output_path).awaitTermination()
    expected = [
        ("qa", date(2021, 3, 1), 3, 2, 5.0),
        ("qa", date(2023, 6, 1), 1, 0, None),
    ]
    assert_rows_equal(StagedTable(spark, output_path).read(), expected)


def test_identical_interactions_are_deduplicated(spark, inbox, arrivals):
    timestamp = "Wed Nov 30 22:42:17 -0800 2016"
    output_path = f"{inbox.parent}/result"
    duplicate_row = (1, None, 7, 5, 1, None, timestamp)
    write_table(
        inbox,
        "first",
        schemas.REVIEWS,
        [duplicate_row, duplicate_row, (2, 3, 7, 4, 1, None, "unreadable")],
    )
    run_with_failure_after(
        "upsert", lambda: stream_daily_activity(spark, arrivals, output_path)
    )
    same_id_rows = [
        (1, None, 7, 5, 1, "", timestamp),
        (1, None, 7, 0, 0, None, timestamp),
    ]
    write_table(inbox, "second", schemas.REVIEWS, [duplicate_row, *same_id_rows])
    stream_daily_activity(spark, arrivals, output_path).awaitTermination()
    assert_rows_equal(
        StagedTable(spark, output_path).read(), [(date(2016, 12, 1), 3, 2, 5.0)]
    )
