"""Tests for job results, using small synthetic inputs with hand-computed expected values, and for side output tables."""

import math
from datetime import date, datetime

import pytest

from tallyloom.operators.timeseries import count_per_period
from tallyloom.plans import (
    activity,
    catalog,
    corpus,
    dramas,
    events,
    leaves,
    markets,
    venues,
)
from tallyloom.sources.tables import StagedTable
from tests.support import assert_rows_equal, get_input_data_dir, write_table

REVIEWS_SCHEMA = "user_id bigint, recipe_id bigint, rating int, is_made int, review_text string, date_added string"


def read_staged_table(spark, output_dir, table_name):
    return StagedTable(spark, f"{output_dir}/{table_name}").read()


@pytest.fixture
def kitchen(tmp_path):
    reviews = [
        (1, 1, 5, 1, "So ROMANTIC", "Fri Jan 31 12:00:00 -0500 2014"),
        (1, 2, 2, 1, None, "Fri Jan 31 22:00:00 -0800 2014"),
        (2, 1, 3, 1, "", "Sat Feb 01 01:00:00 -0500 2014"),
        (2, 2, 0, 0, "unromantic", "Tue Apr 01 12:00:00 -0500 2014"),
        (3, 1, 4, 1, None, "Fri Feb 07 12:00:00 -0500 2014"),
    ]
    recipes = [(1, "Pie", "P"), (2, "(Tea)", "P")]
    checkins = [(1, "X", "2014-02-03 10:00:00, x")]
    write_table(
        tmp_path, "recipes", "recipe_id bigint, title string, publisher string", recipes
    )
    write_table(
        tmp_path, "venues", "venue_id bigint, city string, checkins string", checkins
    )
    return write_table(tmp_path, "reviews", REVIEWS_SCHEMA, reviews)


def test_event_nth_occurrence_and_waiting_time(spark, tmp_path):
    events_by_user = {
        1: ["view", "purchase", "view", "view", "purchase"],
        2: ["purchase", "view", "purchase"],
    }
    rows = [
        (i, datetime(2020, 1, 1 + i), user_id, event_type)
        for user_id, history in events_by_user.items()
        for i, event_type in enumerate(history)
    ]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
    input_dir = write_table(tmp_path, "events", schema, rows)
    expected_views = [
        ("view", 1, 2, 1.5, 1.25),
        ("view", 2, 1, 3.0, 1.25),
        ("view", 3, 1, 4.0, 1.25),
    ]
    expected_purchases = [("purchase", 1, 2, 1.5, 2.5), ("purchase", 2, 2, 4.0, 2.5)]
    assert_rows_equal(
        events.event_nth_occurrence(spark, input_dir),
        expected_views + expected_purchases,
    )
    assert_rows_equal(
        events.event_waiting_time(spark, input_dir),
        [(1, 1, 0.25, 0.25), (2, 2, 0.5, 0.75), (3, 1, 0.25, 1.0)],
    )


def test_carry_returns(spark, tmp_path):
    rows = [("ratehome_08_to_22.csv", 1, "2022-09-30", 25.0)]
    rows += [("ratex", 1, "2022-08-01", 5.0), ("ratex", 2, "2022-10-01", -100.0)]
    schema = "file_name string, line_no int, quote_date string, close_price double"
    input_dir = write_table(tmp_path, "quotes", schema, rows)
    expected = [
        (date(2022, 9, 1), 5.0, 25.0, math.log(1.05) / 1.25),
        (date(2022, 10, 1), -100.0, 25.0, None),
    ]
    assert_rows_equal(
        markets.quotes_carry_return(spark, input_dir).drop("file_name"), expected
    )


def test_drama_prepare_builds_feature_table_and_class_counts(spark, tmp_path):
    schema = (
        "drama_id bigint, cast_ids string, keywords string, number_of_episodes int, popularity double, "
        "average_rating double, people array<struct<person_id: bigint, popularity: double>>"
    )
    rows = [
        (1, "7, 7, 9", "a", 2, None, 8.0, [(7, 1.0)]),
        (2, None, "a", 1, 6.0, None, []),
        (3, "8", "a", 1, 3.0, 7.7, []),
        (4, "8", None, 1, 9.0, 9.0, [(8, 3.0)]),
    ]
    result_df = dramas.drama_prepare(
        spark, write_table(tmp_path, "dramas", schema, rows), f"{tmp_path}/out"
    )
    assert_rows_equal(
        result_df, [(1, 120e6, 6.0, 1, 2), (2, 120e6, 6.0, 1, 2), (3, 450e6, 3.0, 0, 4)]
    )
    expected_counts = [
        ("target", 1, 2),
        ("target", 0, 1),
        ("quadrant", 2, 2),
        ("quadrant", 4, 1),
    ]
    assert_rows_equal(
        read_staged_table(spark, f"{tmp_path}/out", "class_counts"), expected_counts
    )


def test_leaderboards(spark, kitchen):
    expected = [
        ("title_texts", 1, "Pie", 2.0),
        ("title_texts", 2, "(Tea)", 1.0),
        ("publisher_texts", 1, "P", 3.0),
    ]
    expected += [
        ("title_rating", 1, "Pie", 4.0),
        ("title_rating", 2, "(Tea)", 2.0),
        ("publisher_rating", 1, "P", 3.5),
    ]
    expected += [("recipe_ratings", 1, "1", 3.0), ("recipe_ratings", 2, "2", 1.0)]
    assert_rows_equal(catalog.rating_leaderboards(spark, kitchen), expected)


def test_keyword_trends_seasonal_profile_and_monthly_report(spark, kitchen):
    months = [date(2014, month, 1) for month in range(1, 5)]
    expected_trends = zip(
        months, [1, 3, None, None], [1, 0, 0, 1], [None, 1, None, None]
    )
    assert_rows_equal(activity.keyword_trend_alignment(spark, kitchen), expected_trends)
    inactive_periods = [("weekday", day, 1, 0.0) for day in (1, 2, 3, 4, 7)]
    active_periods = [
        ("month", 1, 1, 1.0),
        ("month", 2, 1, 3.0),
        ("weekday", 5, 2, 1.0),
        ("weekday", 6, 1, 2.0),
    ]
    assert_rows_equal(
        activity.activity_seasonal_profile(spark, kitchen),
        inactive_periods + active_periods,
    )
    expected_report = zip(
        "PPPP", months, [1, 3, 0, 1], [1, 2, 0, 0], [5.0, 3.0, None, None]
    )
    assert_rows_equal(activity.staged_tables_report(spark, kitchen), expected_report)


def test_char_bigram_model(spark, tmp_path):
    input_dir = write_table(
        tmp_path, "documents", "doc_id bigint, text string", [(2, "ab"), (1, "aaaaaaa")]
    )
    losses = (
        -(6 * math.log(7 / 10) + math.log(2 / 10) + math.log(2 / 4)) / 8,
        math.log(3),
    )
    bigram_stats = [
        ("aa", 6, 0, 7 / 10),
        ("a\n", 1, 0, 2 / 10),
        ("\na", 1, 0, 2 / 4),
        ("b\n", 0, 1, 1 / 3),
    ]
    assert_rows_equal(
        corpus.char_bigram_model(spark, input_dir),
        [(*map(ord, bigram), *stats, *losses) for bigram, *stats in bigram_stats],
    )


@pytest.mark.parametrize("distinct_moments, first_day", [(False, 3), (True, 2)])
def test_counts_rows_or_distinct_timestamps_per_day(table, distinct_moments, first_day):
    timestamps = [
        datetime(2020, 1, 1, 8),
        datetime(2020, 1, 1, 8),
        datetime(2020, 1, 1, 9),
        datetime(2020, 1, 3),
        None,
    ]
    counts_df = count_per_period(
        table(zip(timestamps), "at timestamp_ntz"),
        "at",
        "day",
        distinct_moments=distinct_moments,
    )
    assert_rows_equal(
        counts_df,
        [(date(2020, 1, 1), first_day), (date(2020, 1, 2), 0), (date(2020, 1, 3), 1)],
    )


def test_output_masks_contain_dark_pixel_indices(spark, tmp_path):
    schema = (
        "image_id bigint, file_name string, height int, width int, pixels array<int>"
    )
    images = [
        (1, "plantA_1.jpg", 2, 2, [0, 0xFFFFFF, 0x101010, 0xF0F0F0]),
        (2, "plantA_2.jpg", 2, 2, [0]),
    ]
    input_dir = write_table(tmp_path, "leaf_images", schema, images)
    leaves.image_binarize(spark, input_dir, f"{tmp_path}/out")
    leaves.leaf_regions(spark, input_dir, f"{tmp_path}/out")
    assert_rows_equal(
        read_staged_table(spark, f"{tmp_path}/out", "masks").select(
            "fixed_mask", "otsu_mask"
        ),
        [([0, 2], [0, 2])],
    )
    assert_rows_equal(
        read_staged_table(spark, f"{tmp_path}/out", "skipped_images"),
        [(2, "plantA_2.jpg")],
    )


def test_output_daily_totals_equal_sum_across_cities(spark, tmp_path):
    city_counts_df = venues.checkins_daily(
        spark, get_input_data_dir("sf0.001"), str(tmp_path)
    )
    totals_df = read_staged_table(spark, tmp_path, "daily_totals").where(
        "n_checkins > 0"
    )
    assert_rows_equal(
        totals_df,
        city_counts_df.where("n_checkins > 0")
        .groupBy("day")
        .sum("n_checkins")
        .collect(),
    )
