"""Test summaries, rates and rankings against hand-computed results on small synthetic datasets."""

import math
from datetime import date

import pytest

from tallyloom.execution import session_setting
from tallyloom.operators import cleaning, statistics
from tallyloom.plans import activity, catalog, markets, trips, venues
from tallyloom.sources import schemas
from tests.support import assert_rows_equal, write_table


@pytest.fixture
def kitchen(tmp_path):
    def make_ts(day, year=2014):
        return f"Xxx {day} 12:00:00 -0500 {year}"

    reviews = [
        (1, 1, 5, 1, make_ts("Jan 02")),
        (1, 2, 5, 1, make_ts("Jan 02")),
        (1, 2, 0, 1, make_ts("Jan 09")),
    ]
    reviews += [
        (2, 2, 3, 0, make_ts("Jan 09")),
        (2, 9, None, 1, make_ts("Mar 01", 2015)),
        (3, 1, 5, 1, make_ts("Dec 31", 2013)),
    ]
    recipes = [
        (1, "Pie", "2001", "true", "600", 4),
        (2, "Tea", "1900", "false", "200", 1),
    ]
    recipes += [(3, "Ham", "", "", "900", 0)]
    schema = "title string, publication_year string, has_video string, sodium_mg string, servings int"
    write_table(tmp_path, "recipes", f"recipe_id bigint, {schema}", recipes)
    schema = (
        "user_id bigint, recipe_id bigint, rating int, is_made int, date_added string"
    )
    return write_table(tmp_path, "reviews", schema, reviews)


def test_nulls_are_backfilled_then_forward_filled_across_columns(table):
    df = table(
        [(None, 2, 3), (1, None, 3), (1, 2, None), (None, None, None)],
        "a int, b int, c int",
    )
    assert_rows_equal(
        cleaning.fill_nulls_across_columns(df, ["a", "b", "c"]),
        [(2, 2, 3), (1, 3, 3), (1, 2, 2), (None, None, None)],
    )


def test_nan_counts_as_missing_and_empty_string_does_not(table):
    df = table([(math.nan, ""), (None, None), (math.inf, "x")], "x double, name string")
    assert_rows_equal(cleaning.profile_nulls(df), [("x", 3, 2, 2), ("name", 3, 2, 1)])


def test_value_shares_for_ratings_and_valid_years(spark, kitchen):
    expected = [("rating", 5, 3, 60.0), ("rating", 3, 1, 20.0), ("rating", 0, 1, 20.0)]
    assert_rows_equal(
        catalog.review_value_shares(spark, kitchen),
        [*expected, ("publication_year", 2001, 2, 100.0)],
    )


def test_cooked_recipes_per_user(spark, kitchen):
    assert_rows_equal(
        activity.activity_per_user(spark, kitchen), [(3, 1, 2.0), (1, 1, 2.0)]
    )


def test_monthly_gaps(spark, kitchen):
    expected = [
        (date(2014, 1, 1), 1, 3, 2, 3, 1, -2),
        (date(2015, 3, 1), 0, 0, 0, 1, 0, -1),
    ]
    assert_rows_equal(activity.activity_monthly_gaps(spark, kitchen), expected)


def test_peak_days_break_ties_by_earliest_date(spark, kitchen):
    expected = [
        (1, date(2014, 1, 2), 2, True),
        (2, date(2014, 1, 9), 1, False),
        (3, date(2015, 3, 1), 1, True),
    ]
    assert_rows_equal(activity.activity_peak_days(spark, kitchen), expected)


def test_sodium_per_serving_excludes_zero_servings(spark, kitchen):
    rankings = {
        "highest": [(3, "Ham", 900.0), (1, "Pie", 600.0), (2, "Tea", 200.0)],
        "highest_per_serving": [(2, "Tea", 200.0), (1, "Pie", 150.0)],
        "lowest_per_serving": [(1, "Pie", 150.0), (2, "Tea", 200.0)],
    }
    expected = [
        (category, rank, *row)
        for category, rows in rankings.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows_equal(catalog.recipe_sodium_rankings(spark, kitchen), expected)


def test_outlets_per_capita(spark, tmp_path):
    def make_square(min_x):
        return [
            [
                {"x": min_x + x, "y": y}
                for x, y in [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]
            ]
        ]

    areas = [
        (i, f"A{i}", "Capital District", population, make_square(2 * i))
        for i, population in enumerate([100, 500, 0])
    ]
    schema = "loc_name string, province string, population bigint, boundary array<array<struct<x: double, y: double>>>"
    write_table(tmp_path, "locations", f"location_id bigint, {schema}", areas)
    outlets = [
        ("Pellibun", 1),
        ("orkavel's", 1),
        ("Cafe", 1),
        ("Pellibun", 2),
        ("Pelibun 2", 3),
        ("OrKavel", 5),
    ]
    data_dir = write_table(
        tmp_path,
        "venues",
        "venue_name string, x double, y double",
        [(*outlet, 1) for outlet in outlets],
    )
    expected = [
        (1, "A1", 1, 0, 0.002, 1),
        (0, "A0", 1, 1, 0.02, 2),
        (2, "A2", 0, 1, None, 3),
    ]
    assert_rows_equal(venues.chain_outlets_per_capita(spark, data_dir), expected)


def test_annualized_checkin_rate(spark, tmp_path):
    one_year_ago = "2022-03-01 23:00:00"
    two_years_ago = "2021-03-01 01:00:00"
    after_cutoff = "2023-03-01 00:00:00"
    rows = [
        (1, "X", f"{one_year_ago}, {one_year_ago}, {after_cutoff}"),
        (2, "X", f"{two_years_ago},{one_year_ago}"),
        (3, None, two_years_ago),
    ]
    data_dir = write_table(
        tmp_path, "venues", "venue_id bigint, city string, checkins string", rows
    )
    assert_rows_equal(
        venues.venue_annualized_rate(spark, data_dir),
        [("X", 2, 1.5, 1.5), ("", 1, 0.5, 0.5)],
    )


def test_running_means_and_differences(spark, tmp_path):
    closes = [("01", 2.0), ("02", 9.0), ("02", 4.0), ("09", 12.0)]
    rows = [
        ("a.csv", line_no, f"2020-01-{day} 00:00:00+01:00", close)
        for line_no, (day, close) in enumerate(closes)
    ]
    schema = "file_name string, line_no int, quote_date string, close_price double"
    data_dir = write_table(tmp_path, "quotes", schema, rows)
    result_df = markets.quotes_series_changes(spark, data_dir).select(
        "running_mean", "diff1", "diff2", "simple_return"
    )
    assert_rows_equal(
        result_df,
        [(2.0, None, None, None), (3.0, 2.0, None, 1.0), (6.0, 8.0, 6.0, 2.0)],
    )


def test_top_drivers_are_averaged_over_active_days(spark, tmp_path):
    rides = [(1, "02", 5.0)] * 3 + [
        (1, "09", None),
        (2, "09", 5.0),
        (2, "09", 5.0),
        (7, "09", 5.0),
    ]
    rows = [
        (1, driver_id, f"08:00:00,{day}-01-2023", None, 1, 1, 1, 1.0, fare)
        for driver_id, day, fare in rides
    ]
    write_table(
        tmp_path,
        "drivers",
        schemas.DRIVERS,
        [(1, "ANA", "de la Cruz"), (2, "bo", "Ek")],
    )
    result_df = trips.trips_top_drivers(
        spark, write_table(tmp_path, "trips", schemas.TRIPS, rows)
    )
    assert_rows_equal(
        result_df, [("Monday", 1, "Ek, Bo", 2.0), ("Monday", 2, "De la cruz, Ana", 1.5)]
    )


def test_method_of_moments_fits_and_required_sample_size(table):
    df = table(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 6.0), ("b", 4.0)],
        "g string, x double",
    )
    # Squared deviations from the mean (3) sum to 14, so the required sample size is 2^2 * (14 / 3) / 0.5^2 = 74.7.
    fits_df = statistics.fit_distributions(df, "x", ["g"], z=2, margin=0.5)
    assert_rows_equal(fits_df, [("a", 4, 3.0, math.sqrt(3.5), 9 / 3.5, 3.5 / 3, 75)])


def test_kernel_density_of_two_values(table):
    # With bandwidth sqrt(2) * 2^-0.2 = 1.23114, the Gaussian kernel is 0.32404, 0.23299 and 0.08661 at 0, 1 and 2.
    density_df = statistics.kernel_density(
        table([("a", 0.0), ("a", 2.0)], "g string, v double"), "v", 3, ["g"]
    )
    assert_rows_equal(
        density_df.select("x", "density"),
        [(0.0, 0.20532), (1.0, 0.23299), (2.0, 0.20532)],
        tolerance=1e-4,
    )


def test_session_config_is_restored(spark, table):
    original_conf = spark.conf.getAll
    conf_key = "spark.sql.shuffle.partitions"
    assert_rows_equal(
        cleaning.flatten_json(
            table([('{"n": 1, "n": 2}',)], "json string"), "json", "n int"
        ),
        [(True, 2)],
    )
    first_override, second_override = (
        session_setting(spark, conf_key, "3") for _ in range(2)
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.getAll == original_conf
