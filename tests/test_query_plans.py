"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from tallyloom.operators.text.terms import term_counts
from tallyloom.plans import (
    activity,
    articles,
    catalog,
    leaves,
    markets,
    rentals,
    trips,
    venues,
)
from tests.support import get_input_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, get_input_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_keyed_shuffles(plan):
    return len(
        re.findall(
            r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)", plan
        )
    )


def test_daily_prices_use_single_column_pruned_scan_without_join(plan_of):
    plan = plan_of(rentals.calendar_daily_price)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<calendar_date:string,price:string,state_code:string>"
    ]
    assert "Join" not in plan


def test_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(markets.quotes_series_changes)
    )
    assert "Not(StringStartsWith(file_name,rate))" in pushed_filters
    assert "GreaterThan(close_price,0.0)" in pushed_filters


def test_filtered_timestamp_is_parsed_only_once(plan_of):
    assert plan_of(activity.activity_peak_days).count("RLIKE") == 1


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(trips.trips_top_drivers))


def test_point_in_polygon_uses_equi_join(plan_of):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(venues.venues_in_areas))


@pytest.mark.parametrize(
    "job", [catalog.review_sentiment, articles.page_links, leaves.image_morphology]
)
def test_row_wise_jobs_have_no_keyed_shuffles(plan_of, job):
    assert count_keyed_shuffles(plan_of(job)) == 0


def test_terms_are_counted_without_shuffle(plan_of, table):
    documents_df = table([(1, ["a", "a"])], "id int, tokens array<string>")
    assert (
        count_keyed_shuffles(
            plan_of(lambda *_: term_counts(documents_df, ["id"], "tokens"))
        )
        == 0
    )
