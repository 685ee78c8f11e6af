"""Tests for ordering, aggregates, joins and cleaning, with groups that span multiple partitions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import aggregates, cleaning, joins, ordering
from tallyloom.operators.models import features
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["hot", "small", "empty"], 600, p=[0.9, 0.07, 0.03]),
            "n": range(600),
        }
    )
    has_value = (
        (rng.random(600) < 0.4)
        & (pdf["n"] > 150)
        & ~pdf["n"].between(300, 480)
        & (pdf["g"] != "empty")
    )
    return pdf.assign(
        x=pd.Series(rng.integers(0, 40, 600) / 4).where(has_value)
    ).sample(frac=1, random_state=1)


def pandas_to_rows(pdf):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


@pytest.fixture
def rows(table, skewed):
    return table(pandas_to_rows(skewed), "g string, n int, x double")


def test_running_sums_span_partitions_and_handle_null_keys(rows, skewed):
    null_key_df = rows.withColumn("key", F.nullif("g", F.lit("hot")))
    result_df = ordering.with_running_sums(
        null_key_df, [F.desc("n")], {"total": "n"}, ["key"]
    )
    expected = skewed.assign(
        total=skewed.sort_values("n", ascending=False).groupby("g")["n"].cumsum()
    )
    assert_rows_equal(result_df.drop("key"), pandas_to_rows(expected))


def test_row_numbers_are_consecutive(rows):
    assert_rows_equal(
        ordering.with_row_number(rows, ["n"], "id", start=10).select("n", "id"),
        [(n, n + 10) for n in range(600)],
    )


def test_ties_share_the_lowest_rank(rows, skewed):
    expected = skewed.assign(
        rank=skewed.groupby("g")["x"].rank(method="min", na_option="top").astype(int)
    )
    assert_rows_equal(
        ordering.with_rank(rows, ["x"], "rank", ["g"]), pandas_to_rows(expected)
    )


def test_nulls_are_forward_filled_then_backfilled(rows, skewed):
    filled = (
        skewed.sort_values("n")
        .groupby("g")["x"]
        .transform(lambda values: values.ffill().bfill())
    )
    assert_rows_equal(
        ordering.fill_gaps(rows, "n", ["x"], ["g"]),
        pandas_to_rows(skewed.assign(x=filled)),
    )


def test_describe_is_exact(rows, skewed):
    expected = skewed.groupby("g")["x"].describe()
    expected.insert(1, "missing", skewed.groupby("g").size() - expected["count"])
    assert_rows_equal(
        aggregates.describe(rows, "x", ["g"]), pandas_to_rows(expected.reset_index())
    )


def test_histogram_includes_the_maximum(rows, skewed):
    counts, edges = np.histogram(skewed["x"].dropna(), 13)
    expected = zip(range(13), edges, counts, counts / counts.sum() / np.diff(edges))
    assert_rows_equal(aggregates.histogram(rows, "x", 13), expected)


def test_cross_tab_labels_are_case_sensitive(table):
    cells_df = table(
        [("p", "a.b", 1.0), ("p", "X", 2.0), ("q", "x", 3.0)],
        "r string, c string, v double",
    )
    pivot_df = aggregates.cross_tab(cells_df, "r", "c", "v")
    assert pivot_df.columns == ["r", "X (1)", "a.b", "x (3)"]
    assert_rows_equal(pivot_df, [("p", 2.0, 1.0, 0.0), ("q", 0.0, 0.0, 3.0)])


def test_large_group_yields_each_pair_once(table, monkeypatch):
    monkeypatch.setattr(joins, "MEMBERS_PER_CHUNK", 3)
    sizes = {"large": 40, "pair": 2, "alone": 1}
    members_df = table(
        [(name, n) for name, size in sizes.items() for n in range(size)],
        "g string, m int",
    )
    expected = [
        (name, *pair)
        for name, size in sizes.items()
        for pair in itertools.combinations(range(size), 2)
    ]
    assert_rows_equal(joins.co_membership_pairs(members_df, ["g"], "m"), expected)


def test_range_join_selects_lowest_numbered_matching_band(table):
    schema = "band_no int, label string, low double, high double"
    bands_df = table([(2, "wide", -100.0, 5.0), (1, "point", 3.0, 3.0)], schema)
    values_df = table(zip([-100.0, 3.0, 5.0, 5.1, 1e300, math.nan, None]), "x double")
    matched_df = (
        joins.join_first_matching_band(values_df, "x", bands_df)
        .dropna(subset="label")
        .drop("band_no")
    )
    assert_rows_equal(matched_df, [(-100.0, "wide"), (3.0, "point"), (5.0, "wide")])


def test_tier_lower_bounds_are_exclusive(table):
    values_df = table(zip([0.0, 10.0, 20.0, 30.0, 200.0]), "x double")
    tiers_df = features.assign_quantile_tiers(
        values_df, "x", {"Low": 0.5, "Medium": 0.75, "High": None}, 0, 100
    )
    assert [row.tier for row in tiers_df.orderBy("x").collect()] == [
        None,
        "Low",
        "Low",
        "Medium",
        None,
    ]


def test_flatten_json_uses_strict_parsing(table):
    # The malformed documents are synthetic.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}, {"n": 2}',
        '{"n": 1}]',
        "{'n': 1}",
        '[{"n": 1}]',
        "null",
        "",
        None,
    ]
    expected = {
        ' {"n": 2.0, "o": {"x": 1, "s": "\\u00e9", "b": true}, "other": 0} ': (
            True,
            2,
            1.0,
            "é",
            True,
        ),
        '{"n": 2.5, "o": {"x": "1", "s": 1, "b": "true"}}': (
            True,
            None,
            None,
            None,
            None,
        ),
        '{"n": 3000000000, "o": [1]}': (True, None, None, None, None),
        '{"n": 1, "n": 4, "x": 1, "x": 2}': (True, 4, None, None, None),
        **dict.fromkeys(malformed, (False, None, None, None, None)),
    }
    documents_df = table(
        [(text, text) for text in expected], "text string, json string"
    )
    flattened_df = cleaning.flatten_json(
        documents_df, "json", "n int, o struct<x: double, s: string, b: boolean>"
    )
    assert flattened_df.columns == ["text", "is_parsed", "n", "o_x", "o_s", "o_b"]
    assert {text: tuple(fields) for text, *fields in flattened_df.collect()} == expected
