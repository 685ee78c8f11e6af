"""Tests for maximum-likelihood gamma fits against known parameters and direct likelihood comparisons."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.operators.statistics import fit_gamma
from tallyloom.plans import catalog
from tests.support import assert_rows_equal, run_sql

COUNTS_SCHEMA = "group double, x double, copies bigint"


def log_likelihood(counts, shape, scale):
    log_normalizer = math.lgamma(shape) + shape * math.log(scale)
    return sum(
        n * ((shape - 1) * math.log(x) - x / scale - log_normalizer)
        for x, n in counts.items()
    )


def test_recovers_known_parameters(table):
    rng = np.random.default_rng(0)
    rows = [
        (shape, x, 1)
        for shape in (0.05, 1.0, 7.0, 1e9)
        for x in rng.gamma(shape, 3, 20_000)
    ]
    for fit in fit_gamma(
        table(rows, COUNTS_SCHEMA), "x", "copies", ["group"]
    ).collect():
        assert (fit.shape, fit.scale) == (
            pytest.approx(fit.group, rel=0.03),
            pytest.approx(3, rel=0.1),
        )


def test_large_shape_retains_precision_and_constant_values_give_null_fit(table):
    rows = [(1, 1e8 - 1, 10**12), (1, 1e8 + 1, 10**12), (None, 2, 5)]
    rows += [
        (None, invalid_value, 1) for invalid_value in (0, -1, None, math.nan, math.inf)
    ]
    normal_approximation = (
        1,
        2 * 10**12,
        1e8,
        1e16,
        1e-8,
        -(10**12) * (math.log(2 * math.pi) + 1),
    )
    fits_df = fit_gamma(table(rows, COUNTS_SCHEMA), "x", "copies", ["group"])
    assert_rows_equal(
        fits_df, [normal_approximation, (None, 5, 2.0, None, None, None)], 1e-10
    )


def test_rating_fits_have_higher_likelihood_than_perturbed_and_moment_estimates(
    spark, rough
):
    groups = defaultdict(Counter)
    query = "SELECT publisher, rating FROM reviews JOIN recipes USING (recipe_id) WHERE rating BETWEEN 1 AND 5"
    for publisher, rating in run_sql(rough, query)[1]:
        for key in [("all", ""), ("publisher", publisher)][
            : 1 + (publisher is not None)
        ]:
            groups[key][rating] += 1
    fits = catalog.rating_gamma_likelihood(spark, rough).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(groups)
    for scope, publisher, n, mean, shape, scale, likelihood in fits:
        counts = groups[scope, publisher]
        ratings = np.array(list(counts.elements()))
        assert (n, mean, shape is None) == (
            len(ratings),
            pytest.approx(ratings.mean()),
            len(counts) == 1,
        )
        if shape:
            assert (shape * scale, likelihood) == pytest.approx(
                (mean, log_likelihood(counts, shape, scale)), 1e-9
            )
            alt_shapes = (shape * 0.9999, shape * 1.0001, mean**2 / ratings.var())
            assert all(
                log_likelihood(counts, alt_shape, mean / alt_shape) < likelihood
                for alt_shape in alt_shapes
            )
