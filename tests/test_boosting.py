"""Tests for gradient-boosted trees against an exact greedy split search on unbinned data."""

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.models import boosting
from tallyloom.operators.models.boosting import (
    Boosting,
    compute_bin_edges,
    fit_boosted_trees,
)
from tests.support import write_table

EXAMPLES_SCHEMA = "vector array<double>, label int"


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def fit_exact_greedy_tree(x, grad, hess, depth, params):
    """Fit a reference tree and return each row's leaf value and the (feature, gain) splits in depth-first order."""

    def score_node(mask):
        return grad[mask].sum() ** 2 / (hess[mask].sum() + params.penalty) / 2

    candidates = [
        (feature, values <= threshold)
        for feature, values in enumerate(x.T)
        for threshold in np.unique(values)
        if depth
    ]
    valid_splits = [
        (i, left)
        for i, left in candidates
        if min(hess[left].sum(), hess[~left].sum()) >= params.min_child_weight
    ]
    gains = [
        score_node(left) + score_node(~left) - score_node(slice(None))
        for _, left in valid_splits
    ]
    values = np.full(
        len(x), -params.learning_rate * grad.sum() / (hess.sum() + params.penalty)
    )
    if max(gains, default=0) <= 1e-6:
        return values, []
    feature, left = valid_splits[np.round(gains, 10).argmax()]
    splits = [(feature, max(gains))]
    for mask in (left, ~left):
        values[mask], child_splits = fit_exact_greedy_tree(
            x[mask], grad[mask], hess[mask], depth - 1, params
        )
        splits += child_splits
    return values, splits


def collect_subtree_splits(trees, node):
    if trees.left[node] == node:
        return []
    child_splits = collect_subtree_splits(
        trees, trees.left[node]
    ) + collect_subtree_splits(trees, trees.left[node] + 1)
    return [(trees.feature[node], trees.gain[node]), *child_splits]


def test_splits_match_exact_greedy_search(table):
    rng = np.random.default_rng(0)
    params = Boosting(10, depth=3, penalty=0.7, min_child_weight=1.3)
    x = np.column_stack(
        [rng.normal(size=(240, 2)), rng.integers(4, size=240), np.ones(240)]
    )
    labels = rng.normal([x[:, 0] * x[:, 1], x[:, 0], x[:, 2] - 2], 0.5).argmax(axis=0)
    examples_df = table(zip(x.tolist(), labels), EXAMPLES_SCHEMA)
    model = fit_boosted_trees(examples_df, 3, params)
    margins = np.zeros((240, 3))
    assert len(model.groves) == 10 and model.gains()[3] == 0
    for trees in model.groves:
        for label, p in enumerate(softmax(margins).T):
            values, splits = fit_exact_greedy_tree(
                x, p - (labels == label), p * (1 - p), params.depth, params
            )
            assert np.ravel(collect_subtree_splits(trees, label)) == pytest.approx(
                np.ravel(splits)
            )
            margins[:, label] += values
    predictions = model.transform(examples_df).toPandas()
    assert np.stack(predictions.probability) == pytest.approx(softmax(margins))
    assert list(predictions.prediction) == list(margins.argmax(axis=1))


def test_bin_edges_follow_quantiles_with_one_bin_for_hot_value(table, many_partitions):
    vectors = [[float(i**2), float(max(i - 49, 0)), float(i % 3)] for i in range(100)]
    edges = compute_bin_edges(
        table(zip(vectors, [0] * 100), EXAMPLES_SCHEMA), 3, 100, n_bins=4
    )
    assert [list(feature_edges) for feature_edges in edges] == [
        [600.5, 2450.5, 5550.5],
        [0.5, 25.5],
        [0.5, 1.5],
    ]


def test_large_input_reevaluates_few_prior_trees_and_fits_same_model(
    table, monkeypatch
):
    points = np.random.default_rng(5).random((80, 2))
    params = Boosting(rounds=4, depth=1)
    examples_df = table(
        zip(points.tolist(), (points.sum(axis=1) > 1).astype(int).tolist()),
        EXAMPLES_SCHEMA,
    )
    expected = fit_boosted_trees(examples_df, 2, params)

    reevaluated_counts = []
    original_grow = boosting._grow
    monkeypatch.setattr(boosting, "_LEAST_CELLS_PER_TASK", 1)
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: reevaluated_counts.append(len(args[1].args[0]))
        or original_grow(*args),
    )
    actual = fit_boosted_trees(examples_df, 2, params)
    assert reevaluated_counts == [0, 1, 0, 1]
    assert all(
        np.array_equal(a.value, b.value)
        for a, b in zip(actual.groves, expected.groves, strict=True)
    )
