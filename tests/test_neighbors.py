"""Test dense and sparse nearest-neighbor search against brute force, with small block sizes to force many blocks."""

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.operators.batches import concatenated_ranges
from tallyloom.operators.vectors import similarity
from tests.support import assert_rows_equal

POINTS_SCHEMA = "group int, id bigint, label int, vector array<double>"


def make_sparse_vectors(spark, matrix, groups=1):
    rows, columns = matrix.nonzero()
    entries = {
        "id": rows,
        "feature": columns,
        "weight": matrix[rows, columns].astype(float),
        "group": rows % groups,
    }
    return similarity.l2_normalize_vectors(spark.createDataFrame(pa.table(entries)))


def brute_force_top_k(queries, items, k, groups=1):
    unit_queries, unit_items = (
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
        for matrix in (queries, items)
    )
    similarities = (
        unit_queries
        @ unit_items.T
        * (np.arange(len(queries))[:, None] % groups == np.arange(len(items)) % groups)
    )
    if queries is items:
        np.fill_diagonal(similarities, 0)
    return [
        (query_id, rank, item_id, scores[item_id])
        for query_id, scores in enumerate(similarities)
        for rank, item_id in enumerate(
            np.argsort(-scores.round(9), kind="stable")[:k], 1
        )
        if scores[item_id] > 0
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(similarity, "QUERY_ENTRIES_PER_BLOCK", 100)
    monkeypatch.setattr(similarity, "PRODUCTS_PER_TILE", 2000)
    monkeypatch.setattr(similarity, "_PRODUCTS_PER_STEP", 300)


@pytest.mark.parametrize(
    "common_features, groups, common_from", [(1, 1, 2000), (3, 2, 2000), (3, 1, 10**9)]
)
def test_sparse_search_with_common_features_matches_brute_force(
    spark, monkeypatch, small_tiles, common_features, groups, common_from
):
    monkeypatch.setattr(similarity, "PRODUCTS_OF_A_COMMON_FEATURE", common_from)
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 4, (200, 150)) * (rng.random((200, 150)) < 0.01)
    matrix[:150, :common_features] = rng.integers(1, 3, (150, common_features))
    vectors = make_sparse_vectors(spark, matrix, groups)
    assert_rows_equal(
        similarity.find_most_similar(vectors, vectors, 3, ["group"]),
        brute_force_top_k(matrix, matrix, 3, groups),
    )


def test_queries_with_only_common_features_return_exact_top_k(
    spark, monkeypatch, small_tiles
):
    monkeypatch.setattr(similarity, "PRODUCTS_OF_A_COMMON_FEATURE", 2000)
    rng = np.random.default_rng(6)
    frequencies = 3 / np.arange(1, 61) ** 1.5
    queries, items = (
        rng.random((n, 60)) * (rng.random((n, 60)) < frequencies) for n in (80, 500)
    )
    queries[:40, 6:] = 0
    result_df = similarity.find_most_similar(
        *(make_sparse_vectors(spark, matrix) for matrix in (queries, items)), 5
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, items, 5))


@pytest.mark.parametrize("common_features", [2, 20])
def test_search_avoids_all_pairs_products_for_common_features(
    spark, monkeypatch, common_features
):
    n_products = spark.sparkContext.accumulator(0)

    def concatenated_ranges_spy(starts, lengths):
        """Count one weight multiplication per index in the ranges, then delegate to `concatenated_ranges`."""
        n_products.add(int(lengths.sum()))
        return concatenated_ranges(starts, lengths)

    monkeypatch.setattr(similarity, "concatenated_ranges", concatenated_ranges_spy)
    monkeypatch.setattr(similarity, "PRODUCTS_OF_A_COMMON_FEATURE", 1_000_000)
    rng, n = np.random.default_rng(7), 3000
    rare_weights = 4 * rng.random((n, 1500)) * (rng.random((n, 1500)) < 0.002)
    matrix = np.hstack(
        [0.5 + rng.random((n, common_features)), rare_weights * common_features**0.5]
    )
    vectors = make_sparse_vectors(spark, matrix)
    assert_rows_equal(
        similarity.find_most_similar(vectors, vectors, 3),
        brute_force_top_k(matrix, matrix, 3),
    )
    assert 0 < n_products.value < common_features * n * n / 10
