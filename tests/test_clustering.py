"""Tests for matrix decomposition and clustering against dense NumPy reference implementations."""

import itertools
import math
import re

import numpy as np
import pandas as pd
import pytest
from tallyloom.operators.vectors.merge_trees import (
    LINKAGES,
    cut_into_two_clusters,
    build_merge_tree,
)
from tallyloom.plans import dramas, dramas_sql, ingredients_sql
from tests.support import assert_rows_equal, run_sql, write_table


def load_dense_matrix(data_dir, entries_sql):
    entries = pd.DataFrame(
        run_sql(data_dir, entries_sql)[1], columns=["row", "column", "value"]
    )
    return entries.pivot(index="row", columns="column", values="value").fillna(0)


def distances(a, b):
    return np.array([np.linalg.norm(b - row, axis=1) for row in a])


@pytest.fixture(scope="module")
def ingredient_scores(rough):
    matrix = load_dense_matrix(rough, ingredients_sql.INGREDIENT_TFIDF)
    scores = matrix @ np.linalg.svd(matrix, full_matrices=False)[2].T
    return scores.iloc[
        :, : (scores.var().cumsum() < 0.8 * matrix.var().sum()).sum() + 1
    ]


def test_keyword_themes_match_dense_svd(spark, rough):
    matrix = load_dense_matrix(
        rough,
        f"SELECT drama_id, keyword, 1 FROM ({dramas_sql.DRAMA_KEYWORD_INDICATORS})",
    )
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    explained_ratios = singular_values**2 / matrix.to_numpy().sum()
    themes = dramas.keyword_themes(spark, rough).orderBy("component").collect()
    components = range(1, (explained_ratios.cumsum() < 0.8).sum() + 2)
    assert_rows_equal(
        [row[:4] for row in themes],
        zip(components, singular_values, explained_ratios, explained_ratios.cumsum()),
    )
    for theme, vector in zip(themes[:20], right_vectors):
        loadings = pd.Series(vector, matrix.columns)[theme.top_keywords].to_numpy()
        assert theme.loadings == pytest.approx(loadings * np.sign(loadings[0]))
        assert np.abs(loadings) == pytest.approx(np.sort(np.abs(vector))[:-11:-1])


@pytest.mark.parametrize("linkage", LINKAGES)
def test_merge_tree_matches_agglomerative_clustering_of_repeated_points(linkage):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(14, 3))
    sizes = rng.integers(1, 6, 14)

    def compute_linkage_distance(pair):
        a, b = (
            np.repeat(centroids[members], sizes[members], axis=0) for members in pair
        )
        ward = math.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(
            a.mean(axis=0) - b.mean(axis=0)
        )
        pairwise = distances(a, b)
        return {
            "single": pairwise.min(),
            "complete": pairwise.max(),
            "average": pairwise.mean(),
            "ward": ward,
        }[linkage]

    clusters, heights = [[i] for i in range(14)], []
    while len(clusters) > 1:
        pair = min(itertools.combinations(clusters, 2), key=compute_linkage_distance)
        heights.append(compute_linkage_distance(pair))
        clusters = [cluster for cluster in clusters if cluster not in pair] + [
            pair[0] + pair[1]
        ]
    tree = build_merge_tree(centroids, sizes, linkage)
    assert [merge.height for merge in tree] == pytest.approx(heights)
    assert cut_into_two_clusters(tree, 5) == [
        int((i in pair[0]) != (5 in pair[0])) for i in range(14)
    ]
