"""Tests that eigenvector centrality matches 100 power iterations using far fewer matrix-vector products."""

import numpy as np

from tallyloom.operators.graphs.eigenvector import distributed_eigenvector_centrality
from tests.support import assert_rows_equal


def test_similar_degree_hubs_match_full_power_iteration_with_few_shuffles(
    table, shuffled
):
    star_edges = [(0, leaf) for leaf in range(2, 42)] + [
        (1, leaf) for leaf in range(42, 81)
    ]
    shifted_adjacency, centrality = np.eye(81), np.ones(81)
    for a, b in star_edges:
        shifted_adjacency[a, b] = shifted_adjacency[b, a] = 1
    for _ in range(100):
        centrality = (
            shifted_adjacency
            @ centrality
            / np.linalg.norm(shifted_adjacency @ centrality)
        )
    cycle_edges = [(2, 0, 1), (2, 1, 2), (2, 2, 3), (2, 0, 3)]
    edges_df = table(
        [(1, *edge) for edge in star_edges] + cycle_edges,
        "graph int, a bigint, b bigint",
    )
    expected = [(1, *pair) for pair in enumerate(centrality)] + [
        (2, node, 0.5) for node in range(4)
    ]
    assert_rows_equal(
        distributed_eigenvector_centrality(edges_df, 100), expected, 1e-10
    )
    assert len(shuffled) < 40


def test_empty_edge_list_returns_no_rows(table):
    assert distributed_eigenvector_centrality(
        table([], "graph int, a bigint, b bigint"), 100
    ).isEmpty()
