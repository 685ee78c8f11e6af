"""Test sketch-based distance estimates and directed reachability against breadth-first search from every node."""

import re

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.graphs.directed import directed_reachability
from tallyloom.operators.graphs.neighborhoods import closeness, estimate_mean_distances
from tallyloom.plans import dramas
from tests.support import assert_rows_equal, get_input_data_dir, run_sql


def compute_shortest_path_lengths(adjacency):
    """Return all-pairs shortest path lengths, with 0 for unreachable pairs."""
    frontier = visited = np.eye(len(adjacency), dtype=bool)
    distances = np.zeros(adjacency.shape, int)
    while (
        frontier := (frontier.astype(np.float32) @ adjacency.astype(np.float32) > 0)
        & ~visited
    ).any():
        distances[frontier], visited = distances.max() + 1, visited | frontier
    return distances


def test_closeness_is_exact_for_small_components_regardless_of_diameter(table):
    path_rows = [
        (edge, f"p{edge + offset}") for edge in range(7) for offset in range(2)
    ]
    other_rows = [(10, "a"), (10, "b"), (10, "c"), (11, "alone"), (None, "x")]
    members_df = table(path_rows + path_rows + other_rows, "group int, node string")
    means = [sum(abs(node - other) for other in range(8)) / 7 for node in range(8)]
    expected = [(f"p{node}", 7, mean, 7 / 11 / mean) for node, mean in enumerate(means)]
    expected += [(node, 2, 1.0, 2 / 11) for node in "abc"] + [("alone", 0, None, 0.0)]
    assert_rows_equal(
        closeness(estimate_mean_distances(members_df)),
        [(*row, (7 * sum(means) + 6) / (56 + 6)) for row in expected],
    )


def test_path_length_is_null_without_edges(table):
    result_df = closeness(
        estimate_mean_distances(table([(1, 5)], "group int, node bigint"))
    )
    assert_rows_equal(result_df, [(5, 0, None, 0.0, None)])


def test_costar_closeness_is_within_error_bounds(spark):
    casts = run_sql(
        get_input_data_dir("sf0.01"),
        "SELECT drama_id, trim(unnest(split(cast_ids, ','))) FROM dramas",
    )[1]
    roles_pdf = pd.DataFrame(
        [
            (drama_id, int(cast_id))
            for drama_id, cast_id in casts
            if re.fullmatch("[0-9]{1,18}", cast_id)
        ]
    )
    incidence_pdf = pd.crosstab(roles_pdf[1], roles_pdf[0]).astype(float)
    distances = compute_shortest_path_lengths(
        incidence_pdf.to_numpy() @ incidence_pdf.to_numpy().T > 0
    )
    n_reached = np.count_nonzero(distances, axis=1)

    result_pdf = (
        dramas.costar_closeness_approx(spark, get_input_data_dir("sf0.01"))
        .orderBy("person_id")
        .toPandas()
    )
    assert list(result_pdf.person_id) == list(incidence_pdf.index) and list(
        result_pdf.n_reached
    ) == list(n_reached)
    errors = np.abs(result_pdf.mean_distance * n_reached / distances.sum(axis=1) - 1)[
        n_reached > 0
    ]
    assert (
        n_reached.max() > 1024
        and 0 < errors.mean(skipna=False) < 0.015
        and errors.max() < 0.05
    )
    assert list(result_pdf.closeness) == pytest.approx(
        list((n_reached / (len(n_reached) - 1) / result_pdf.mean_distance).fillna(0))
    )
    assert list(result_pdf.avg_path_length.unique()) == pytest.approx(
        [distances.sum() / n_reached.sum()], rel=0.015
    )


@pytest.mark.parametrize("max_packed", [5, 10**6])
def test_task_local_and_join_based_directed_reachability_match_bfs(table, max_packed):
    rng = np.random.default_rng(2)
    tiers = rng.integers(3, size=150)
    adjacency = (
        (rng.random((150, 150)) < 0.12)
        & (tiers[:, None] <= tiers)
        & (tiers > 0)
        & ~np.eye(150, dtype=bool)
    )
    reachable = (compute_shortest_path_lengths(adjacency) > 0) | np.eye(150, dtype=bool)
    counts = (
        adjacency.sum(axis=0),
        adjacency.sum(axis=1),
        reachable.sum(axis=1) - 1,
        reachable.sum(axis=0) - 1,
    )
    expected = [
        (1, *row)
        for row in zip(range(150), *counts, (reachable & reachable.T).argmax(axis=1))
    ]
    expected += [(2, 0, 0, 1, 2, 0, 0), (2, 1, 2, 1, 1, 2, 1), (2, 2, 1, 1, 1, 2, 1)]
    edges = [(1, *edge) for edge in np.argwhere(adjacency)] + [
        (2, 0, 1),
        (2, 1, 2),
        (2, 2, 1),
    ]
    result_df = directed_reachability(
        table(edges, "graph int, a bigint, b bigint"), max_packed, sources_per_chunk=70
    )
    assert_rows_equal(result_df, expected)
