"""Tests for task-local and join-based graph metrics against an adjacency-matrix reference implementation."""

import itertools

import numpy as np
import pytest

from tallyloom.operators.graphs import eigenvector, paths
from tallyloom.operators.graphs.communities import detect_communities
from tallyloom.plans import dramas, transit
from tallyloom.sources import schemas
from tests.support import assert_rows_equal, get_input_data_dir, run_sql, write_table

EDGES_SCHEMA = "graph int, a string, b string"
# 1: a 4-cycle with a pendant node, plus a disconnected edge. 2: two triangles joined by a bridge. 3: a single edge.
SMALL_GRAPHS = {
    1: ["ab", "bc", "cd", "ad", "de", "xy"],
    2: ["ab", "ac", "bc", "cd", "de", "df", "ef"],
    3: ["pq"],
}


class ReferenceGraph:
    """Reference graph metrics, with shortest paths computed from powers of the adjacency matrix."""

    def __init__(self, edges, nodes=()):
        self.edges = sorted(map(tuple, edges))
        self.nodes = sorted({*nodes, *itertools.chain(*edges)})
        self.at, self.n = {node: i for i, node in enumerate(self.nodes)}, len(
            self.nodes
        )
        self.linked = np.zeros((self.n, self.n))
        for a, b in edges:
            self.linked[self.at[a], self.at[b]] = self.linked[
                self.at[b], self.at[a]
            ] = 1
        self.hops, self.paths, walks = (
            np.full((self.n, self.n), np.inf),
            np.zeros((self.n, self.n)),
            np.eye(self.n),
        )
        for length in itertools.count():
            if not (is_new := (walks > 0) & np.isinf(self.hops)).any():
                break
            self.hops[is_new], self.paths[is_new], walks = (
                length,
                walks[is_new],
                walks @ self.linked,
            )
        self.connected, self.degree = np.isfinite(self.hops), self.linked.sum(axis=1)
        self.triangles = (self.linked @ self.linked * self.linked).sum(axis=1) / 2
        self.clustering = (
            2 * self.triangles / np.maximum(self.degree * (self.degree - 1), 1)
        )

    def share_through(self, a, b):
        """Return the fraction of shortest paths through ``a`` and then ``b``, summed over ordered node pairs."""
        on_path = self.connected & (
            np.add.outer(self.hops[a], self.hops[b]) + self.hops[a, b] == self.hops
        )
        return (
            np.outer(self.paths[a], self.paths[b])[on_path] / self.paths[on_path]
        ).sum()

    def dependency(self, node_idx):
        return self.share_through(node_idx, node_idx) - (
            2 * self.connected[node_idx].sum() - 1
        )

    def eigenvector(self, n_iterations=100):
        centrality = np.ones(self.n)
        for _ in range(n_iterations):
            centrality = centrality + self.linked @ centrality
            centrality /= np.linalg.norm(centrality)
        return centrality

    def components(self):
        return [self.nodes[row.argmax()] for row in self.connected]

    def split(self):
        """Return the graph after removing highest-betweenness edges until a component splits, or None if none can."""
        graph = self
        while graph.edges and len(set(graph.components())) == len(
            set(self.components())
        ):
            betweenness = [
                round(graph.share_through(self.at[a], self.at[b]), 6)
                for a, b in graph.edges
            ]
            graph = ReferenceGraph(
                np.delete(graph.edges, np.argmax(betweenness), axis=0).tolist(),
                self.nodes,
            )
        return None if graph is self else graph

    def community_rows(self):
        graph = self
        for level in (1, 2):
            if graph := graph and graph.split():
                yield from (
                    (level, *pair) for pair in zip(self.nodes, graph.components())
                )

    def load_rows(self):
        return [
            (a, b, self.share_through(self.at[a], self.at[b])) for a, b in self.edges
        ]

    def hop_rows(self):
        return [
            (self.nodes[a], self.nodes[b], self.hops[a, b])
            for a, b in zip(*np.triu(self.connected, 1).nonzero())
        ]


@pytest.fixture(scope="module")
def networks(spark, tmp_path_factory):
    _, links = run_sql(
        get_input_data_dir("sf0.001"),
        "SELECT 9, start_station, stop_station FROM transit_links",
    )
    links += [
        (graph_id, *edge) for graph_id, edges in SMALL_GRAPHS.items() for edge in edges
    ]
    links += [(1, "b", "a"), (1, "a", "a"), (1, "a", None), (4, "z", "z")]
    rows = [
        (graph_id, row_no, a, b, None, None)
        for row_no, (graph_id, a, b) in enumerate(links)
    ]
    valid_edges = {
        (graph_id, min(a, b), max(a, b))
        for graph_id, a, b in links
        if a and b and a != b
    }
    graphs = {
        graph_id: ReferenceGraph(
            [edge[1:] for edge in valid_edges if edge[0] == graph_id]
        )
        for graph_id in (1, 2, 3, 9)
    }
    return (
        write_table(
            tmp_path_factory.mktemp("transit"),
            "transit_links",
            schemas.TRANSIT_LINKS,
            rows,
        ),
        graphs,
    )


def test_centralities(spark, networks):
    data_dir, graphs = networks
    expected = []
    for graph_id, graph in graphs.items():
        for i, (node, eigenvector_score) in enumerate(
            zip(graph.nodes, graph.eigenvector())
        ):
            hops = graph.hops[i, graph.connected[i]]
            n_others = graph.n - 1
            closeness = (len(hops) - 1) ** 2 / (n_others * hops.sum())
            betweenness = graph.dependency(i) / max(n_others * (n_others - 1), 1)
            degree = graph.degree[i]
            metrics = (
                degree / n_others,
                closeness,
                betweenness,
                eigenvector_score,
                graph.clustering[i],
            )
            expected.append((graph_id, node, degree, *metrics))
    assert_rows_equal(transit.transit_centralities(spark, data_dir), expected)


def test_summaries(spark, networks):
    data_dir, graphs = networks
    expected = []
    for graph_id, graph in graphs.items():
        min_degree = graph.degree.min()
        max_degree = graph.degree.max()
        histogram = np.histogram(
            graph.degree, 6, (min_degree, max(max_degree, min_degree + 1))
        )[0].tolist()
        size_stats = (
            graph.n,
            len(graph.edges),
            len(set(graph.components())),
            len(graph.edges) / graph.n,
        )
        mean_hops = np.mean([hops for *_, hops in graph.hop_rows()])
        degree_stats = (min_degree, max_degree, graph.degree.mean(), histogram)
        expected.append(
            (graph_id, *size_stats, *degree_stats, mean_hops, graph.clustering.mean())
        )
    assert_rows_equal(transit.transit_summary(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (transit.transit_shortest_paths, ReferenceGraph.hop_rows),
        (transit.transit_edge_betweenness, ReferenceGraph.load_rows),
        (transit.transit_communities, ReferenceGraph.community_rows),
    ],
)
def test_shortest_paths_edge_betweenness_and_communities(spark, networks, job, rows):
    data_dir, graphs = networks
    assert_rows_equal(
        job(spark, data_dir),
        [(graph_id, *row) for graph_id, graph in graphs.items() for row in rows(graph)],
    )


def test_detects_communities_in_graphs_above_task_edge_limit(table):
    edges_df = table(
        [
            (graph_id, *edge)
            for graph_id, pairs in SMALL_GRAPHS.items()
            for edge in pairs
        ],
        EDGES_SCHEMA,
    )
    expected = [
        (graph_id, *row)
        for graph_id, pairs in SMALL_GRAPHS.items()
        for row in ReferenceGraph(pairs).community_rows()
    ]
    assert_rows_equal(detect_communities(edges_df, 2, max_task_edges=0), expected)


@pytest.fixture(scope="module")
def costars(rough):
    _, rows = run_sql(rough, "SELECT cast_ids FROM dramas WHERE cast_ids IS NOT NULL")
    casts = [
        sorted({int(entry) for entry in text.split(",") if entry.strip(" ").isdigit()})
        for (text,) in rows
    ]
    return ReferenceGraph(
        {pair for cast in casts for pair in itertools.combinations(cast, 2)},
        itertools.chain(*casts),
    )


def test_costar_centralities(spark, rough, costars):
    expected = zip(
        costars.nodes,
        costars.degree,
        costars.triangles,
        costars.clustering,
        costars.eigenvector(),
    )
    assert_rows_equal(dramas.costar_centralities(spark, rough), expected, 2e-8)


def test_costar_centralities_with_only_isolated_nodes(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "dramas",
        "drama_id bigint, cast_ids string",
        enumerate(["1", "2, 2, x", None]),
    )
    assert_rows_equal(
        dramas.costar_centralities(spark, data_dir),
        [(person, 0, 0, 0.0, 0.5**0.5) for person in (1, 2)],
    )


def test_distributed_power_iteration_with_early_stopping_and_hub_splitting(
    table, costars, monkeypatch
):
    monkeypatch.setattr(eigenvector, "_NEIGHBORS_PER_ROW", 10)
    edges_df = table(
        [(0, *edge) for edge in costars.edges], "graph int, a bigint, b bigint"
    )
    node_metrics = zip(costars.nodes, costars.eigenvector(), costars.degree)
    expected = [
        (0, node, centrality) for node, centrality, degree in node_metrics if degree
    ]
    assert_rows_equal(
        eigenvector.distributed_eigenvector_centrality(edges_df, 100, tolerance=1e-9),
        expected,
        2e-8,
    )


def test_sampled_betweenness_is_within_error_bounds(spark, rough, costars):
    estimates = dict(dramas.costar_betweenness_approx(spark, rough).collect())
    values = np.array([estimates[node] for node in costars.nodes])
    n_pairs = (costars.n - 1) * (costars.n - 2)
    assert values.sum() == pytest.approx(
        np.maximum(costars.hops[costars.connected] - 1, 0).sum() / n_pairs, rel=0.1
    )
    assert not values[(costars.degree < 2) | (costars.clustering == 1)].any()
    for i in np.argsort(-costars.degree)[:40]:
        assert values[i] == pytest.approx(costars.dependency(i) / n_pairs, abs=0.02)


def test_large_graph_betweenness_samples_node_pairs_without_full_traversal(
    table, monkeypatch
):
    monkeypatch.setattr(paths, "MAX_SWEPT_EDGES", 10)
    monkeypatch.delattr(paths, "path_totals")
    pairs = [*SMALL_GRAPHS[1], "ef", "eg", "fh", "gh", "fg"]
    graph = ReferenceGraph({tuple(pair) for pair in pairs})
    edges_df = table([(0, *pair) for pair in pairs], EDGES_SCHEMA)
    estimates = dict(
        paths.sampled_betweenness(
            edges_df, graph.n, 0.04, 0.1, seed=7, max_packed=0
        ).collect()
    )
    exact = np.array([graph.dependency(i) for i in range(graph.n)]) / (
        (graph.n - 1) * (graph.n - 2)
    )
    values = np.array([estimates[node] for node in graph.nodes])
    assert values == pytest.approx(exact, abs=0.04) and values.sum() == pytest.approx(
        exact.sum(), rel=0.1
    )
    assert list(values == 0) == list(exact == 0)
