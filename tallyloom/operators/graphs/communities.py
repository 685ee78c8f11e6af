"""Communities by removing the most travelled edge again and again (Girvan and Newman, 2002)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, repartition_for_compute
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.packed import PackedGraph, component_labels, pack
from tallyloom.operators.graphs.paths import MAX_PACKED_EDGES, edge_betweenness
from tallyloom.operators.graphs.structure import degrees, node_type, split_by_size
from tallyloom.operators.ordering import top_k

# Beyond this size, sharing each removal's searches among tasks outweighs the jobs that it takes.
MAX_TASK_EDGES = 6000
# Betweenness values that agree to this many decimals tie, and the edge with the lowest ends goes first.
DECIMALS = 6


def detect_communities(
    edges: DataFrame,
    levels: int,
    max_task_edges: int = MAX_TASK_EDGES,
    max_packed: int = MAX_PACKED_EDGES,
) -> DataFrame:
    """``graph, level, node, community`` for each level, at which a graph has that many more components.

    A community is named by its lowest node. A level that a graph cannot reach has no rows.
    """

    def in_task(a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
        graph = PackedGraph(a, b)
        for level, labels in zip(
            range(1, levels + 1), _iter_local_splits(len(graph.nodes), graph.a, graph.b)
        ):
            yield np.full(len(labels), level), graph.nodes, graph.nodes[labels]

    small, large = split_by_size(edges, max_task_edges)
    packed = pack(repartition_for_compute(small, "graph"))
    found = flat_map_rows(
        packed,
        ["graph"],
        in_task,
        f"level int, node {node_type(edges)}, community {node_type(edges)}",
    )
    return (
        found
        if large is None
        else reduce(
            DataFrame.unionByName,
            _iter_distributed_splits(large, levels, max_packed),
            found,
        )
    )


def _iter_local_splits(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> Iterator[np.ndarray]:
    """The component labels after each split. Only the component that lost an edge is searched again."""
    labels, betweenness, stale = (
        component_labels(n_nodes, a, b),
        np.zeros(len(a)),
        np.ones(len(a), bool),
    )
    while len(a):
        if stale.any():
            part = PackedGraph(a[stale], b[stale])
            betweenness[stale] = (
                sum(
                    sweep.edge_dependency
                    for sweep in part.sweeps(np.arange(len(part.nodes)))
                )
                / 2
            )
        busiest = betweenness.round(DECIMALS).argmax()
        one_end, other_end = a[busiest], b[busiest]
        a, b, betweenness = (
            np.delete(column, busiest) for column in (a, b, betweenness)
        )
        stale = labels[a] == labels[one_end]
        labels = component_labels(n_nodes, a, b)
        if labels[one_end] != labels[other_end]:
            yield labels


def _iter_distributed_splits(
    edges: DataFrame, levels: int, max_packed: int
) -> Iterator[DataFrame]:
    """The same search with one distributed betweenness computation per removal, for all large graphs at once."""
    nodes = materialize(degrees(edges).drop("degree"))
    progress = None
    while progress is None or not progress.isEmpty():
        scored = materialize(edge_betweenness(edges, max_packed))
        ends = scored.select(
            "graph", F.explode(F.array("a", "b")).alias("node"), "component"
        )
        members = nodes.withColumn("component", F.col("node")).unionByName(ends)
        labels = members.groupBy("graph", "node").agg(
            F.min("component").alias("community")
        )
        counts = labels.groupBy("graph").agg(
            F.count_if(F.col("node") == F.col("community")).alias("parts"),
            F.count("*").alias("n_nodes"),
        )
        if progress is None:
            progress = counts.select(
                "graph", F.col("parts").alias("at_first"), F.lit(0).alias("reached")
            )
        level = (F.col("parts") - F.col("at_first")).cast("int")
        state = materialize(counts.join(progress, "graph").withColumn("level", level))

        just_split = state.where(F.col("level") > F.col("reached"))
        if not just_split.isEmpty():
            yield labels.join(just_split.select("graph", "level"), "graph")
        unfinished = state.where(
            (F.col("level") < levels) & (F.col("parts") < F.col("n_nodes"))
        )
        progress = unfinished.select(
            "graph", "at_first", F.col("level").alias("reached")
        )
        busiest = top_k(
            scored, 1, [F.round("betweenness", DECIMALS).desc(), "a", "b"], ["graph"]
        )
        remaining = scored.join(progress, "graph", "left_semi").join(
            busiest, ["graph", "a", "b"], "left_anti"
        )
        edges = as_table(remaining.select("graph", "a", "b"))
