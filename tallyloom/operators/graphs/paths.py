"""Shortest paths and betweenness. Work is partitioned by source node, so a single graph can use the whole cluster.

A graph with at most ``max_packed`` edges is replicated to every task that processes its sources, much like a
broadcast, so the search needs no shuffle regardless of path length. Larger graphs are searched with iterative joins.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, estimate_task_count
from tallyloom.functions.numbers import round_for_determinism
from tallyloom.functions.vectors import total
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.frontiers import FrontierSearch
from tallyloom.operators.graphs.meetings import BidirectionalSearch
from tallyloom.operators.graphs.packed import PackedGraph, component_labels, pack
from tallyloom.operators.graphs.structure import (
    degrees,
    node_type,
    split_by_size,
    with_ends,
)
from tallyloom.operators.ordering import with_row_number
from tallyloom.operators.sampling import hash_uniform

MAX_PACKED_EDGES = 2_000_000
INITIAL_SOURCE_SAMPLE_SIZE = 512
# Join-based search processes one row per source and edge, so larger graphs sample node pairs instead.
MAX_SWEPT_EDGES = 16_384
_MAX_PAIR_GROWTH = 256
# Sampling continues until the error tolerance spans this many standard errors.
CONFIDENCE_Z_SCORE = 4.5
_MIN_SOURCES_PER_CHUNK = 64
_EDGE_VISITS_PER_CHUNK = 1_000_000
_MAX_CHUNKS_PER_GRAPH = 256
_CHUNKS_PER_TASK = 200


def _pack_source_chunks(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one packed ``graph, a, b`` row per chunk of each graph's ``sources``, repartitioned across the cluster."""
    matched_sources = sources.join(edges.select("graph").distinct(), "graph")
    source_lists = matched_sources.groupBy("graph").agg(
        F.sort_array(F.collect_list("node")).alias("all")
    )
    size_by_work = _EDGE_VISITS_PER_CHUNK / F.size("a")
    size_by_max_chunks = F.size("all") / _MAX_CHUNKS_PER_GRAPH
    chunk_size = F.ceil(
        F.greatest(size_by_work, size_by_max_chunks, F.lit(_MIN_SOURCES_PER_CHUNK))
    ).cast("int")
    starts = F.sequence(F.lit(1), F.size("all"), chunk_size)
    graphs = materialize(
        pack(edges).join(source_lists, "graph").withColumn("starts", starts)
    )
    n_chunks = graphs.agg(F.sum(F.size("starts"))).first()[0] or 0
    chunk = F.explode(
        F.transform("starts", lambda start: F.slice("all", start, chunk_size))
    )
    chunks = graphs.select("graph", "a", "b", chunk.alias("sources"))
    return chunks.repartition(
        estimate_task_count(edges.sparkSession, n_chunks, _CHUNKS_PER_TASK)
    )


def hop_distances(edges: DataFrame, max_packed: int = MAX_PACKED_EDGES) -> DataFrame:
    """Return ``graph, a, b, hops`` for every connected pair of nodes, with a < b."""

    def compute_distances(
        a: np.ndarray, b: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple]:
        graph = PackedGraph(a, b)
        for sweep in graph.sweeps(np.searchsorted(graph.nodes, sources)):
            rows, targets = np.nonzero(
                (sweep.hops > 0)
                & (sweep.sources[:, None] < np.arange(len(graph.nodes)))
            )
            yield graph.nodes[sweep.sources[rows]], graph.nodes[targets], sweep.hops[
                rows, targets
            ]

    small, large = split_by_size(edges, max_packed)
    schema = f"a {node_type(edges)}, b {node_type(edges)}, hops int"
    distances = flat_map_rows(
        _pack_source_chunks(small, degrees(small)), ["graph"], compute_distances, schema
    )
    if large is None:
        return distances
    return distances.union(
        FrontierSearch(large, degrees(large))
        .hops()
        .where(F.col("source") < F.col("node"))
    )


def path_totals(
    edges: DataFrame, sources: DataFrame, max_packed: int = MAX_PACKED_EDGES
) -> DataFrame:
    """Aggregate shortest-path statistics per ``graph, node`` over searches from ``sources`` (graph, node).

    ``dependency`` sums the fractions of shortest paths through the node, and ``squares`` sums the squared per-source
    dependencies. ``reach`` (including the node itself) and ``distance_sum`` are set for sources and 0 for other nodes.
    """

    def compute_totals(
        a: np.ndarray, b: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple]:
        graph = PackedGraph(a, b)
        (reach, distance_sum), (dependency, squares) = (
            np.zeros((2, len(graph.nodes)), dtype) for dtype in (int, float)
        )
        for sweep in graph.sweeps(np.searchsorted(graph.nodes, sources)):
            reach[sweep.sources] = (sweep.hops >= 0).sum(axis=1)
            distance_sum[sweep.sources] = np.maximum(sweep.hops, 0).sum(axis=1)
            dependency += sweep.dependency.sum(axis=0)
            squares += (sweep.dependency**2).sum(axis=0)
        yield graph.nodes, reach, distance_sum, dependency, squares

    small, large = split_by_size(edges, max_packed)
    schema = f"node {node_type(edges)}, reach bigint, distance_sum bigint, dependency double, squares double"
    partials = flat_map_rows(
        _pack_source_chunks(small, sources), ["graph"], compute_totals, schema
    )
    if large is not None:
        search = FrontierSearch(
            large, sources.join(large.select("graph").distinct(), "graph")
        )
        distances = search.hops().selectExpr(
            "graph", "source AS node", "1 AS reach", "hops AS distance_sum"
        )
        grouped_flows = (
            search.flows()
            .where(F.col("node") != F.col("source"))
            .groupBy("graph", "source", "node")
        )
        dependencies = grouped_flows.agg(
            F.sum("share").alias("dependency"), (F.sum("share") ** 2).alias("squares")
        ).drop("source")
        all_nodes = (
            degrees(large)
            .join(sources.select("graph").distinct(), "graph")
            .select("graph", "node")
        )
        for partial_df in (all_nodes, distances, dependencies):
            partials = partials.unionByName(partial_df, allowMissingColumns=True)
    return _sum_by_node(partials)


def _sum_by_node(df: DataFrame) -> DataFrame:
    return df.groupBy("graph", "node").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in df.columns[2:]]
    )


def edge_betweenness(edges: DataFrame, max_packed: int = MAX_PACKED_EDGES) -> DataFrame:
    """Return each edge's ``betweenness`` over unordered pairs and its ``component``, labelled by the smallest node."""

    def compute_dependencies(
        a: np.ndarray, b: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple]:
        graph = PackedGraph(a, b)
        sweeps = graph.sweeps(np.searchsorted(graph.nodes, sources))
        labels = component_labels(len(graph.nodes), graph.a, graph.b)[graph.a]
        yield *graph.nodes[[graph.a, graph.b, labels]], sum(
            sweep.edge_dependency for sweep in sweeps
        )

    small, large = split_by_size(edges, max_packed)
    id_type = node_type(edges)
    schema = f"a {id_type}, b {id_type}, source {id_type}, share double"
    partials = flat_map_rows(
        _pack_source_chunks(small, degrees(small)),
        ["graph"],
        compute_dependencies,
        schema,
    )
    if large is not None:
        flows = FrontierSearch(large, degrees(large)).flows()
        partials = partials.unionByName(
            with_ends(flows, "node", "neighbor").select(partials.columns)
        )
    agg_exprs = (F.sum("share") / 2).alias("betweenness"), F.min("source").alias(
        "component"
    )
    return partials.groupBy("graph", "a", "b").agg(*agg_exprs)


def _required_sample_size(
    totals: DataFrame, n_sampled: int, n_linked: int, error: float, total_error: float
) -> float:
    """Estimate the sample size that meets both error tolerances, using the variance of the sources sampled so far."""
    # A path of k hops has k - 1 intermediate nodes.
    n_intermediate = F.when(
        F.col("reach") > 0, F.col("distance_sum") - F.col("reach") + 1
    )
    node_variance = (
        F.col("squares") / n_sampled - (F.col("dependency") / n_sampled) ** 2
    )
    max_variance, mean, variance = totals.agg(
        F.max(node_variance), F.avg(n_intermediate), F.var_pop(n_intermediate)
    ).first()
    if not mean:
        return 2 * n_sampled
    uncorrected_size = CONFIDENCE_Z_SCORE**2 * max(
        max_variance / (n_linked * error) ** 2, variance / (mean * total_error) ** 2
    )
    return uncorrected_size / (1 + uncorrected_size / n_linked)


def _sample_node_pairs(
    indexed_nodes: DataFrame, n_linked: int, pair_ids: range, seed: int
) -> DataFrame:
    """Sample two distinct nodes uniformly at random for each ``pair`` ID."""
    first = F.floor(hash_uniform(["id", F.lit(0)], seed) * n_linked)
    second = (
        first + 1 + F.floor(hash_uniform(["id", F.lit(1)], seed) * (n_linked - 1))
    ) % n_linked
    samples = indexed_nodes.sparkSession.range(pair_ids.start, pair_ids.stop).select(
        "id", F.explode(F.array(first, second))
    )
    endpoints_by_pair = (
        samples.toDF("pair", "number").join(indexed_nodes, "number").groupBy("pair")
    )
    pairs = endpoints_by_pair.agg(
        F.sort_array(F.collect_list(F.struct("node", "degree"))).alias("both")
    )
    return pairs.selectExpr("pair", "both.node AS ends", "both.degree AS degrees")


def _betweenness_from_pairs(
    edges: DataFrame,
    nodes: DataFrame,
    n_linked: int,
    error: float,
    total_error: float,
    seed: int,
) -> DataFrame | None:
    """Estimate each ``node``'s mean ``share`` of shortest paths from random pairs (Riondato and Kornaropoulos, 2016).

    The variance of a share is at most 1/4, which determines the sample size needed for ``error``. More pairs are
    sampled until the sum meets ``total_error``. Returns None if too few pairs have intermediate nodes, for example
    when all components are tiny.
    """
    search = BidirectionalSearch(edges, nodes)
    indexed_nodes = as_table(with_row_number(nodes, ["node"], "number", start=0))
    results, n_sampled, target_size = (
        None,
        0,
        (min_size := math.ceil((CONFIDENCE_Z_SCORE / error) ** 2 / 4)),
    )
    while target_size <= _MAX_PAIR_GROWTH * min_size:
        batch = as_table(
            search.inner_nodes(
                _sample_node_pairs(
                    indexed_nodes, n_linked, range(n_sampled, target_size), seed
                )
            )
        )
        results = batch if results is None else results.union(batch)
        n_sampled = target_size
        n_intermediate = F.round(total("shares"))
        mean, mean_square = results.agg(
            F.sum(n_intermediate) / n_sampled,
            F.sum(n_intermediate * n_intermediate) / n_sampled,
        ).first()
        required_size = (
            (CONFIDENCE_Z_SCORE / total_error) ** 2 * (mean_square / mean**2 - 1)
            if mean
            else _MAX_PAIR_GROWTH * n_sampled
        )
        if required_size <= n_sampled:
            shares = results.select(
                F.inline(F.arrays_zip("nodes", "shares")).alias("node", "share")
            )
            return shares.groupBy("node").agg(
                (round_for_determinism(F.sum("share"), decimals=6) / n_sampled).alias(
                    "share"
                )
            )
        target_size = math.ceil(1.2 * required_size)
    return None


def sampled_betweenness(
    edges: DataFrame,
    n_nodes: int,
    error: float,
    total_error: float,
    seed: int,
    max_packed: int = MAX_PACKED_EDGES,
) -> DataFrame:
    """Estimate the normalised ``betweenness`` of each ``node`` in one graph by sampling sources or node pairs.

    The sample grows until, based on its variance, every value is within the absolute tolerance ``error`` and their sum
    is within the relative tolerance ``total_error``. The number of sources needed does not grow with the graph, but
    each one requires a full traversal, so large unpacked graphs use pair sampling with the same tolerances.
    """
    nodes = as_table(degrees(edges))
    n_linked = nodes.count()
    if edges.count() > max(max_packed, MAX_SWEPT_EDGES):
        if (
            shares := _betweenness_from_pairs(
                edges, nodes, n_linked, error, total_error, seed
            )
        ) is not None:
            scale = n_linked * (n_linked - 1) / ((n_nodes - 1) * (n_nodes - 2))
            betweenness = (F.zeroifnull("share") * scale).alias("betweenness")
            return nodes.join(shares, "node", "left").select("node", betweenness)
    sample_key = hash_uniform(["node"], seed) * n_linked
    totals = None
    prev_target = 0
    target_size = INITIAL_SOURCE_SAMPLE_SIZE
    while prev_target < target_size:
        batch = path_totals(
            edges,
            nodes.where((sample_key >= prev_target) & (sample_key < target_size)),
            max_packed,
        )
        totals = materialize(
            batch if totals is None else _sum_by_node(totals.unionByName(batch))
        )
        prev_target = target_size
        n_sampled = totals.where(F.col("reach") > 0).count()
        if n_sampled < n_linked and n_sampled < (
            required_size := _required_sample_size(
                totals, n_sampled, n_linked, error, total_error
            )
        ):
            target_size = math.ceil(1.2 * max(required_size, prev_target))
    scale = (
        n_linked / n_sampled / ((n_nodes - 1) * (n_nodes - 2))
        if n_sampled and n_nodes > 2
        else 0.0
    )
    return totals.select(
        "node",
        (round_for_determinism("dependency", decimals=6) * scale).alias("betweenness"),
    )
