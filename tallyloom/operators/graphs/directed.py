"""Degrees, reachability and strongly connected components of directed graphs (distinct arcs ``graph, a, b``, a to b).

Reachability is propagated as bitsets, with one bit per source and sources numbered in ascending order. A node's
popcount in each direction gives its reachability counts, and the lowest bit set in both identifies its strongly
connected component. Sources are processed in chunks, which spreads the work across tasks without a row per node pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, repartition_for_compute
from tallyloom.operators.batches import concatenated_ranges, flat_map_rows
from tallyloom.operators.graphs.packed import pack
from tallyloom.operators.graphs.structure import node_type, split_by_size
from tallyloom.operators.ordering import with_row_number

MAX_PACKED_ARCS = 250_000
SOURCES_PER_CHUNK = 1024

_NODE_KEYS = ["graph", "node"]


def directed_degrees(arcs: DataFrame) -> DataFrame:
    """Return ``graph, node, in_degree, out_degree`` for every node with at least one arc."""
    endpoints = arcs.select(
        "graph",
        F.stack(F.lit(2), "a", F.lit(False), "b", F.lit(True)).alias("node", "is_head"),
    )
    in_degree = F.count_if("is_head")
    return endpoints.groupBy(_NODE_KEYS).agg(
        in_degree.alias("in_degree"), (F.count("*") - in_degree).alias("out_degree")
    )


def _reachability_bitsets(
    n_nodes: int, tails: np.ndarray, heads: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return each node's bitset of the ``sources`` that can reach it, as a row of 64-bit words."""
    heads = heads[np.argsort(tails)]
    out_degrees = np.bincount(tails, minlength=n_nodes)
    arc_offsets, (word, bit) = np.cumsum(out_degrees) - out_degrees, np.divmod(
        np.arange(len(sources), dtype=np.uint64), 64
    )
    bitsets = np.zeros((n_nodes, word[-1] + 1), np.uint64)
    frontier = sources
    bitsets[sources, word] = 1 << bit
    while frontier.size:
        targets = heads[
            concatenated_ranges(arc_offsets[frontier], out_degrees[frontier])
        ]
        new_bits = (
            np.repeat(bitsets[frontier], out_degrees[frontier], axis=0)
            & ~bitsets[targets]
        )
        arcs, words = np.nonzero(new_bits)
        np.bitwise_or.at(
            bitsets.ravel(),
            targets[arcs] * bitsets.shape[1] + words,
            new_bits[arcs, words],
        )
        frontier = np.unique(targets[arcs])
    return bitsets


def _reachability_in_tasks(
    arcs: DataFrame, nodes: DataFrame, sources_per_chunk: int
) -> DataFrame:
    """Count each node's downstream and upstream sources per chunk, and find the lowest mutually reachable source.

    Nodes with no path to or from any source in a chunk produce no row for that chunk.
    """

    def process_chunk(
        a: np.ndarray, b: np.ndarray, first_source: int
    ) -> Iterator[tuple]:
        node_ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
        sources, (tails, heads) = np.arange(len(node_ids))[first_source:][
            :sources_per_chunk
        ], endpoints.reshape(2, -1)
        downstream = _reachability_bitsets(len(node_ids), heads, tails, sources)
        upstream = _reachability_bitsets(len(node_ids), tails, heads, sources)
        connected = np.flatnonzero((downstream | upstream).any(axis=1))
        mutual = (downstream & upstream)[connected]
        word_index = (mutual > 0).argmax(axis=1)
        lowest_word = mutual[np.arange(len(connected)), word_index]
        first_mutual = (
            first_source
            + 64 * word_index
            + np.bitwise_count(lowest_word ^ lowest_word - 1)
            - 1
        )
        counts = [
            np.bitwise_count(bitsets[connected]).sum(axis=1, dtype=np.int64)
            for bitsets in (downstream, upstream)
        ]
        yield node_ids[connected], *counts, pa.array(
            node_ids.take(first_mutual, mode="clip"), mask=lowest_word == 0
        )

    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(sources_per_chunk))
    )
    replicated = (
        pack(arcs)
        .join(nodes.groupBy("graph").count(), "graph")
        .withColumn("first_source", chunk_starts)
    )
    schema = f"node {node_type(arcs)}, n_down bigint, n_up bigint, first_mutual {node_type(arcs)}"
    return flat_map_rows(
        repartition_for_compute(replicated, "graph", "first_source"),
        ["graph"],
        process_chunk,
        schema,
    )


def _reachability_by_joins(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the same partial results for 64-source chunks, with one join per hop that propagates only new bits."""
    numbered_nodes = as_table(with_row_number(nodes, ["node"], "number", ["graph"], 0))
    state_keys = [*_NODE_KEYS, "is_up", "word"]
    both_directions = F.stack(
        F.lit(2), "a", "b", F.lit(True), "b", "a", F.lit(False)
    ).alias("node", "next", "is_up")
    adjacency = as_table(arcs.select("graph", both_directions))
    seed_exprs = (
        "explode(array(true, false)) AS is_up",
        "number div 64 AS word",
        "shiftleft(1L, int(number % 64)) AS news",
    )
    bitsets = numbered_nodes.selectExpr(*_NODE_KEYS, *seed_exprs).withColumn(
        "bits", F.col("news")
    )
    while not (frontier := bitsets.where("news != 0")).isEmpty():
        messages = frontier.join(adjacency, [*_NODE_KEYS, "is_up"]).selectExpr(
            "graph", "next", "is_up", "word", "0L", "news"
        )
        grouped = (
            bitsets.selectExpr(*state_keys, "bits", "0L AS news")
            .union(messages)
            .groupBy(state_keys)
        )
        known_bits = F.bit_or("bits")
        incoming_bits = F.bit_or("news")
        updates = known_bits.bitwiseOR(incoming_bits).alias(
            "bits"
        ), incoming_bits.bitwiseAND(F.bitwise_not(known_bits)).alias("news")
        bitsets = as_table(grouped.agg(*updates))

    downstream, upstream = (
        F.bit_or(F.when(F.col("is_up") == is_up, F.col("bits")).otherwise(0))
        for is_up in (False, True)
    )
    words = bitsets.groupBy(*_NODE_KEYS, "word").agg(
        downstream.alias("down"), upstream.alias("up")
    )
    lowest_bit = (
        F.nullif(
            F.instr(F.reverse(F.bin(F.col("down").bitwiseAND(F.col("up")))), "1"),
            F.lit(0),
        )
        - 1
    )
    node_lookup = numbered_nodes.select(
        "graph", "number", F.col("node").alias("first_mutual")
    )
    resolved = as_table(
        words.withColumn("number", 64 * F.col("word") + lowest_bit)
    ).join(node_lookup, ["graph", "number"], "left")
    return resolved.select(
        *_NODE_KEYS, F.bit_count("down"), F.bit_count("up"), "first_mutual"
    )


def directed_reachability(
    arcs: DataFrame,
    max_packed_arcs: int = MAX_PACKED_ARCS,
    sources_per_chunk: int = SOURCES_PER_CHUNK,
) -> DataFrame:
    """Return each node's degrees and how many other nodes it reaches (``n_downstream``) or is reached by (``n_upstream``).

    ``strong_component`` is the lowest node in its strongly connected component. Graphs with at most ``max_packed_arcs``
    arcs are replicated to the tasks that process their source chunks. Larger graphs get the same result using joins.
    """
    degrees, (small_graphs, large_graphs) = materialize(
        directed_degrees(arcs)
    ), split_by_size(arcs, max_packed_arcs)
    partials = _reachability_in_tasks(small_graphs, degrees, sources_per_chunk)
    if large_graphs is not None:
        partials = partials.union(
            _reachability_by_joins(
                large_graphs, directed_degrees(large_graphs).select(_NODE_KEYS)
            )
        )
    totals = [
        (F.sum(f"n_{direction}") - 1).alias(f"n_{direction}stream")
        for direction in ("down", "up")
    ]
    return degrees.join(
        partials.groupBy(_NODE_KEYS).agg(
            *totals, F.min("first_mutual").alias("strong_component")
        ),
        _NODE_KEYS,
    )
