"""Connected components by iterative graph contraction (based on Łącki, Mirrokni and Włodarczyk, 2018)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import mix64
from tallyloom.llm.documents import materialize
from tallyloom.operators.batches import Batches


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets with vectorized union-find, updating ``roots`` in place to the lowest index in each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _propose_representatives(step: int, batches: Batches) -> Batches:
    """For each node in a batch of edges, yield the node with the lowest hash priority in its batch-local component."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]),
            return_inverse=True,
        )
        priorities = mix64(mix64(nodes.view(np.uint64)) + np.uint64(step)).view(
            np.int64
        )
        order = np.argsort(priorities)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.argsort(order)[endpoints].reshape(2, -1))
        yield pa.record_batch(
            {
                "node": nodes[order],
                "leader": nodes[order][roots],
                "lot": priorities[order][roots],
            }
        )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(representatives.toDF(column, "next"), column, "left")
    return joined.withColumn(column, F.coalesce("next", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges (a, b), both non-null longs, with its component's representative (``leader``).

    Each iteration maps every node to the lowest-priority representative proposed by any batch, then rewrites the edges
    between representatives. Priorities are rehashed each time, so the iteration count is logarithmic in the graph size,
    even for a path graph. The edges of a high-degree node are never collected into one task: they only go through a
    partial aggregation and joins of materialized tables, where Spark can split skewed partitions.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        proposals = edges.mapInArrow(
            partial(_propose_representatives, len(mappings)),
            "node bigint, leader bigint, lot bigint",
        )
        mappings.append(
            materialize(
                proposals.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
            )
        )
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    representatives = mappings.pop()
    while mappings:
        representatives = _relabel(mappings.pop(), "leader", representatives)
    return representatives
