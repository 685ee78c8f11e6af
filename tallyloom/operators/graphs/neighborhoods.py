"""Mean hop distances in one large graph, estimated with HyperLogLog neighbourhood sketches (Boldi and Vigna, 2013).

Each node starts with a sketch containing only itself and, on every hop, merges its neighbours' sketches by
register-wise maximum. The increase in estimated cardinality is the number of nodes at that distance. The graph is given
as groups of fully connected members, and sketches propagate through the groups, so the edge list is never materialized.
"""

import math
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize
from tallyloom.operators.graphs.components import connected_components
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.sparse_blocks import (
    Extent,
    Hop,
    Panel,
    SparseBlocks,
    from_panels,
)

# A sketch has 2^10 one-byte registers. The standard error is 3.3% for cardinalities and about 1% for mean distances.
REGISTER_BITS = 10

_HOPS_PER_CHECKPOINT = 3
_SKETCHES_PER_STEP = 256


class _ReachState(NamedTuple):
    """Named view of a panel. ``is_leaf`` marks nodes in exactly one group; ``heights`` holds register sums."""

    sketches: np.ndarray
    is_exact: np.ndarray
    is_leaf: np.ndarray
    heights: np.ndarray
    first_sizes: np.ndarray
    sizes: np.ndarray
    distances: np.ndarray
    n_hops: int
    grew: bool


def _drop_sketches(panel: Panel) -> Panel:
    """Zero the sketches to avoid shuffling them twice, since the merged group sketches already include them."""
    return np.zeros(panel[0].shape, np.uint8), *panel[1:]


_UNION_HOP = Hop(
    itemgetter(0), lambda _, sketches: sketches.max(axis=1), np.maximum, _drop_sketches
)


def estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each non-empty sketch with Ertl's (2017) estimator, which is valid at any size."""
    n_registers = sketches.shape[1]
    register_weights = np.append(0, 0.5 ** np.arange(1, 256))
    zero_ratio = 1 - np.count_nonzero(sketches, axis=1) / n_registers
    sigma = zero_ratio + sum(
        zero_ratio ** (2**k) * 2 ** (k - 1)
        for k in range(1, n_registers.bit_length() + 6)
    )
    batches = np.array_split(sketches, len(sketches) // _SKETCHES_PER_STEP + 1)
    weight_sums = np.concatenate(
        [register_weights[batch].sum(axis=1) for batch in batches]
    )
    return n_registers**2 / (2 * math.log(2)) / (n_registers * sigma + weight_sums)


def _sizes(sketches: np.ndarray, is_exact: np.ndarray) -> np.ndarray:
    return np.where(
        is_exact, np.count_nonzero(sketches, axis=1), estimate_cardinalities(sketches)
    )


def _init_sketches(bits: int, lots: np.ndarray, n_groups: np.ndarray) -> Panel:
    """Initialize one sketch per node from its hash in ``lots``. Negative values mark exactly counted nodes.

    The low bits select the register, and the trailing zeros of the remaining bits determine its value.
    """
    sketches = np.zeros((len(lots), 1 << bits), np.uint8)
    high_bits = lots >> bits | 1 << 62 - bits
    sketches[np.arange(len(lots)), lots % (1 << bits)] = register_sums = (
        np.bitwise_count(high_bits ^ high_bits - 1)
    )
    sizes = _sizes(sketches, lots < 0)
    return (
        sketches,
        lots < 0,
        n_groups == 1,
        register_sums,
        sizes,
        sizes,
        np.zeros(len(lots)),
        0,
        True,
    )


def _update_after_hop(panel: Panel, merged: np.ndarray) -> Panel:
    previous = _ReachState(*panel)
    register_sums = np.maximum(merged.sum(axis=1, dtype=np.uint32), previous.heights)
    n_hops = previous.n_hops + 1
    changed = register_sums > previous.heights
    sizes = previous.sizes.copy()
    sizes[changed] = np.maximum(
        _sizes(merged[changed], previous.is_exact[changed]), sizes[changed]
    )
    distances = previous.distances + n_hops * (sizes - previous.sizes)
    # After the first hop, a leaf's sketch adds nothing to those of the other members of its group.
    merged[previous.is_leaf] = 0
    updated = previous._replace(
        sketches=merged, heights=register_sums, sizes=sizes, distances=distances
    )
    return tuple(updated._replace(n_hops=n_hops, grew=bool(changed.any())))


def _mean_distance_table(nodes: pa.Array, panel: Panel) -> pa.Table:
    state = _ReachState(*panel)
    means = state.distances / (state.sizes - state.first_sizes)
    return pa.table({"node": nodes, "mean_distance": np.maximum(means, 1)})


def estimate_mean_distances(
    members: DataFrame, register_bits: int = REGISTER_BITS, seed: int = 7
) -> DataFrame:
    """Return each ``node``'s exact count of other reachable nodes (``n_reached``) and estimated ``mean_distance``.

    ``members`` has columns (group, node); an edge is a group of two. Sketches propagate until convergence, regardless
    of path length. In a component with no more nodes than registers, each node gets a dedicated register, so its
    distances are exact. Isolated nodes have a null mean.
    """
    members = as_table(members.select("group", "node").dropna().distinct())
    group_min_nodes = as_table(members.groupBy("group").agg(F.min("node").alias("a")))
    components = connected_components(
        members.withColumnRenamed("node", "b").join(group_min_nodes, "group")
    )
    reach_counts = as_table(
        components.groupBy("component").agg((F.count("*") - 1).alias("n_reached"))
    )
    is_small = F.col("n_reached") < 1 << register_bits
    node_rank = F.row_number().over(
        Window.partitionBy("component", F.when(~is_small, F.col("node"))).orderBy(
            "node"
        )
    )
    node_hash = F.when(is_small, -node_rank).otherwise(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "node"), 1)
    )
    nodes = as_table(
        components.join(reach_counts, "component").select(
            "node", "n_reached", node_hash.alias("lot")
        )
    )

    incidence = members.join(nodes.where("n_reached > 0"), "node").select(
        "group", "node", F.lit(1), "lot"
    )
    n_blocks = Extent(group_min_nodes.count(), nodes.count(), members.count()).n_blocks(
        nodes.sparkSession, 1 << register_bits
    )
    graph = SparseBlocks(
        materialize(incidence.toDF("key", "feature", "weight", "lot")), n_blocks
    )
    panels = graph.first_panels(partial(_init_sketches, register_bits))
    has_changed = True
    while has_changed:
        panels = graph.propagate(
            panels, _UNION_HOP, [_update_after_hop] * _HOPS_PER_CHECKPOINT
        )
        has_changed = (
            not from_panels(panels, lambda panel: panel[-1:], "grew boolean")
            .where("grew")
            .isEmpty()
        )
    means = graph.per_feature(
        panels, _mean_distance_table, f"node {graph.feature_type}, mean_distance double"
    )
    return nodes.drop("lot").join(as_table(means), "node", "left")


def closeness(distances: DataFrame) -> DataFrame:
    """Add each node's ``closeness`` and the global ``avg_path_length`` to the output of ``estimate_mean_distances``.

    Closeness is scaled by the fraction of other nodes that are reachable.
    """
    n_reached = F.col("n_reached").cast("double")
    mean_distance = F.col("mean_distance")
    avg_path_length = F.try_divide(
        F.sum(n_reached * mean_distance), F.sum(n_reached)
    ).alias("avg_path_length")
    with_summary = join_group_summary(
        distances, distances.agg((F.count("*") - 1).alias("n_others"), avg_path_length)
    )
    node_closeness = F.zeroifnull(
        F.try_divide(n_reached, F.col("n_others") * mean_distance)
    ).alias("closeness")
    return with_summary.select(*distances.columns, node_closeness, "avg_path_length")
