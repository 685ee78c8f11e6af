"""Shortest paths between given node pairs, using balanced bidirectional BFS (Borassi and Natale, 2016).

Each iteration expands the frontier with fewer outgoing edges, using one join with the adjacency lists. In a graph with
short paths the frontiers meet after visiting a small fraction of it, whereas a single-source BFS visits all of it.
"""

import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import materialize, pinned, estimate_task_count
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.structure import arcs, node_type

_NEIGHBORS_PER_ROW = 10_000
_LINKS_PER_TASK = 2_000_000


class _BfsLevel(NamedTuple):
    """One BFS level: its sorted ``nodes``, their shortest-path counts (``paths``) and total degree (``n_links``).

    For each incoming edge, ``parents`` holds an index into the previous level and ``children`` an index into this one.
    """

    nodes: np.ndarray
    paths: np.ndarray
    n_links: int
    parents: np.ndarray | None = None
    children: np.ndarray | None = None


def _pending_search_row(*ends: list[_BfsLevel]) -> tuple:
    active, opposite = sorted(ends, key=lambda levels: levels[-1].n_links)
    state = pickle.dumps(
        [[tuple(level) for level in levels] for levels in (active, opposite)]
    )
    return [state], [active[-1].n_links], [active[-1].nodes], [None]


def _start(ends: np.ndarray, degrees: np.ndarray) -> Iterator[tuple]:
    yield _pending_search_row(
        *([_BfsLevel(ends[[i]], np.ones(1), degrees[i])] for i in range(2))
    )


def _backpropagate_shares(
    levels: list[_BfsLevel], shares: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Propagate the last level's ``shares`` backwards, yielding nodes and shares for every level except the root."""
    for level, prev_level in zip(levels[:0:-1], levels[-2::-1]):
        yield level.nodes[shares > 0], shares[shares > 0]
        shares = (
            np.bincount(
                level.parents,
                (shares / level.paths)[level.children],
                len(prev_level.nodes),
            )
            * prev_level.paths
        )


def _expand_frontier(
    state: bytes,
    places: np.ndarray,
    lengths: np.ndarray,
    neighbors: np.ndarray,
    degrees: np.ndarray,
) -> Iterator[tuple]:
    active, opposite = (
        [_BfsLevel(*level) for level in levels] for levels in pickle.loads(state)
    )
    frontiers_intersect = (edge_mask := np.isin(neighbors, opposite[-1].nodes)).any()
    if not frontiers_intersect:
        # In an undirected graph, visited neighbours can only be in the current or previous level.
        edge_mask = ~np.isin(
            neighbors, np.concatenate([level.nodes for level in active[-2:]])
        )
    nodes, first_idx, children = np.unique(
        neighbors[edge_mask], return_index=True, return_inverse=True
    )
    parents = places.repeat(lengths)[edge_mask]
    path_counts = np.bincount(children, active[-1].paths[parents])
    active.append(
        _BfsLevel(
            nodes,
            path_counts,
            degrees[edge_mask][first_idx].sum(),
            parents,
            children.astype(np.int32),
        )
    )
    if frontiers_intersect:
        idx = opposite[-1].nodes.searchsorted(nodes)
        shares = (
            path_counts
            * opposite[-1].paths[idx]
            / (path_counts @ opposite[-1].paths[idx])
        )
        _, *inner_levels = *_backpropagate_shares(
            active, shares
        ), *_backpropagate_shares(
            opposite, np.bincount(idx, shares, len(opposite[-1].nodes))
        )
        if inner_levels:
            yield [None], [0], *(
                [np.concatenate(column)] for column in zip(*inner_levels)
            )
    elif len(nodes):
        yield _pending_search_row(active, opposite)


class BidirectionalSearch:
    """Bidirectional BFS over one graph's materialized ``edges`` and ``nodes`` (node, degree).

    The graph is stored as adjacency lists. The list of a high-degree node is split across several rows.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame):
        self._columns = f"state binary, n_links bigint, nodes array<{node_type(edges)}>, shares array<double>"
        self._tasks = estimate_task_count(
            edges.sparkSession, 2 * edges.count(), _LINKS_PER_TASK
        )
        nodes = nodes.select("node", "degree")
        directed_edges = (
            arcs(edges)
            .join(nodes.toDF("neighbor", "onward"), "neighbor")
            .join(nodes, "node")
        )
        salted_groups = directed_edges.groupBy(
            "node",
            F.pmod(
                F.xxhash64("neighbor"), F.ceil(F.col("degree") / _NEIGHBORS_PER_ROW)
            ),
        )
        neighbor_struct = F.struct(
            F.col("neighbor").alias("neighbors"),
            F.col("onward").cast("int").alias("degrees"),
        )
        adjacency = salted_groups.agg(F.collect_list(neighbor_struct).alias("all"))
        self._lists = pinned(
            adjacency.select("node", "all.neighbors", "all.degrees").repartition(
                self._tasks, "node"
            )
        )

    def inner_nodes(self, pairs: DataFrame) -> DataFrame:
        """Return the intermediate ``nodes`` of each ``pair`` and their ``shares`` of its shortest paths.

        ``pairs`` has a unique ``pair`` key, an array of two distinct ``ends`` and an array of their ``degrees``.
        Pairs with no intermediate nodes are omitted.
        """
        searches = materialize(flat_map_rows(pairs, ["pair"], _start, self._columns))
        results = []
        while n_links := searches.agg(F.sum("n_links")).first()[0]:
            pending = searches.where("n_links > 0")
            frontier = pending.select(
                "pair", F.posexplode("nodes").alias("place", "node")
            )
            adjacency = self._lists.join(
                frontier.repartition(self._tasks, "node").hint("shuffle_hash"), "node"
            )
            adjacency_struct = F.struct(
                "place", F.size("neighbors").alias("length"), "neighbors", "degrees"
            ).alias("answer")
            step_input = (
                adjacency.select("pair", adjacency_struct)
                .unionByName(pending.select("pair", "state"), allowMissingColumns=True)
                .repartition(
                    estimate_task_count(pairs.sparkSession, n_links, _LINKS_PER_TASK),
                    "pair",
                )
                .groupBy("pair")
                .agg(
                    F.first("state", ignorenulls=True).alias("state"),
                    F.collect_list("answer").alias("all"),
                )
                .withColumns(
                    {"places": F.col("all.place"), "lengths": F.col("all.length")}
                )
                .withColumns(
                    {
                        name: F.flatten(f"all.{name}")
                        for name in ("neighbors", "degrees")
                    }
                )
            )
            results.append(
                searches := materialize(
                    flat_map_rows(step_input, ["pair"], _expand_frontier, self._columns)
                )
            )
        return (
            reduce(DataFrame.union, results or [searches])
            .where("n_links = 0")
            .select("pair", "nodes", "shares")
        )
