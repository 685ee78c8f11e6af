"""Shortest-path search with one join per BFS level, for graphs too large to pack into a single row."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import materialize
from tallyloom.operators.graphs.structure import arcs

_STATE_KEYS = ["graph", "source", "node"]


class FrontierSearch:
    """Breadth-first search from every ``graph, node`` in ``sources`` that also counts shortest paths."""

    def __init__(self, edges: DataFrame, sources: DataFrame):
        self._arcs = materialize(arcs(edges))
        self._levels = []
        frontier = sources.select(
            "graph", F.col("node").alias("source"), "node", F.lit(1.0).alias("paths")
        )
        while (
            not (frontier := materialize(frontier)).isEmpty() or len(self._levels) < 2
        ):
            self._levels.append(frontier)
            candidates = (
                frontier.join(self._arcs, ["graph", "node"])
                .groupBy("graph", "source", "neighbor")
                .sum("paths")
            )
            # In an undirected graph an arc leads at most one level back, so only the last two levels need checking.
            visited = reduce(DataFrame.unionByName, self._levels[-2:])
            frontier = candidates.toDF(*_STATE_KEYS, "paths").join(
                visited, _STATE_KEYS, "left_anti"
            )

    def hops(self) -> DataFrame:
        """Return ``graph, source, node, hops`` for every node reachable from a source, including the source itself."""
        levels = (
            level.select(*_STATE_KEYS, F.lit(hops).alias("hops"))
            for hops, level in enumerate(self._levels)
        )
        return reduce(DataFrame.unionByName, levels)

    def flows(self) -> DataFrame:
        """Return ``graph, source, node, neighbor, share``, where ``share`` is the source's Brandes dependency on that arc."""
        return reduce(DataFrame.unionByName, self._flows_by_level())

    def _flows_by_level(self) -> Iterator[DataFrame]:
        successors = self._levels[-1].withColumn("dependency", F.lit(0.0))
        for level in reversed(self._levels[:-1]):
            flow_per_path = successors.select(
                *_STATE_KEYS, (1 + F.zeroifnull("dependency")) / F.col("paths")
            )
            flows = materialize(
                level.join(self._arcs, ["graph", "node"])
                .join(
                    flow_per_path.toDF("graph", "source", "neighbor", "per_path"),
                    ["graph", "source", "neighbor"],
                )
                .select(
                    *_STATE_KEYS,
                    "neighbor",
                    (F.col("paths") * F.col("per_path")).alias("share"),
                )
            )
            yield flows
            successors = level.join(
                flows.groupBy(_STATE_KEYS).agg(F.sum("share").alias("dependency")),
                _STATE_KEYS,
                "left",
            )
