"""Exact top-k inner product search with a vector-approximation file (Weber, Schek and Blott, 1998).

Each component is also stored in quantized form, as a cell index. Scanning the cells gives a lower and an upper bound
on each score. Exact vectors are then read in descending order of upper bound, until no unread vector can displace the
k-th result. With the negated score as the distance, this is the ascending order of the lower bounds.

The index is a columnar table of blocks, and a search has two phases. The filter phase compares each query batch with
the cells only. This gives each query a score threshold that k vectors are guaranteed to reach, and the few candidate
blocks that may reach it. The refinement phase shuffles only those blocks' exact vectors to the queries that need them.
In both phases a task accumulates results over a shard of blocks and emits a bounded number of values per query,
regardless of ties.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom.execution import estimate_task_count
from tallyloom.functions.numbers import is_finite
from tallyloom.llm.arrays import to_list_array
from tallyloom.llm.documents import materialize
from tallyloom.operators.batches import from_matrix, in_tiles, to_matrix
from tallyloom.operators.ordering import top_k

CELLS_PER_DIMENSION = 64
COMPONENTS_PER_BLOCK = 1 << 18

_CELL_COLUMNS = ("ids", "edges", "cells")
_CELL_BLOCKS_PER_SHARD = 64
_EXACT_BLOCKS_PER_SHARD = 16
_QUERY_BLOCKS_PER_BATCH = 8
_BOUNDS_PER_SCAN = 1 << 20
_MAX_READS_PER_QUERY_STEP = 64
_ROUNDING_TOLERANCE = 1e-9
_OVERFLOW_SENTINEL = 2**63 - 1


def _select_valid_vectors(df: DataFrame, id_col: str, component_type: str) -> DataFrame:
    vector = F.col("vector").cast(f"array<{component_type}>")
    all_finite = F.forall(
        "vector",
        lambda component: F.coalesce(is_finite(component.cast("double")), F.lit(False)),
    )
    valid_df = df.where(F.col(id_col).isNotNull() & all_finite)
    return valid_df.select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )


def _assign_vector_groups(
    df: DataFrame, dimensions: int, group_col: str, n_groups: int
) -> DataFrame:
    """Deduplicate rows, truncate or zero-pad vectors to ``dimensions``, and hash rows into ``n_groups`` groups."""
    vector = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0), dimensions - F.size("vector"))),
        1,
        dimensions,
    )
    group = F.pmod(F.xxhash64("id", "vector"), n_groups)
    return df.distinct().withColumns({group_col: group, "vector": vector})


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results saturate on 64-bit overflow."""
    scores = np.einsum("ij,ij->i", a, b)
    if scores.dtype.kind == "i":
        float_scores = np.einsum("ij,ij->i", a, b, dtype=float)
        overflowed = np.abs(float_scores - scores) > 2.0**63
        scores[overflowed] = np.where(
            float_scores[overflowed] > 0, _OVERFLOW_SENTINEL, -_OVERFLOW_SENTINEL
        )
    return scores


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each row, unordered, with -inf in place of missing or NaN values."""
    if values.shape[1] < k:
        values = np.hstack([values, np.full((len(values), k), -np.inf)])
    return np.fmax(np.partition(values, -k, axis=1)[:, -k:], -np.inf)


class QuantizedVectors:
    """Vectors quantized to cell indices. ``edges`` holds each dimension's roughly equal-frequency cell boundaries."""

    def __init__(self, ids: np.ndarray, edges: np.ndarray, cells: np.ndarray):
        self.ids = ids
        self.cells = cells.reshape(len(ids), -1)
        self.edges = edges.reshape(-1, self.cells.shape[1])

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-width of each vector's cell, slightly widened to absorb rounding error."""
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.edges[:-1], self.edges[1:])
        )
        return (low + high) / 2, (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )

    def bounds(
        self, ids: np.ndarray, queries: np.ndarray, query_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``query_rows`` in chunks, with the lower and upper bounds of their scores against every vector.

        A vector with the same id as the query gets bounds of -inf and NaN, so it never passes a threshold.
        """
        centres, radii = self.boxes()
        chunk_size = math.ceil(_BOUNDS_PER_SCAN / len(self.ids))
        for rows in (
            query_rows[start : start + chunk_size]
            for start in range(0, len(query_rows), chunk_size)
        ):
            query_chunk = queries[rows].astype(float)
            self_matches = np.nonzero(ids[rows, None] == self.ids)
            estimates = query_chunk @ centres.T
            margins = np.abs(query_chunk) @ radii.T
            lower_bounds = estimates - margins
            upper_bounds = np.add(estimates, margins, out=estimates)
            lower_bounds[self_matches], upper_bounds[self_matches] = -np.inf, np.nan
            yield rows, lower_bounds, upper_bounds


class Block(QuantizedVectors):
    """A block of exact vectors and their quantized cells."""

    def __init__(
        self, ids: np.ndarray, edges: np.ndarray, cells: np.ndarray, exact: np.ndarray
    ):
        super().__init__(ids, edges, cells)
        self.exact = exact.reshape(self.cells.shape)

    @classmethod
    def quantize(cls, ids: np.ndarray, exact: np.ndarray, n_cells: int) -> "Block":
        edges = np.quantile(
            exact, np.linspace(0, 1, n_cells + 1), axis=0, method="nearest"
        ).astype(float)
        cells = [
            np.searchsorted(splits, values, "right")
            for splits, values in zip(edges[1:-1].T, exact.T)
        ]
        return cls(ids, edges, np.stack(cells, axis=1).astype(np.int8), exact)


class Search:
    """Tracks the running top ``k`` vectors per query and the number of exact vectors read.

    ``assured`` is a per-query score threshold that at least k vectors in the whole index are known to reach.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        assured: np.ndarray | float = -np.inf,
    ):
        self.ids = ids
        self.queries = queries
        self.k = k
        self.n_read = 0
        self.found = np.zeros((len(ids), k), np.int64)
        self.scores = np.zeros((len(ids), k), queries.dtype)
        self.is_filled = np.zeros((len(ids), k), bool)
        self._assured = np.broadcast_to(assured, len(ids))

    def scan(self, block: Block, query_rows: np.ndarray | None = None) -> None:
        """Score the block's vectors that cannot be pruned by their bounds, for ``query_rows`` (default: all)."""
        query_rows = np.arange(len(self.ids)) if query_rows is None else query_rows
        for rows, lower, upper in block.bounds(self.ids, self.queries, query_rows):
            threshold = np.max(
                [
                    self._assured[rows],
                    self._kth_score(rows),
                    _top_k_values(lower, self.k).min(axis=1),
                ],
                axis=0,
            )
            chunk_rows, vector_rows = np.nonzero(upper >= threshold[:, None])
            self._read(
                block, rows[chunk_rows], vector_rows, upper[chunk_rows, vector_rows]
            )

    def _kth_score(self, rows: np.ndarray) -> np.ndarray:
        return np.where(self.is_filled[rows, -1], self.scores[rows, -1], -np.inf)

    def _read(
        self,
        block: Block,
        rows: np.ndarray,
        vector_rows: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Score each query's candidates by descending upper bound, until its k-th score exceeds the bounds left."""
        pending = np.lexsort((-upper_bounds, rows))
        batch_size = self.k
        while len(pending):
            in_batch = (
                np.arange(len(pending)) - np.searchsorted(rows[pending], rows[pending])
                < batch_size
            )
            batch = pending[in_batch]
            pending = pending[~in_batch]
            scores = _inner_products(
                self.queries[rows[batch]], block.exact[vector_rows[batch]]
            )
            self._keep_best(rows[batch], block.ids[vector_rows[batch]], scores)
            self.n_read += len(batch)
            pending = pending[upper_bounds[pending] >= self._kth_score(rows[pending])]
            batch_size = min(2 * batch_size, _MAX_READS_PER_QUERY_STEP)

    def _keep_best(
        self, rows: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_rows = np.unique(rows)
        row_indices, ranks = np.nonzero(self.is_filled[unique_rows])
        filled = unique_rows[row_indices], ranks
        rows = np.r_[filled[0], rows]
        vec_ids = np.r_[self.found[filled], vec_ids]
        scores = np.r_[self.scores[filled], scores]
        order = np.lexsort((vec_ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        best = order[ranks < self.k]
        slots = rows[best], ranks[ranks < self.k]
        self.found[slots], self.scores[slots], self.is_filled[slots] = (
            vec_ids[best],
            scores[best],
            True,
        )


def _find_candidate_blocks(batch: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top k lower bounds in a shard, and the blocks with an upper bound that reaches the k-th."""
    ids = batch["id"].to_numpy()
    top_lower = np.full((len(ids), k), -np.inf)
    max_upper = np.zeros((len(ids), len(shard)))
    if len(ids):
        queries = to_matrix(batch["vector"])
        for i in range(len(shard)):
            quantized = QuantizedVectors(
                *(shard[name][i].values.to_numpy() for name in _CELL_COLUMNS)
            )
            for rows, lower_bounds, upper_bounds in quantized.bounds(
                ids, queries, np.arange(len(ids))
            ):
                top_lower[rows] = _top_k_values(
                    np.hstack([top_lower[rows], _top_k_values(lower_bounds, k)]), k
                )
                max_upper[rows, i] = np.fmax.reduce(upper_bounds, axis=1)
    is_candidate = max_upper >= top_lower.min(axis=1, keepdims=True)
    block_ids = shard["block"].to_numpy()[np.nonzero(is_candidate)[1]]
    candidates = pa.StructArray.from_arrays(
        [block_ids, max_upper[is_candidate]], ["block", "ceiling"]
    )
    return pa.table(
        {
            "id": ids,
            "assured": from_matrix(top_lower),
            "chances": to_list_array(candidates, is_candidate.sum(axis=1)),
        }
    )


def _search_shard(candidates: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top k vectors from its candidate blocks in a shard."""
    ids = candidates["id"].to_numpy()
    candidate_blocks = candidates["blocks"].combine_chunks()
    query_rows = candidate_blocks.value_parent_indices().to_numpy()
    block_ids = candidate_blocks.flatten().to_numpy()
    search = Search(
        ids, to_matrix(candidates["vector"]), k, candidates["floor"].to_numpy()
    )
    for i, block_id in enumerate(shard["block"].to_pylist()):
        block = Block(
            *(shard[name][i].values.to_numpy() for name in (*_CELL_COLUMNS, "exact"))
        )
        search.scan(block, query_rows[block_ids == block_id])
    slots = np.nonzero(search.is_filled)
    return pa.table(
        {
            "query_id": ids[slots[0]],
            "vec_id": search.found[slots],
            "score": search.scores[slots],
        }
    )


class VectorApproximationFile:
    """A reusable search index over ``vectors`` (vec_id, vector), materialized in the shared directory.

    Integer vectors are scored exactly in 64 bits and all others as doubles; queries are cast to the same type. Rows
    with a null id, a null vector, or a null or non-finite component are dropped from both the index and the queries.
    Duplicate rows are removed, shorter vectors are zero-padded, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_cells: int = CELLS_PER_DIMENSION,
        components_per_block: int = COMPONENTS_PER_BLOCK,
    ):
        if not 1 <= n_cells <= 128:
            raise ValueError("A dimension has from 1 to 128 cells.")
        is_integral = isinstance(
            vectors.select("vector").schema[0].dataType.elementType, IntegralType
        )
        self._type = "bigint" if is_integral else "double"
        valid_df = _select_valid_vectors(vectors, "vec_id", self._type)
        n_rows, max_length = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._dimensions = max_length or 1
        rows_per_block = max(components_per_block // self._dimensions, 1)
        self._n_blocks = n_rows // rows_per_block + 1
        self._batch_size = _QUERY_BLOCKS_PER_BATCH * rows_per_block

        def build_block(group: pa.Table) -> pa.Table:
            block = Block.quantize(
                group["id"].to_numpy(), to_matrix(group["vector"]), n_cells
            )
            columns = {
                name: to_list_array(values.ravel(), [values.size])
                for name, values in vars(block).items()
            }
            return pa.table({"block": group["block"][:1], **columns})

        array_fields = f"ids array<bigint>, cells array<tinyint>, edges array<double>, exact array<{self._type}>"
        groups = _assign_vector_groups(
            valid_df, self._dimensions, "block", self._n_blocks
        ).groupBy("block")
        self.blocks = materialize(
            groups.applyInArrow(build_block, f"block bigint, {array_fields}")
        )

    def _shard_count(self, blocks_per_shard: int) -> int:
        return min(
            estimate_task_count(
                self.blocks.sparkSession, self._n_blocks, blocks_per_shard
            ),
            self._n_blocks,
        )

    def candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the candidate ``blocks`` per query (id, vector) and ``shard``, using only the quantized cells.

        ``floor`` is a lower bound on the query's k-th highest score.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_df = _select_valid_vectors(queries, "query_id", self._type)
        n_shards = self._shard_count(_CELL_BLOCKS_PER_SHARD)
        n_batches = query_df.count() // self._batch_size + 1
        query_df = _assign_vector_groups(query_df, self._dimensions, "batch", n_batches)
        cells = self.blocks.select(
            "block", *_CELL_COLUMNS, (F.col("block") % n_shards).alias("shard")
        )
        bounds = materialize(
            in_tiles(
                query_df.withColumn("shard", _explode_range(n_shards)),
                cells.withColumn("batch", _explode_range(n_batches)),
                ["batch", "shard"],
                lambda batch, shard: _find_candidate_blocks(batch, shard, k),
                "id bigint, assured array<double>, chances array<struct<block: bigint, ceiling: double>>",
                n_batches * n_shards,
            )
        )
        lower_bounds = top_k(
            bounds.select("id", F.explode("assured").alias("floor")),
            k,
            [F.desc("floor")],
            by=["id"],
        )
        shard = (F.col("block") % self._shard_count(_EXACT_BLOCKS_PER_SHARD)).alias(
            "shard"
        )
        return materialize(
            bounds.select("id", F.inline("chances"))
            .join(lower_bounds.where(F.col("rank") == k), "id")
            .where(F.col("ceiling") >= F.col("floor"))
            .groupBy("id", "floor", shard)
            .agg(F.collect_set("block").alias("blocks"))
            .join(query_df.drop("batch"), "id")
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top k inner products for each query (query_id, vector) as (query_id, rank, vec_id, score).

        Vectors with the same id as the query are excluded, and ties are broken by the smaller ``vec_id``. A query
        returns fewer than k rows if it has fewer candidates. Different queries with the same id share one ranking.
        The search fails only if an integer score in the result overflows 64 bits.
        """
        candidates = self.candidates(queries, k)
        n_tiles = candidates.count() // self._batch_size + self._shard_count(
            _EXACT_BLOCKS_PER_SHARD
        )
        # Mitigate skew by salting the queries of a hot shard (e.g. one with a high-norm vector) into several waves.
        wave_counts = materialize(
            candidates.groupBy("shard").agg(
                F.ceil(F.count("*") / self._batch_size).alias("n_waves")
            )
        )
        candidates = candidates.join(wave_counts, "shard").withColumn(
            "wave", F.pmod(F.xxhash64("id", "vector"), "n_waves")
        )
        required_blocks = materialize(
            candidates.select(
                "shard", "wave", F.explode("blocks").alias("block")
            ).distinct()
        )
        shard_results = in_tiles(
            candidates,
            self.blocks.join(required_blocks, "block"),
            ["shard", "wave"],
            lambda batch, shard: _search_shard(batch, shard, k),
            f"query_id bigint, vec_id bigint, score {self._type}",
            n_tiles,
        )
        ranked = top_k(shard_results, k, [F.desc("score"), "vec_id"], by=["query_id"])
        if self._type == "bigint":
            overflow_error = F.raise_error(
                "An inner product does not fit into 64 bits; search the vectors as doubles."
            )
            in_range = F.col("score").between(
                1 - _OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL - 1
            )
            ranked = ranked.withColumn(
                "score", F.when(in_range, F.col("score")).otherwise(overflow_error)
            )
        return ranked.select("query_id", "rank", "vec_id", "score")
