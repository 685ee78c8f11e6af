"""Exact top-k cosine similarity search between sparse vectors, given as rows of (id, feature, weight >= 0).

Joining on the feature would shuffle one row per query, item and shared feature, which is quadratic for
frequent words and highly active users. Instead, queries are partitioned into blocks, and the items that share
a feature with a block are sharded according to that block's workload. Each (block, shard) tile is multiplied
within one task, which emits only the top k per query.

High-frequency features would still produce a near cross join. They are excluded from the first multiplication,
and each query is then compared only with the items that its current k-th score cannot prune. This follows
MaxScore (Turtle and Flood, 1995), with the Cauchy-Schwarz inequality as the upper bound.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.operators.batches import concatenated_ranges, in_tiles
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import top_k

# Similarities are rounded to this many decimals for ranking, and ties go to the lower id.
DECIMALS = 9
QUERY_ENTRIES_PER_BLOCK = 50_000
ITEM_ENTRIES_PER_TILE = 250_000
PRODUCTS_PER_TILE = 20_000_000
# A feature is common if pairing all queries and items that have it takes more products than this.
PRODUCTS_OF_A_COMMON_FEATURE = PRODUCTS_PER_TILE
# The dense accumulator may allocate up to this many cells per product, which limits the size of each step.
_MAX_DENSE_CELLS_PER_PRODUCT = 16
_PRODUCTS_PER_STEP = (1 << 20) // _MAX_DENSE_CELLS_PER_PRODUCT
_EXTRA_CANDIDATES = 12
_LEVELS_PER_HALVING = 2
_TIE_MARGIN = 2 * 10.0**-DECIMALS
# Makes a pair a candidate without measurably changing its score.
_PLACEHOLDER_WEIGHT = 1e-100


def l2_normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the positive entries, scale each vector to unit L2 norm and materialize the result for reuse."""
    positive = vectors.where(F.col("weight") > 0)
    norms = positive.groupBy("id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length")
    )
    normalized = positive.join(as_table(norms), "id").withColumn(
        "weight", F.col("weight") / F.col("_length")
    )
    return as_table(normalized.select(vectors.columns))


def find_most_similar(
    queries: DataFrame, items: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each query's top ``k`` same-group items that share a feature, as ``id, rank, neighbor_id, similarity``.

    Both inputs must come from ``l2_normalize_vectors``. If they are the same DataFrame, self-matches are excluded.
    """
    skip_self = queries is items
    tiles = _TiledProduct(queries, items, by)
    if (common := tiles.common_features()).isEmpty():
        candidates = tiles.best(k, skip_self)
    else:
        candidates = _find_candidate_pairs(
            queries, items, as_table(common), k, skip_self
        )
    return _rank_neighbors(candidates, k).select(
        "id", "rank", "neighbor_id", "similarity"
    )


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, k, [F.desc("rounded"), "neighbor_id"], ["id"])


class _TiledProduct:
    """Sparse matrix product of each group's queries and items, partitioned into tiles of bounded size."""

    def __init__(self, queries: DataFrame, items: DataFrame, by: Sequence[str]):
        n_blocks = queries.groupBy(*by).agg(
            F.ceil(F.count("*") / QUERY_ENTRIES_PER_BLOCK).alias("blocks")
        )
        self._queries = join_group_summary(queries, n_blocks, by).withColumn(
            "block", F.pmod(F.xxhash64("id"), "blocks")
        )
        query_freq = self._queries.groupBy(*by, "block", "feature").count()
        item_freq = items.groupBy(*by, "feature").agg(F.count("*").alias("n_items"))
        costs = query_freq.join(item_freq, [*by, "feature"]).withColumn(
            "products", F.col("count") * F.col("n_items")
        )
        self._items = items
        self._by = by
        self._demand = as_table(costs)

    def common_features(self) -> DataFrame:
        feature_costs = self._demand.groupBy(*self._by, "feature").agg(
            F.sum("products").alias("products")
        )
        return feature_costs.where(
            F.col("products") > PRODUCTS_OF_A_COMMON_FEATURE
        ).drop("products")

    def _shards(self, unlisted: DataFrame | None) -> DataFrame:
        """Compute the number of ``shards`` per block, counting all ``unlisted`` entries of each matched item."""
        block_keys = [*self._by, "block"]
        vector_keys = [*self._by, "id"]
        n_shards = F.ceil(
            F.greatest(
                F.sum("products") / PRODUCTS_PER_TILE,
                F.sum("n_items") / ITEM_ENTRIES_PER_TILE,
            )
        )
        if unlisted is None:
            return self._demand.groupBy(*block_keys).agg(n_shards.alias("shards"))
        matched = (
            self._items.join(self._demand, [*self._by, "feature"])
            .select(*block_keys, "id")
            .distinct()
        )
        residual_counts = matched.join(
            unlisted.groupBy(*vector_keys).agg(F.count("*").alias("n_items")),
            vector_keys,
        )
        workload = self._demand.unionByName(residual_counts, allowMissingColumns=True)
        return as_table(workload.groupBy(*block_keys).agg(n_shards.alias("shards")))

    def best(
        self, k: int, skip_self: bool, unlisted: DataFrame | None = None
    ) -> DataFrame:
        """Return each tile's top ``k`` per query. ``unlisted`` item entries add to scores but create no candidates."""
        block_keys = [*self._by, "block"]
        tile_keys = [*self._by, "block", "shard"]
        shards = self._shards(unlisted)
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        queries = self._queries.join(shards, block_keys).withColumn("shard", shard_ids)
        items = self._items.join(
            as_table(self._demand.join(shards, block_keys)), [*self._by, "feature"]
        )
        items = items.withColumn("shard", F.pmod(F.xxhash64("id", "block"), "shards"))
        queries, items = (
            df.select(*tile_keys, "id", "feature", "weight") for df in (queries, items)
        )
        items = items.withColumn("is_listed", F.lit(True))
        if unlisted is not None:
            residual = (
                items.select(*tile_keys, "id")
                .distinct()
                .join(unlisted, [*self._by, "id"])
            )
            items = items.union(
                residual.withColumn("is_listed", F.lit(False)).select(items.columns)
            )
        return in_tiles(
            queries,
            items,
            keys=tile_keys,
            compute=lambda left, right: _top_k_in_tile(left, right, k, skip_self),
            schema="id bigint, neighbor_id bigint, similarity double, rounded double",
            n_tiles=shards.agg(F.sum("shards")).first()[0] or 0,
        )


def _find_candidate_pairs(
    queries: DataFrame, items: DataFrame, common: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Find a superset of each query's top ``k`` in two passes, avoiding the full product over ``common`` features.

    The first pass computes exact scores for pairs that share a rare feature and for a few top items of each common
    feature. Any other pair's score is bounded by the product of the norms of its two common-feature subvectors. The
    second pass multiplies the subvectors whose bound reaches the query's current k-th score.
    """
    *by, _ = common.columns
    vector_keys = [*by, "id"]
    n_neighbors = k + skip_self
    query_common, item_common = (
        as_table(df.join(common, common.columns, "left_semi"))
        for df in (queries, items)
    )
    # Ties go to the lower id, so among items with identical subvectors only the first few can rank on those alone.
    deduped = top_k(
        _parts(item_common, vector_keys), n_neighbors, ["id"], [*by, "signature"]
    ).select(*vector_keys, "length")
    candidates = as_table(item_common.join(deduped, vector_keys))

    top_items = _top_items_per_feature(
        candidates, common.columns, n_neighbors + _EXTRA_CANDIDATES
    )
    indexed = (
        items.join(common, common.columns, "left_anti")
        .select(top_items.columns)
        .union(as_table(top_items))
    )
    first_pass = as_table(
        _rank_neighbors(
            _TiledProduct(queries, indexed, by).best(
                k, skip_self, unlisted=item_common
            ),
            k,
        )
    )

    kth_scores = first_pass.where(F.col("rank") == k).select("id", "similarity")
    min_norm = (F.zeroifnull("similarity") - _TIE_MARGIN) / F.col("length")
    thresholds = (
        _parts(query_common, vector_keys)
        .join(kth_scores, "id", "left")
        .select(*vector_keys, min_norm.alias("length"))
    )
    second_pass = _TiledProduct(
        *_bucket_by_norm(query_common.join(thresholds, vector_keys), candidates, by),
        [*by, "level"],
    ).best(k, skip_self)
    # The second pass omits rare features, so for a pair found in both passes the first has the full score.
    grouped_pairs = (
        first_pass.select(second_pass.columns)
        .union(second_pass)
        .groupBy("id", "neighbor_id")
    )
    return grouped_pairs.agg(
        *[F.max(score).alias(score) for score in ("similarity", "rounded")]
    )


def _parts(entries: DataFrame, vector: Sequence[str]) -> DataFrame:
    """Compute each vector's L2 norm (``length``) and an order-independent 128-bit hash (``signature``)."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "feature", "weight")) for salt in range(2)
    ]
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    summaries = entries.groupBy(*vector).agg(
        norm.alias("length"), F.array(*hashes).alias("signature")
    )
    return summaries.withColumn(
        "length", F.greatest("length", F.lit(_PLACEHOLDER_WEIGHT))
    )


def _top_items_per_feature(
    candidates: DataFrame, feature: Sequence[str], n: int
) -> DataFrame:
    """For each common feature, select the top ``n`` items by weight and the top ``n`` by common-feature norm."""
    by_weight, by_norm = (
        top_k(candidates, n, [F.desc(metric), "id"], feature)
        for metric in ("weight", "length")
    )
    return (
        by_weight.union(by_norm)
        .select(*feature, "id")
        .distinct()
        .withColumn("weight", F.lit(_PLACEHOLDER_WEIGHT))
    )


def _bucket_by_norm(
    queries: DataFrame, items: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``level`` bucket, and replicate into it all items that meet its minimum norm (``length``).

    Levels measure the gap to the group's maximum norm on a log scale, so they are finer near the maximum. Queries
    whose minimum norm no item reaches are dropped.
    """
    max_norms = as_table(items.groupBy(*by).agg(F.max("length").alias("longest")))
    gap = F.col("longest") - F.col("length")
    queries = as_table(
        join_group_summary(queries, max_norms, by)
        .where(gap >= 0)
        .withColumn("level", _norm_bucket(gap))
    )
    buckets = queries.groupBy(*by).agg(
        F.max("longest").alias("longest"), F.collect_set("level").alias("levels")
    )
    levels = F.filter("levels", lambda level: level >= _norm_bucket(gap))
    return queries, join_group_summary(items, as_table(buckets), by).withColumn(
        "level", F.explode(levels)
    ).drop("levels")


def _norm_bucket(gap: Column) -> Column:
    return F.ceil(_LEVELS_PER_HALVING * F.log2(F.least(gap, F.lit(1.0)) + _TIE_MARGIN))


class _SparseEntries:
    """Tile entries in coordinate (COO) format: ``vector`` (an index into ``ids``), ``feature`` and ``weight`` arrays.

    Features are encoded by their index in ``features``, and entries with any other feature are dropped.
    """

    def __init__(
        self, entries: pa.Table, ids: np.ndarray, features: pa.Array, order: list[str]
    ):
        encoded = entries.select(["id", "weight"]).append_column(
            "feature", pc.index_in(entries["feature"], features)
        )
        encoded = encoded.drop_null().sort_by([(name, "ascending") for name in order])
        self.ids = ids
        self.vector = np.searchsorted(ids, encoded["id"].to_numpy())
        self.feature = encoded["feature"].to_numpy()
        self.weight = encoded["weight"].to_numpy()

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.vector, self.weight**2, len(self.ids)))


class _ResidualScorer:
    """Computes the score contribution of the items' residual (unlisted) entries for given pairs in a tile."""

    def __init__(
        self,
        query_entries: pa.Table,
        item_entries: pa.Table,
        query_ids: np.ndarray,
        item_ids: np.ndarray,
    ):
        features = pc.unique(item_entries["feature"]).sort()
        self._queries = _SparseEntries(
            query_entries, query_ids, features, ["id", "feature"]
        )
        self._items = _SparseEntries(
            item_entries, item_ids, features, ["id", "feature"]
        )
        self._n_features, self._cells = (
            len(features),
            self._items.vector * len(features) + self._items.feature,
        )
        self._first_entry = np.searchsorted(
            self._queries.vector, np.arange(len(query_ids) + 1)
        )
        self._query_lengths, self._item_lengths = (
            self._queries.lengths(),
            self._items.lengths(),
        )

    def ceilings(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._query_lengths[rows] * self._item_lengths[columns]

    def scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        n_entries = self._first_entry[rows + 1] - self._first_entry[rows]
        sums = np.zeros(len(rows))
        for chunk in _find_run_indices(np.cumsum(n_entries) // _PRODUCTS_PER_STEP):
            query_idx = concatenated_ranges(
                self._first_entry[rows[chunk]], n_entries[chunk]
            )
            cells = (
                np.repeat(columns[chunk] * self._n_features, n_entries[chunk])
                + self._queries.feature[query_idx]
            )
            item_idx = np.searchsorted(self._cells, cells).clip(
                max=len(self._cells) - 1
            )
            products = (
                self._queries.weight[query_idx]
                * self._items.weight[item_idx]
                * (self._cells[item_idx] == cells)
            )
            sums[chunk] = np.bincount(
                np.repeat(np.arange(len(chunk)), n_entries[chunk]), products, len(chunk)
            )
        return sums


def _find_run_indices(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each run of consecutive equal values."""
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values)) + 1)


def _sum_by_cell(
    cells: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their sums, using a dense accumulator for compact ranges, else a sort."""
    min_cell = cells.min()
    if cells.max() - min_cell < _MAX_DENSE_CELLS_PER_PRODUCT * len(cells):
        sums = np.bincount(cells - min_cell, products)
        nonzero = np.flatnonzero(sums)
        return nonzero + min_cell, sums[nonzero]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, products)


def _top_k_indices_per_row(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` non-negative scores, ties by lowest index. ``rows`` must be sorted."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    remaining = scores.copy()
    selected = []
    for _ in range(k):
        max_idx = np.flatnonzero(
            remaining == np.repeat(np.maximum.reduceat(remaining, starts), lengths)
        )
        row_argmax = max_idx[np.searchsorted(max_idx, starts)]
        selected.append(row_argmax[remaining[row_argmax] >= 0])
        remaining[row_argmax] = -1
    return np.concatenate(selected)


def _kth_score_per_row(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """For each element, return the ``k``-th highest non-negative score in its row, or 0 if there are fewer."""
    top_idx = _top_k_indices_per_row(rows, scores, k)
    row_numbers = rows - rows[0]
    min_scores = np.full(row_numbers[-1] + 1, np.inf)
    np.minimum.at(min_scores, row_numbers[top_idx], scores[top_idx])
    return np.where(
        np.bincount(row_numbers[top_idx], minlength=len(min_scores)) == k, min_scores, 0
    )[row_numbers]


def _top_k_in_tile(
    query_entries: pa.Table, item_entries: pa.Table, k: int, skip_self: bool
) -> pa.Table:
    names = ["id", "neighbor_id", "similarity", "rounded"]
    if not item_entries.num_rows:
        return item_entries.select(["id", "id", "weight", "weight"]).rename_columns(
            names
        )
    indexed, residual = (
        item_entries.filter(pc.equal(item_entries["is_listed"], flag))
        for flag in (True, False)
    )
    features = pc.unique(indexed["feature"]).sort()
    queries = _SparseEntries(
        query_entries,
        np.unique(query_entries["id"].to_numpy()),
        features,
        ["id", "feature"],
    )
    items = _SparseEntries(
        indexed, np.unique(indexed["id"].to_numpy()), features, ["feature"]
    )
    residual_scorer = (
        _ResidualScorer(query_entries, residual, queries.ids, items.ids)
        if residual.num_rows
        else None
    )
    item_offsets = np.searchsorted(items.feature, queries.feature)
    n_items = np.bincount(items.feature)[queries.feature]

    chunk_ids = np.cumsum(np.bincount(queries.vector, n_items)) // _PRODUCTS_PER_STEP
    results = []
    for chunk in _find_run_indices(chunk_ids[queries.vector]):
        item_idx = concatenated_ranges(item_offsets[chunk], n_items[chunk])
        cells = (
            np.repeat(queries.vector[chunk] * len(items.ids), n_items[chunk])
            + items.vector[item_idx]
        )
        cells, sums = _sum_by_cell(
            cells,
            np.repeat(queries.weight[chunk], n_items[chunk]) * items.weight[item_idx],
        )
        rows, columns = np.divmod(cells, len(items.ids))
        if skip_self:
            sums[queries.ids[rows] == items.ids[columns]] = -np.inf
        if residual_scorer:
            is_candidate = (
                sums + residual_scorer.ceilings(rows, columns)
                >= _kth_score_per_row(rows, sums, k) - _TIE_MARGIN
            )
            sums[is_candidate] += residual_scorer.scores(
                rows[is_candidate], columns[is_candidate]
            )
        rounded = sums.round(DECIMALS)
        best = _top_k_indices_per_row(rows, rounded, k)
        results.append(
            pa.table(
                [
                    queries.ids[rows[best]],
                    items.ids[columns[best]],
                    sums[best],
                    rounded[best],
                ],
                names,
            )
        )
    return pa.concat_tables(results)
