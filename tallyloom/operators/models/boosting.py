"""Second-order gradient boosting with softmax log-loss and one tree per class per round (Chen and Guestrin, 2016).

Features are discretized once into quantile bins, and rows stay on the executors as blocks of bins and margins. A single
pass sums gradients and Hessians by node, feature and bin for one level of every class's tree. Only these histograms are
collected to the driver, which selects the splits. Each right child's histogram is derived by subtracting its sibling's
from the parent's. Gradients and Hessians are quantized so that sums are exact and splits do not depend on partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, estimate_task_count
from tallyloom.operators.batches import Batches, BatchAggregator, from_matrix, to_matrix
from tallyloom.operators.ordering import with_running_sums

MAX_BINS = 256

_MIN_SPLIT_GAIN = 1e-6
# Each pass re-evaluates all trees added since the last checkpoint. On large inputs, checkpointing sooner is cheaper.
_ROUNDS_PER_CHECKPOINT = 8
_ROUNDS_PER_LARGE_CHECKPOINT = 2
_LEAST_CELLS_PER_TASK = 1 << 18
_MOST_CELLS_PER_TASK = 1 << 26
_BLOCK_SCHEMA = "bins binary, labels binary, margins binary"


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters.

    ``penalty`` is the L2 regularization on leaf values, and ``min_child_weight`` is the minimum Hessian sum per child.
    """

    rounds: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_child_weight: float = 1.0
    bins: int = MAX_BINS


class Grove(NamedTuple):
    """The trees of one boosting round, stored as flat node arrays that start with each class's root.

    Rows whose bin for ``feature`` is at most ``last_left`` go to node ``left``; the rest go to ``left + 1``. A leaf
    is its own left child and adds its ``value`` to the margin.
    """

    n_classes: int
    depth: int
    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row and class."""
        offsets = np.arange(len(bins)) * bins.shape[1]
        nodes = np.arange(self.n_classes)[:, None]
        last_left = self.last_left.clip(max=MAX_BINS - 1).astype(np.uint8)
        for _ in range(self.depth):
            nodes = self.left.take(nodes) + (
                bins.take(offsets + self.feature.take(nodes)) > last_left.take(nodes)
            )
        return np.ascontiguousarray(
            np.broadcast_to(nodes, (self.n_classes, len(bins))).T
        )

    def with_leaves(self, values: np.ndarray) -> "Grove":
        """Return a copy with new leaves appended. The leaves are not yet linked to a parent."""
        leaf_ids = len(self.left) + np.arange(len(values))
        zeros = np.zeros(len(values), int)
        return Grove(
            *self[:2],
            *map(
                np.append, self[2:], (zeros, zeros + MAX_BINS, leaf_ids, values, zeros)
            ),
        )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def _bin_features(vectors: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    columns = [
        feature_edges.searchsorted(values, "right")
        for feature_edges, values in zip(edges, vectors.T)
    ]
    return np.column_stack(columns).astype(np.uint8)


def _update_margins(
    margins: np.ndarray, bins: np.ndarray, groves: Sequence[Grove]
) -> np.ndarray:
    return sum((grove.value[grove.leaves(bins)] for grove in groves), margins)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted classifier. A value's bin is the number of its feature's ``edges`` at or below it."""

    n_classes: int
    edges: list[np.ndarray]
    groves: list[Grove]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the per-class ``probability`` and the ``prediction`` for each ``vector``. Ties go to the lowest label."""

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            bins = (
                _bin_features(to_matrix(vectors), self.edges) if self.groves else None
            )
            return from_matrix(
                _softmax(
                    _update_margins(
                        np.zeros((len(vectors), self.n_classes)), bins, self.groves
                    )
                )
            )

        prediction = F.array_position("probability", F.array_max("probability")) - 1
        return df.withColumn("probability", predict_proba("vector")).withColumn(
            "prediction", prediction.cast("int")
        )

    def gains(self) -> np.ndarray:
        """Return each feature's total split gain, the second-order estimate of its loss reduction."""
        zeros = np.zeros(len(self.edges))
        return sum(
            (
                np.bincount(grove.feature, grove.gain, len(zeros))
                for grove in self.groves
            ),
            zeros,
        )


def compute_bin_edges(
    examples: DataFrame, n_features: int, n_rows: int, n_bins: int
) -> list[np.ndarray]:
    """Return each feature's bin edges, the midpoints between adjacent exact quantile bins.

    Features with at most ``n_bins`` distinct values get one bin per value.
    """
    counts = as_table(
        examples.select(F.posexplode("vector").alias("feature", "x"))
        .groupBy("feature", "x")
        .count()
    )
    cumulative_counts = with_running_sums(
        counts, ["x"], {"up_to": "count", "rank": F.lit(1)}, ["feature"]
    )
    low_cardinality = [
        feature
        for feature, n_values in counts.groupBy("feature").count().collect()
        if n_values <= n_bins
    ]
    quantile = F.floor((F.col("up_to") - F.col("count") / 2) * n_bins / n_rows)
    bins = cumulative_counts.groupBy(
        "feature",
        F.when(F.col("feature").isin(low_cardinality), F.col("rank")).otherwise(
            quantile
        ),
    )
    features, _, bin_mins, bin_maxes = np.array(
        sorted(bins.agg(F.min("x"), F.max("x")).collect())
    ).T
    midpoints = np.maximum(
        bin_maxes[:-1] / 2 + bin_mins[1:] / 2, np.nextafter(bin_maxes[:-1], math.inf)
    )
    return [
        midpoints[(features[:-1] == feature) & (features[1:] == feature)]
        for feature in range(n_features)
    ]


def _serialize_block(
    bins: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bins": [bins.tobytes()],
            "labels": [labels.tobytes()],
            "margins": [margins.tobytes()],
        }
    )


def _init_blocks(
    edges: Sequence[np.ndarray], n_classes: int, batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        bins = _bin_features(to_matrix(batch["vector"]), edges)
        yield _serialize_block(
            bins,
            batch["label"].to_numpy().astype(np.int32),
            np.zeros((len(batch), n_classes)),
        )


def _deserialize_blocks(
    batch: pa.RecordBatch, pending: Sequence[Grove]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's bins, labels and margins, applying the ``pending`` trees added since the last checkpoint."""
    for block in batch.to_pylist():
        labels = np.frombuffer(block["labels"], np.int32)
        bins = np.frombuffer(block["bins"], np.uint8).reshape(len(labels), -1)
        yield bins, labels, _update_margins(
            np.frombuffer(block["margins"]).reshape(len(labels), -1), bins, pending
        )


def _update_blocks(pending: Sequence[Grove], batches: Batches) -> Batches:
    return (
        _serialize_block(*block)
        for batch in batches
        for block in _deserialize_blocks(batch, pending)
    )


def _gradient_histograms(
    pending: Sequence[Grove],
    grid: float,
    n_bins: int,
    grove: Grove,
    nodes: np.ndarray,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Sum gradients and Hessians by node, feature and bin for the given ``nodes``."""
    node_to_slot = np.full(len(grove.left), -1)
    total = 0
    node_to_slot[nodes] = np.arange(len(nodes))
    for bins, labels, margins in _deserialize_blocks(batch, pending):
        slots = node_to_slot[grove.leaves(bins)]
        rows, classes = active = np.nonzero(slots >= 0)
        p, offsets = _softmax(margins)[active], slots[active] * n_bins
        derivatives = (
            np.rint(np.array([p - (labels[rows] == classes), p * (1 - p)]) / grid)
            * grid
        )
        indices = [offsets + feature_bins[rows] for feature_bins in bins.T]
        sums = np.array(
            [
                [np.bincount(idx, weights, len(nodes) * n_bins) for idx in indices]
                for weights in derivatives
            ]
        )
        total = total + sums.reshape(2, len(indices), len(nodes), n_bins).swapaxes(1, 2)
    return total


def _find_best_splits(
    histograms: np.ndarray, settings: Boosting
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split as ``gain, feature, last_left`` and both children's gradient and Hessian sums.

    Ties go to the first candidate.
    """
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    nodes = np.arange(left.shape[1])
    left_score, right_score, parent_score = (
        grad**2 / (hess + settings.penalty) for grad, hess in (left, right, total)
    )
    gains = (
        np.where(
            np.minimum(left[1], right[1]) >= settings.min_child_weight,
            left_score + right_score - parent_score,
            0,
        )
        / 2
    )
    best = nodes, *np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), left.shape[-1]
    )
    return gains[best], *best[1:], np.stack([left[:, *best], right[:, *best]], axis=-1)


def _grow(
    add_up: BatchAggregator, histograms_of: partial, n_classes: int, settings: Boosting
) -> Grove:
    def leaf_values(sums: np.ndarray) -> np.ndarray:
        return (
            -settings.learning_rate * sums[0] / (sums[1] + settings.penalty)
        ).ravel()

    grove = Grove(n_classes, 0, *np.zeros((3, 0), int), *np.zeros((2, 0))).with_leaves(
        np.zeros(n_classes)
    )
    nodes = np.arange(n_classes)
    histograms = add_up(partial(histograms_of, grove, nodes))
    grove.value[:] = leaf_values(histograms[:, :, 0].sum(axis=-1))
    for depth in range(1, settings.depth + 1):
        gains, features, last_left, child_sums = _find_best_splits(histograms, settings)
        if not (split_mask := gains > _MIN_SPLIT_GAIN).any():
            break
        parents = nodes[split_mask]
        nodes = len(grove.left) + np.arange(2 * split_mask.sum())
        grove = grove.with_leaves(leaf_values(child_sums[:, split_mask]))._replace(
            depth=depth
        )
        grove.feature[parents], grove.last_left[parents] = (
            features[split_mask],
            last_left[split_mask],
        )
        grove.left[parents], grove.gain[parents] = nodes[::2], gains[split_mask]
        if depth < settings.depth:
            left_histograms = add_up(partial(histograms_of, grove, nodes[::2]))
            child_histograms = np.stack(
                [left_histograms, histograms[:, split_mask] - left_histograms], axis=2
            )
            histograms = child_histograms.reshape(2, len(nodes), *histograms.shape[2:])
    return grove


def fit_boosted_trees(
    examples: DataFrame, n_classes: int, settings: Boosting = Boosting()
) -> BoostedTrees:
    """Fit a gradient-boosted classifier on all ``examples``, starting from zero margins.

    ``examples`` must be materialized and have a finite ``vector`` and a zero-based ``label``.
    """
    if not 2 <= settings.bins <= MAX_BINS or settings.penalty <= 0:
        raise ValueError(f"Boosting needs 2 to {MAX_BINS} bins and a positive penalty")
    n_rows, n_features = examples.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows or n_classes < 2:
        return BoostedTrees(n_classes, [], [])
    edges = compute_bin_edges(examples, n_features, n_rows, settings.bins)
    n_cells = n_rows * n_features * n_classes
    n_tasks = min(
        estimate_task_count(examples.sparkSession, n_cells, _MOST_CELLS_PER_TASK),
        n_cells // _LEAST_CELLS_PER_TASK + 2,
    )
    partitioned_df = examples.select("vector", "label").repartition(n_tasks)
    blocks = partitioned_df.mapInArrow(
        partial(_init_blocks, edges, n_classes), _BLOCK_SCHEMA
    )
    groves = []
    quantization_step = 2.0 ** (n_rows.bit_length() - 52)
    n_bins = max(map(len, edges)) + 1
    interval = (
        _ROUNDS_PER_LARGE_CHECKPOINT
        if n_cells > n_tasks * _LEAST_CELLS_PER_TASK
        else _ROUNDS_PER_CHECKPOINT
    )
    while len(groves) < settings.rounds:
        aggregator, pending = BatchAggregator(blocks := materialize(blocks)), ()
        for _ in range(min(interval, settings.rounds - len(groves))):
            pending += (
                _grow(
                    aggregator,
                    partial(_gradient_histograms, pending, quantization_step, n_bins),
                    n_classes,
                    settings,
                ),
            )
        blocks = blocks.mapInArrow(partial(_update_blocks, pending), _BLOCK_SCHEMA)
        groves += pending
    return BoostedTrees(n_classes, edges, groves)
