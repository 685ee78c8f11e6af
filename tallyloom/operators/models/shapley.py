"""Exact interventional Shapley values of a forest's probability against a background set (Lundberg et al., 2020).

A hybrid of the explained row and a background row can reach a leaf only if each feature on its path satisfies the
splits for at least one of the two. If ``a`` features do so only for the explained row and ``b`` only for the background
row, the leaf is reached by coalitions that include all ``a`` and exclude all ``b``. The Shapley values of this game
have a closed form, so coalitions are never enumerated.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.batches import from_matrix, to_matrix
from tallyloom.operators.models.forests import Forest
from tallyloom.operators.sampling import hash_uniform

BACKGROUND_ROWS = 100


def _coalition_weights(max_size: int) -> np.ndarray:
    """Return a matrix whose ``[a, b]`` entry is the Shapley weight of each of ``a`` required features with ``b`` excluded."""
    return np.array(
        [
            [1 / (a * math.comb(a + b, a)) if a else 0.0 for b in range(max_size + 1)]
            for a in range(max_size + 1)
        ]
    )


def shapley_matrix(
    forest: Forest, points: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Return the Shapley value for each row of ``points`` and each feature.

    Rows that fail the same split conditions for a leaf are deduplicated and computed once.
    """
    weights = _coalition_weights(forest.depth)
    values = np.zeros(points.shape[::-1])
    point_columns = np.ascontiguousarray(points.T)
    background_columns = np.ascontiguousarray(background.T)
    for leaf_value, ranges in forest.leaves():
        if not leaf_value or not ranges:
            continue
        features, bits = list(ranges), 1 << np.arange(len(ranges))
        low, high = np.array(list(ranges.values())).T[:, :, None]
        point_fail_masks, background_fail_masks = (
            bits @ ((columns <= low) | (columns > high))
            for columns in (point_columns[features], background_columns[features])
        )
        unique_masks, inverse = np.unique(point_fail_masks, return_inverse=True)
        pair_values = ((unique_masks[:, None] & background_fail_masks) == 0) * (
            leaf_value / len(background)
        )
        a = np.bitwise_count(background_fail_masks)
        b = np.bitwise_count(unique_masks)[:, None]
        positive = ((background_fail_masks & bits[:, None]) > 0) @ (
            pair_values * weights[a, b]
        ).T
        negative = ((unique_masks & bits[:, None]) > 0) * (
            pair_values * weights[b, a]
        ).sum(axis=1)
        values[features] += (positive - negative)[:, inverse]
    return values.T


def explained(
    df: DataFrame,
    forest: Forest,
    features: Sequence[str],
    train_df: DataFrame,
    seed: int,
) -> DataFrame:
    """Explode ``df`` into one row per ``feature``, with the feature's ``value`` and ``shapley_value``.

    Each input row's Shapley values sum to its ``probability`` minus ``base_value``, the mean probability of a
    background set sampled from ``train_df`` (id, vector).
    """
    background = to_matrix(
        train_df.orderBy(hash_uniform(["id"], seed), "id")
        .limit(BACKGROUND_ROWS)
        .toArrow()["vector"]
    )

    @F.arrow_udf("array<double>")
    def explain(vectors: pa.Array) -> pa.Array:
        return from_matrix(shapley_matrix(forest, to_matrix(vectors), background))

    return df.withColumns(
        {"probability": forest.probability(), "_values": explain("vector")}
    ).select(
        *df.columns,
        F.inline(F.arrays_zip(F.lit(list(features)), "vector", "_values")).alias(
            "feature", "value", "shapley_value"
        ),
        F.lit(float(forest.predict(background).mean())).alias("base_value"),
        "probability",
    )
