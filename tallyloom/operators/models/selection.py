"""Lasso selection of a target number of sparse binary features per segment.

Models are first fitted on a Gram matrix of the most frequent features only. The residuals are then checked for
excluded features that violate the KKT conditions, and these replace the candidates that no model uses. The result
matches a fit on all features, while each task's matrix size is bounded by the active set.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.execution import as_table, estimate_task_count
from tallyloom.operators.batches import Batches
from tallyloom.operators.models.regression import solve_lasso
from tallyloom.operators.ordering import top_k
from tallyloom.operators.vectors.decomposition import (
    dense_gram,
    gram_cells,
    sparse_rows,
)

CANDIDATES = 2048
# Sentinel fold number for the final fit, which holds out no rows.
_NO_FOLD = -1
_FIT_KEYS = ["segment", "left_out", "alpha"]
_FIT_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        "left_out": pa.int32(),
        "alpha": pa.float64(),
        "n": pa.float64(),
        "intercept": pa.float64(),
        "features": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
    }
)


def _fit_lasso_path(
    keys: Sequence[int], cells: Batches, features: list[str], alphas: Sequence[float]
) -> pa.RecordBatch:
    """Fit one model per alpha from the Gram matrix of [features, target, 1], in descending order with warm starts."""
    covariance = dense_gram(cells, len(features) + 2)
    n = covariance[-1, -1]
    weights = np.zeros(len(features))
    fits = []
    covariance /= n
    means = covariance[-1, :-1]
    covariance = covariance[:-1, :-1]
    for row, mean in zip(covariance, means):
        row -= mean * means
    for alpha in sorted(alphas, reverse=True):
        weights = solve_lasso(covariance[:-1, :-1], covariance[-1, :-1], alpha, weights)
        intercept, active = means[-1] - means[:-1] @ weights, np.flatnonzero(weights)
        fits.append(
            (*keys, alpha, n, intercept, [features[i] for i in active], weights[active])
        )
    return pa.RecordBatch.from_struct_array(pa.array(fits, pa.struct(_FIT_SCHEMA)))


def _fit_all_paths(
    examples: DataFrame,
    indicators: DataFrame,
    features: list[str],
    alphas: Sequence[float],
) -> DataFrame:
    """Fit each segment's regularization path once per held-out fold and once on all folds, in parallel."""

    def entry_sql(index: int, value: str) -> str:
        return f"struct({index} AS at, double({value}) AS weight)"

    def fit_path(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _fit_lasso_path([part.as_py() for part in key], batches, features, alphas)

    augmented_sql = f"coalesce(entries, array()) || array({entry_sql(len(features), 'target')}, {entry_sql(len(features) + 1, '1')})"
    sparse_df = examples.join(
        sparse_rows(indicators, "id", "feature", features), "id", "left"
    ).where(F.lit(bool(features)))
    cells = gram_cells(
        sparse_df.withColumn("entries", F.expr(augmented_sql)), ["segment", "fold"]
    )
    left_out = F.explode(F.array("fold", F.lit(_NO_FOLD))).alias("left_out")
    paths = as_table(examples.select("segment", left_out).distinct())
    train_cells = cells.join(paths, "segment").where(F.col("fold") != F.col("left_out"))
    n_tasks = estimate_task_count(examples.sparkSession, 4 * paths.count())
    by_path = train_cells.repartition(n_tasks, *paths.columns).groupBy(paths.columns)
    return as_table(by_path.applyInArrow(fit_path, from_arrow_schema(_FIT_SCHEMA)))


def _explode_weights(fits: DataFrame) -> DataFrame:
    return fits.select(
        *_FIT_KEYS,
        F.inline(F.arrays_zip("features", "weights")).alias("feature", "weight"),
    )


def _find_kkt_violations(
    examples: DataFrame, indicators: DataFrame, features: list[str], fits: DataFrame
) -> list[str]:
    """Return excluded features whose correlation with any fit's residuals exceeds its alpha, largest violation first."""
    excluded = indicators.where(~F.col("feature").isin(features))
    affected_examples = examples.join(excluded, "id", "left_semi")
    scores = affected_examples.join(indicators.drop("weight"), "id").join(
        _explode_weights(fits), ["segment", "feature"]
    )
    residual = F.col("target") - F.col("intercept") - F.zeroifnull("score")
    violations = (
        affected_examples.join(fits.drop("features", "weights"), "segment")
        .where(F.col("fold") != F.col("left_out"))
        .join(
            scores.groupBy("id", *_FIT_KEYS).agg(F.sum("weight").alias("score")),
            ["id", *_FIT_KEYS],
            "left",
        )
        .join(excluded, "id")
        .groupBy("feature", *_FIT_KEYS)
        .agg((F.abs(F.sum(residual / F.col("n"))) / F.col("alpha")).alias("excess"))
        .where(F.col("excess") > 1 + 1e-6)
        .groupBy("feature")
        .agg(F.max("excess").alias("excess"))
        .orderBy(F.desc("excess"), "feature")
    )
    return [row.feature for row in violations.take(CANDIDATES // 4)]


def lasso_select(
    examples: DataFrame, indicators: DataFrame, alphas: Sequence[float], wanted: int
) -> DataFrame:
    """Return each segment's features with a non-zero lasso weight as ``segment, feature, alpha, weight``.

    ``examples`` has ``id, segment, fold, target``, and ``indicators`` has an ``id, feature`` row for each feature
    equal to 1. The selected alpha is the one whose cross-validation fits retain closest to ``wanted`` features on
    average; ties go to the lower alpha. A single pass computes one Gram matrix per fold, which all fits reuse.
    """
    entries = indicators.join(examples, "id", "left_semi").withColumn(
        "weight", F.lit(1.0)
    )
    most_frequent = (
        entries.groupBy("feature")
        .count()
        .orderBy(F.desc("count"), "feature")
        .take(CANDIDATES)
    )
    features = [row.feature for row in most_frequent]
    fits = _fit_all_paths(examples, entries, features, alphas)
    while len(most_frequent) == CANDIDATES and (
        violations := _find_kkt_violations(examples, entries, features, fits)
    ):
        active = sorted(
            feature
            for (feature,) in _explode_weights(fits)
            .select("feature")
            .distinct()
            .collect()
        )
        features = active + violations
        fits = _fit_all_paths(examples, entries, features, alphas)

    is_final = F.col("left_out") == _NO_FOLD
    count_error = F.abs(F.sum(F.size("features") - wanted)).alias("miss")
    best_alphas = top_k(
        fits.where(~is_final).groupBy("segment", "alpha").agg(count_error),
        1,
        ["miss", "alpha"],
        ["segment"],
    )
    selected_fits = fits.where(is_final).join(
        best_alphas, ["segment", "alpha"], "left_semi"
    )
    return _explode_weights(selected_fits).select(
        "segment", "feature", "alpha", "weight"
    )
