"""Model-agnostic Shapley values, estimated by permutation sampling (Strumbelj and Kononenko, 2014).

Each sample is a background row and a feature permutation. Features are switched to the explained row's values one at a
time, in both forward and reverse order, and each change in probability is attributed to the switched feature. Samples
are weighted with control variates to match the *full* background's response to each individual feature, which removes
most of the variance. Rows whose standard error exceeds the target are re-estimated with more samples.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.execution import as_table, materialize, estimate_task_count
from tallyloom.operators.batches import from_matrix, to_matrix
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.models.classification import with_features
from tallyloom.operators.sampling import hash_uniform
from tallyloom.sources.tables import small_table

TARGET_STANDARD_ERROR = 0.008

_INITIAL_SAMPLES_PER_CONTROL = 8
_SAMPLE_GROWTH_FACTOR = 4
_PREDICTIONS_PER_TASK = 1 << 24
_PREDICTIONS_PER_STEP = 1 << 14


class Classifier(Protocol):
    """A fitted MLlib classifier or pipeline, or a model from this package."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the per-class ``probability``. Inputs are provided both as ``vector`` and as MLlib ``features``."""


class _Draws(NamedTuple):
    """Weighted permutation samples.

    For each sample, ``starts`` holds the background row's probability and ``turns`` holds each feature's position in
    the forward and reverse permutations. ``explained`` is an orthonormal basis of the control variates that the
    ``weights`` correct for, so only the residual of a marginal contribution counts as sampling error.
    """

    starts: np.ndarray
    turns: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    base_value: float

    @classmethod
    def calibrated(cls, controls: np.ndarray, means: np.ndarray, seed: int) -> "_Draws":
        """Build samples with the most uniform weights under which ``controls`` average to the background ``means``."""
        n_samples = len(controls)
        n_features = controls.shape[1] - 1
        u, singular_values, vt = np.linalg.svd(
            controls - controls.mean(axis=0), full_matrices=False
        )
        rank_mask = singular_values > 1e-3 * singular_values[0] + 1e-9
        mean_diff = means - controls.mean(axis=0)
        weights = 1 / n_samples + u[:, rank_mask] @ (
            vt[rank_mask] @ mean_diff / singular_values[rank_mask]
        )
        control_basis = np.column_stack(
            [np.full(n_samples, n_samples**-0.5), u[:, rank_mask]]
        )
        ranks = (
            np.random.default_rng(seed).random((n_samples, n_features)).argsort(axis=1)
        )
        return cls(
            controls[:, 0],
            np.stack([ranks, n_features - 1 - ranks], axis=1),
            weights,
            control_basis,
            means[0],
        )

    def overrides(self, background: np.ndarray) -> np.ndarray:
        """Return feature overrides: an all-NaN row for the explained row, then each intermediate permutation step."""
        use_background = (
            self.turns[:, :, None] >= np.arange(1, background.shape[1])[:, None]
        )
        steps = np.where(use_background, background[:, None, None], np.nan).reshape(
            -1, background.shape[1]
        )
        return np.vstack([np.full(background.shape[1], np.nan), steps])

    def estimate(self, predictions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's Shapley value and standard error, given each row's predictions for ``overrides``."""
        probs = predictions[:, 0]
        shape = (len(predictions), *self.turns.shape[:2], self.turns.shape[2] - 1)
        endpoints = (
            np.broadcast_to(p, (*shape[:3], 1))
            for p in (self.starts[:, None, None], probs[:, None, None, None])
        )
        deltas = np.diff(predictions[:, 1:].reshape(shape), 1, -1, *endpoints)
        contributions = (
            np.take_along_axis(deltas, self.turns[None], axis=-1)
            .mean(axis=2)
            .swapaxes(1, 2)
        )
        values = contributions @ self.weights
        residuals = contributions - contributions @ self.explained @ self.explained.T
        # Correct for leverage: high-leverage samples have residuals that understate their error.
        one_minus_leverage = np.maximum(1 - np.square(self.explained).sum(axis=1), 0.1)
        gap = (probs - self.base_value - values.sum(axis=1))[:, None]
        return values + gap / values.shape[1], np.hypot(
            np.linalg.norm(residuals * self.weights / one_minus_leverage, axis=-1), gap
        )


def _array_predictor(
    classifier: Classifier, label: int
) -> Callable[[np.ndarray], np.ndarray] | None:
    """Return a NumPy function giving the probability of ``label`` for each matrix column, or None if unsupported.

    This avoids creating a Spark row for every prediction.
    """
    if not isinstance(classifier, LogisticRegressionModel):
        return None
    weights, intercepts = (
        classifier.coefficientMatrix.toArray(),
        classifier.interceptVector.toArray(),
    )
    if len(weights) < classifier.numClasses:
        weights, intercepts = np.vstack([np.zeros_like(weights), weights]), np.append(
            0, intercepts
        )
    if not (0 <= label < len(weights) and np.isfinite(intercepts).all()):
        return None

    def predict(columns: np.ndarray) -> np.ndarray:
        scores = weights @ columns
        scores += intercepts[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        return scores[label] / scores.sum(axis=0)

    return predict


def _repartition_for_prediction(df: DataFrame, overrides: np.ndarray) -> DataFrame:
    return df.repartition(
        estimate_task_count(
            df.sparkSession, df.count() * len(overrides), _PREDICTIONS_PER_TASK
        ),
        "id",
    )


def _predict_with_overrides(
    df: DataFrame, overrides: np.ndarray, classifier: Classifier, label: int
) -> DataFrame:
    """Return an array ``p`` per ``id`` with the probability of ``label`` under each row of ``overrides``.

    A NaN override keeps the original feature value.
    """
    spark = df.sparkSession
    n_features = overrides.shape[1]
    override_rows = [
        {"line": i, "values": values} for i, values in enumerate(overrides)
    ]
    overrides_df = small_table(
        spark, [[override_rows]], "lines array<struct<line int, values array<double>>>"
    )
    perturbed = F.array(
        *[F.nanvl(F.col("values")[i], F.col("vector")[i]) for i in range(n_features)]
    )
    partitioned_df = _repartition_for_prediction(df, overrides)
    input_df = (
        join_group_summary(partitioned_df, overrides_df)
        .select("id", "vector", F.inline("lines"))
        .select("id", "line", perturbed.alias("vector"))
    )
    scored_df = classifier.transform(with_features(input_df))
    is_array = isinstance(scored_df.schema["probability"].dataType, ArrayType)
    p = F.zeroifnull(
        F.get("probability" if is_array else vector_to_array("probability"), label)
    ).cast("double")
    return scored_df.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("line", p.alias("p"))))["p"].alias("p")
    )


def _estimate_shapley_values(
    df: DataFrame,
    overrides: np.ndarray,
    classifier: Classifier,
    label: int,
    samples: _Draws,
) -> DataFrame:
    """Return the ``probability``, Shapley ``values`` and standard ``errors`` for each ``id``."""
    predict = _array_predictor(classifier, label)
    schema = "probability double, values array<double>, errors array<double>"

    def estimate(predictions: np.ndarray) -> pa.Array:
        columns = [
            predictions[:, 0].copy(),
            *map(from_matrix, samples.estimate(predictions)),
        ]
        return pa.StructArray.from_arrays(columns, ["probability", "values", "errors"])

    @F.arrow_udf(schema)
    def estimate_from_predictions(p: pa.Array) -> pa.Array:
        return estimate(to_matrix(p))

    @F.arrow_udf(schema)
    def estimate_from_vectors(vectors: pa.Array) -> pa.Array:
        overrides_t = overrides.T.copy()[:, None]
        chunk_size = _PREDICTIONS_PER_STEP // len(overrides) + 1
        results = []
        for chunk in np.split(
            to_matrix(vectors), range(chunk_size, len(vectors), chunk_size)
        ):
            perturbed = np.where(
                np.isnan(overrides_t), chunk.T.copy()[:, :, None], overrides_t
            )
            results.append(
                estimate(
                    predict(perturbed.reshape(len(perturbed), -1)).reshape(
                        len(chunk), -1
                    )
                )
            )
        return pa.concat_arrays(results)

    if predict:
        input_df = _repartition_for_prediction(df, overrides)
        estimate_expr = estimate_from_vectors("vector")
    else:
        input_df = _predict_with_overrides(df, overrides, classifier, label)
        estimate_expr = estimate_from_predictions("p")
    return as_table(
        input_df.select("id", estimate_expr.alias("estimate")).select(
            "id", "estimate.*"
        )
    )


def sampled_shapley_values(
    classifier: Classifier,
    label: int,
    df: DataFrame,
    background: DataFrame,
    features: Sequence[str],
    standard_error: float = TARGET_STANDARD_ERROR,
    seed: int = 7,
) -> DataFrame:
    """Estimate Shapley values for the probability of ``label`` for each row of ``df``.

    The probability is 0 if the classifier has no such class. Both DataFrames need a unique ``id`` and a finite
    ``vector`` of the ``features``. The result has one row per ``id`` and ``feature``, with a ``shapley_value`` whose
    estimated error is at most ``standard_error``. The values for each ``id`` sum to its ``probability`` minus
    ``base_value``, the exact mean probability over the full background.
    """
    df, background = (
        materialize(input_df.select("id", "vector")) for input_df in (df, background)
    )
    if df.isEmpty() or background.isEmpty():
        numeric_cols = [
            f"0d AS {name}"
            for name in ("shapley_value", "standard_error", "base_value", "probability")
        ]
        return df.selectExpr("id", "'' AS feature", *numeric_cols).limit(0)

    def collect_sample(source_df: DataFrame, column: str, n_samples: int) -> np.ndarray:
        sample = to_matrix(
            source_df.orderBy(hash_uniform(["id"], seed), "id")
            .limit(n_samples)
            .toArrow()[column]
        )
        return sample[np.arange(n_samples) % len(sample)]

    n_samples, converged_dfs = _INITIAL_SAMPLES_PER_CONTROL * (len(features) + 2), []
    medians = np.quantile(
        collect_sample(background, "vector", n_samples), 0.5, axis=0, method="nearest"
    )
    control_overrides = np.where(
        np.eye(len(features) + 1, len(features), -1), medians, np.nan
    )
    controls = materialize(
        _predict_with_overrides(background, control_overrides, classifier, label)
    )
    means = np.round(
        controls.agg(*[F.avg(F.col("p")[i]) for i in range(len(features) + 1)]).first(),
        12,
    )
    while not df.isEmpty():
        samples = _Draws.calibrated(
            collect_sample(controls, "p", n_samples), means, seed
        )
        overrides = samples.overrides(collect_sample(background, "vector", n_samples))
        estimates = _estimate_shapley_values(df, overrides, classifier, label, samples)
        exceeds_tolerance = F.nanvl(F.array_max("errors"), F.lit(0.0)) > standard_error
        converged_dfs.append(estimates.where(~exceeds_tolerance))
        df, n_samples = (
            materialize(df.join(estimates.where(exceeds_tolerance), "id", "left_semi")),
            n_samples * _SAMPLE_GROWTH_FACTOR,
        )

    zipped = F.arrays_zip(F.lit(list(features)), "values", "errors")
    exploded = F.inline(zipped).alias("feature", "shapley_value", "standard_error")
    return reduce(DataFrame.union, converged_dfs).select(
        "id", exploded, F.lit(means[0]).alias("base_value"), "probability"
    )
