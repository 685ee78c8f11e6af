"""Per-class outlier detection with a two-component Gaussian mixture model.

All classes are fitted in shared expectation-maximisation (EM) passes. Each pass sums, per class and component, the
outer products of the rows augmented with a constant 1, giving the sufficient statistics (weight, sum and scatter)
in one matrix.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.batches import BatchAggregator, to_matrix
from tallyloom.operators.ordering import top_k
from tallyloom.operators.sampling import hash_uniform

# Added to every variance, so the covariance stays non-singular when a component collapses onto identical rows.
VARIANCE_FLOOR = 1e-6
# Per-class and total limits on the warm-start sample. If the total would be exceeded, it is split evenly by class.
SAMPLE_PER_CLASS, SAMPLE_ROWS = 1000, 200_000
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000

MembershipFn = Callable[[int, np.ndarray], np.ndarray]


def _estimate_gaussian_params(
    totals: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    weight = max(totals[-1, -1], 1e-300)
    mean = totals[-1, :-1] / weight
    return weight, mean, totals[:-1, :-1] / weight - np.outer(mean, mean)


def _compute_responsibilities(
    model: np.ndarray, label: int, points: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each component for each point (the E-step)."""
    log_probs = []
    for weight, mean, covariance in map(_estimate_gaussian_params, model[label]):
        eigvals, eigvecs = np.linalg.eigh(covariance)
        eigvals = np.maximum(eigvals, 0) + VARIANCE_FLOOR
        log_probs.append(
            np.log(weight)
            - (np.log(eigvals).sum() + ((points - mean) @ eigvecs) ** 2 @ (1 / eigvals))
            / 2
        )
    return np.exp(log_probs - np.logaddexp(*log_probs))


def _init_responsibilities(
    whole: np.ndarray, label: int, points: np.ndarray
) -> np.ndarray:
    """Initialize responsibilities by splitting the class at its mean along the first principal component."""
    _, mean, covariance = _estimate_gaussian_params(whole[label, 0])
    is_above_mean = (points - mean) @ np.linalg.eigh(covariance)[1][:, -1] > 0
    return np.array([is_above_mean, ~is_above_mean], float)


def _compute_sufficient_stats(
    membership: MembershipFn, n_classes: int, rows: pa.RecordBatch | pa.Table
) -> np.ndarray:
    labels = rows["label"].to_numpy()
    vectors = to_matrix(rows["vector"])
    totals = np.zeros((n_classes, 2, vectors.shape[1] + 1, vectors.shape[1] + 1))
    for label in np.unique(labels):
        points = vectors[labels == label]
        augmented = np.column_stack([points, np.ones(len(points))])
        totals[label] = (membership(label, points)[:, None] * augmented.T) @ augmented
    return totals


def _iterate_until_converged(
    model: np.ndarray, em_step: Callable[[MembershipFn], np.ndarray]
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        model, prev_model = em_step(partial(_compute_responsibilities, model)), model
        scale = np.sqrt(np.einsum("ckii->ci", model))
        if (
            np.abs(model - prev_model).max(axis=1)
            <= _TOLERANCE * scale[:, :, None] * scale[:, None]
        ).all():
            return model
    raise ArithmeticError("The mixture did not converge")


def add_main_component_probability(
    points: DataFrame, keys: Sequence[str], n_classes: int, tie_entry: int, seed: int
) -> DataFrame:
    """Add the ``probability`` of the class's main component to materialized ``points`` (keys, 0-based label, vector).

    The main component is the more probable one for the most rows; ties go to the larger mean at vector index
    ``tie_entry``. The fit is warm-started on a bounded sample, so few passes over the full data are needed.
    """
    if not n_classes:
        return points.withColumn("probability", F.lit(1.0))
    aggregate = BatchAggregator(points.select("label", "vector"))
    per_class = max(min(SAMPLE_PER_CLASS, SAMPLE_ROWS // n_classes), 1)
    sample = (
        top_k(points, per_class, [hash_uniform(keys, seed), *keys], ["label"])
        .select("label", "vector")
        .toArrow()
    )

    def run_full_pass(membership: MembershipFn) -> np.ndarray:
        return aggregate(partial(_compute_sufficient_stats, membership, n_classes))

    initial_model = run_full_pass(
        partial(
            _init_responsibilities,
            run_full_pass(lambda _, rows: np.ones((2, len(rows)))),
        )
    )
    # Use the initial model as a weak prior, so a component missing from the sample does not vanish.
    prior = (
        1e-9 * initial_model / initial_model[:, :, -1:, -1:].sum(axis=1, keepdims=True)
    )
    model = _iterate_until_converged(
        _iterate_until_converged(
            initial_model,
            lambda membership: _compute_sufficient_stats(membership, n_classes, sample)
            + prior,
        ),
        run_full_pass,
    )

    row_counts = run_full_pass(
        lambda label, rows: _compute_responsibilities(model, label, rows) > 0.5
    )[:, :, -1, -1]
    main_idx = [
        max(
            (0, 1),
            key=lambda i: (
                row_counts[label, i],
                _estimate_gaussian_params(model[label, i])[1][tie_entry],
            ),
        )
        for label in range(n_classes)
    ]

    @F.arrow_udf("double")
    def probability(label_column: pa.Array, vector_column: pa.Array) -> pa.Array:
        labels = label_column.to_numpy()
        vectors = to_matrix(vector_column)
        result = np.empty(len(label_column))
        for label in np.unique(labels):
            result[labels == label] = _compute_responsibilities(
                model, label, vectors[labels == label]
            )[main_idx[label]]
        return pa.array(result)

    return points.withColumn("probability", probability("label", "vector"))
