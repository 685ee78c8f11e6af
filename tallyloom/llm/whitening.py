"""Embedding whitening with shifted CholeskyQR (Fukaya et al., 2020).

Each pass centres the rows, applies the inverses of the previous triangular factors by forward substitution, and
accumulates the Gram matrix of the result. Its Cholesky factor is the next factor, and a small diagonal shift prevents
numerical breakdown. Once the result is orthonormal, the product R of the factors has the same singular values and
principal axes as the centred data. Unlike those computed from a covariance matrix, they stay accurate when the
variances span more than sixteen orders of magnitude.

The passes require no shuffle, and tasks return only d x d matrices, where d is the vector dimension.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column
from tallyloom.functions.numbers import is_finite
from tallyloom.operators.batches import BatchAggregator, from_matrix
from tallyloom.sources.tables import StagedTable, small_table

# Each shifted pass cuts the condition number by about 1e6, so directions unresolved after four are rounding noise.
MAX_PASSES = 4

_MACHINE_EPSILON = np.finfo(float).eps
_ORTHONORMALITY_TOLERANCE = 0.1
_MODEL_SCHEMA = (
    "n_rows bigint, n_passes int, origin array<double>, offset array<double>, axes array<array<double>>, "
    "variances array<double>, total_variance double"
)


def is_finite_vector(vector: ColumnLike) -> Column:
    """Return whether a vector is non-empty and all of its components are finite."""
    all_finite = F.forall(vector, lambda component: is_finite(component.cast("double")))
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


def solve_triangular(upper: np.ndarray, columns: np.ndarray) -> None:
    """Solve q R = x in place for each column x of ``columns``, using recursive block forward substitution."""
    if half := len(upper) // 2:
        solve_triangular(upper[:half, :half], columns[:half])
        columns[half:] -= upper[:half, half:].T @ columns[:half]
        solve_triangular(upper[half:, half:], columns[half:])
    else:
        columns /= upper


def shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of a Gram matrix, with its diagonal shifted just above the rounding error."""
    shift = 11 * (math.sqrt(n_rows) + len(gram)) * _MACHINE_EPSILON * np.trace(gram)
    shift -= 2 * min(np.linalg.eigvalsh(gram)[0], 0)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)


@dataclass(frozen=True)
class Centre:
    """The mean, stored as an input vector (``origin``) plus an ``offset``.

    Subtracting the two in sequence avoids losing precision when the mean is large.
    """

    origin: np.ndarray
    offset: np.ndarray | float = 0.0

    def deviations(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred matrix of valid vectors (finite, same dimension as the origin) and the validity mask."""
        is_valid = (
            pc.equal(vectors.value_lengths(), len(self.origin))
            .fill_null(False)
            .to_numpy(False, writable=True)
        )
        rows = (
            vectors.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(is_valid.sum(), len(self.origin))
        )
        is_valid[np.flatnonzero(is_valid)] = finite_mask = np.isfinite(rows).all(axis=1)
        return rows[finite_mask] - self.origin - self.offset, is_valid


def _gram_matrix(
    centre: Centre, factors: Sequence[np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    columns = centre.deviations(batch["vector"])[0].T.copy()
    for factor in factors:
        solve_triangular(factor, columns)
    return columns @ columns.T


def _compute_triangular_factors(
    aggregator: BatchAggregator, centre: Centre, n_rows: int
) -> list[np.ndarray]:
    """Return the triangular factor from each pass, or an empty list if all rows are identical."""
    factors = []
    while (
        len(factors) < MAX_PASSES
        and (gram := aggregator(partial(_gram_matrix, centre, factors))).any()
    ):
        if not np.isfinite(gram).all():
            raise OverflowError(
                "The squares of the components do not fit into doubles; scale the vectors down."
            )
        if (
            factors
            and np.linalg.norm(gram - np.eye(len(gram))) < _ORTHONORMALITY_TOLERANCE
        ):
            return [*factors, np.linalg.cholesky(gram, upper=True)]
        factors.append(shifted_cholesky(gram, n_rows))
    return factors


def _to_double_array(vector: ColumnLike) -> Column:
    return as_column(vector).cast("array<double>").alias("vector")


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    The rows of ``axes`` are unit principal axes in descending order of variance, each with its largest-magnitude entry
    positive. ``variances`` are population variances (divided by ``n_rows``).
    """

    n_rows: int
    n_passes: int
    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance of all dimensions."""
        return self.variances / self.total_variance

    def apply(self, vector: ColumnLike = "vector") -> Column:
        """Project a vector onto the axes and scale to unit variance. Null unless finite and of the fitted dimension."""

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened, is_valid = self._whiten(vectors)
            return from_matrix(whitened).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        return whiten(_to_double_array(vector))

    def identity_error(self, df: DataFrame, vector: ColumnLike = "vector") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity (0 if no axes)."""

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.pad(
                self._whiten(batch["vector"])[0], [(0, 0), (1, 0)], constant_values=1
            )
            return augmented.T @ augmented

        if not len(self.axes):
            return 0.0
        sums = BatchAggregator(df.select(_to_double_array(vector)))(
            compute_moments
        ) + np.zeros((len(self.axes) + 1,) * 2)
        means = sums / max(sums[0, 0], 1)
        return float(
            np.abs(
                means[1:, 1:]
                - np.outer(means[0, 1:], means[0, 1:])
                - np.eye(len(self.axes))
            ).max()
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model losslessly, so that new vectors can be mapped into the same space."""
        centre = np.broadcast_arrays(self.centre.origin, self.centre.offset)
        arrays = [array.tolist() for array in (*centre, self.axes, self.variances)]
        row = self.n_rows, self.n_passes, *arrays, self.total_variance
        StagedTable(spark, directory, _MODEL_SCHEMA).replace(
            small_table(spark, [row], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Whitening":
        """Load the model most recently saved to ``directory``."""
        n_rows, n_passes, *arrays, total_variance = (
            StagedTable(spark, directory).read().first()
        )
        origin, offset, axes, variances = (np.array(values, float) for values in arrays)
        axes = axes.reshape(len(variances), len(origin))
        return cls(
            n_rows, n_passes, Centre(origin, offset), axes, variances, total_variance
        )

    def _whiten(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        deviations, is_valid = self.centre.deviations(vectors)
        return deviations @ (self.axes.T / np.sqrt(self.variances)), is_valid


def fit_whitening(
    df: DataFrame, n_components: int | None = None, vector: ColumnLike = "vector"
) -> Whitening:
    """Fit a whitening model with the top ``n_components`` (default: all) on the full dataset.

    Each pass rescans ``df``, so materialize it first if it is expensive to compute.

    Vectors are skipped if they are null or empty, contain a null or non-finite component, or do not have the most
    common dimension (the largest in case of a tie). Duplicate rows are counted each time, and other columns are
    ignored. Zero-variance directions cannot be whitened, so rank-deficient data yields fewer components, and an empty
    table or identical vectors yield none. Components of equal variance form an arbitrary orthonormal basis of their
    subspace.
    """
    vectors = df.select(_to_double_array(vector))
    shapes = vectors.where(is_finite_vector("vector")).groupBy(
        F.size("vector").alias("width")
    )
    shapes = shapes.agg(F.count("*").alias("n_rows"), F.min("vector").alias("origin"))
    if not (shape := shapes.orderBy(F.desc("n_rows"), F.desc("width")).first()):
        return Whitening(0, 0, Centre(np.zeros(0)), np.zeros((0, 0)), np.zeros(0), 0.0)

    aggregator = BatchAggregator(vectors)
    initial_centre = Centre(np.array(shape.origin))
    sums = aggregator(
        lambda batch: initial_centre.deviations(batch["vector"])[0].sum(axis=0)
    )
    centre = Centre(initial_centre.origin, sums / shape.n_rows)
    if not (factors := _compute_triangular_factors(aggregator, centre, shape.n_rows)):
        return Whitening(
            shape.n_rows, 1, centre, np.zeros((0, shape.width)), np.zeros(0), 0.0
        )

    _, singular_values, axes = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    rank = min(
        np.count_nonzero(
            singular_values > 16 * shape.width * _MACHINE_EPSILON * singular_values[0]
        ),
        shape.n_rows - 1,
    )
    axes = axes[:rank][:n_components]
    variances = singular_values**2 / shape.n_rows
    axes = axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return Whitening(
        shape.n_rows,
        len(factors),
        centre,
        axes,
        variances[: len(axes)],
        float(variances.sum()),
    )
