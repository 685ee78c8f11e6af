"""Densities and tail probabilities. These run on one row per test or curve point, never on the raw data."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyloom.functions.columns import ColumnLike, as_column

# Dickey-Fuller test with a constant. MacKinnon (1994): polynomials that map the test statistic to a
# z-score below and above the cutoff, and the range in which they are valid.
DICKEY_FULLER_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
DICKEY_FULLER_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
DICKEY_FULLER_CUTOFF = -1.61
DICKEY_FULLER_RANGE = (-18.83, 2.74)
# MacKinnon (2010): the 5% critical value as a polynomial in 1 / n_obs.
DICKEY_FULLER_CRITICAL_COEFFS = (-2.86154, -2.8903, -4.234, -40.04)
# Stirling's series for the log-gamma function: the coefficients of 1/z, 1/z^3 and so on.
STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)

_STIRLING_SHIFT = 10
_NEWTON_STEPS = 6
_CONTINUED_FRACTION_DEPTH = 300


def evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    """Evaluate a polynomial using Horner's method. Coefficients are ordered by degree, constant term first."""
    value = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, one_minus_x: np.ndarray
) -> np.ndarray:
    """Compute I_x(a, b) by continued fraction (DLMF 8.17.22). ``one_minus_x`` is passed in to avoid cancellation."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    a, b, x, one_minus_x = np.where(
        use_symmetry, [b, a, one_minus_x, x], [a, b, x, one_minus_x]
    )
    fraction = np.ones_like(x)
    for m in range(_CONTINUED_FRACTION_DEPTH, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_scale = (
        log_gamma(a + b)
        - log_gamma(a)
        - log_gamma(b)
        + a * np.log(x)
        + b * np.log(one_minus_x)
    )
    probability = np.exp(log_scale) / (a * fraction)
    return np.where(use_symmetry, 1 - probability, probability)


@F.pandas_udf(DoubleType())
def student_t_tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    """Return the upper-tail probability of Student's t at ``statistic``, with ``freedom`` degrees of freedom."""
    t = statistic.to_numpy(float)
    nu = freedom.where(freedom > 0).to_numpy(float)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        two_sided_p = _incomplete_beta(
            nu / 2, np.full_like(nu, 0.5), nu / (nu + t * t), 1 / (1 + nu / (t * t))
        )
    return pd.Series(np.where(t > 0, two_sided_p / 2, 1 - two_sided_p / 2))


@F.pandas_udf(DoubleType())
def normal_cdf(score: pd.Series) -> pd.Series:
    """Evaluate the standard normal CDF at ``score``."""
    return (-score / math.sqrt(2)).map(math.erfc) / 2


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal PDF at ``x``."""
    return F.exp(-(((x - mean) / stddev) ** 2) / 2) / (stddev * math.sqrt(2 * math.pi))


def stirling_remainder(shape: Column) -> Column:
    """Return the Stirling error term: lgamma(shape) - ((shape - 1/2) ln(shape) - shape + ln(2 pi) / 2).

    Omitting the leading terms avoids catastrophic cancellation for large shapes. The series is evaluated at
    shape + 10, where it is accurate to rounding error for any shape.
    """
    shifted_shape = shape + _STIRLING_SHIFT
    recurrence_sum = sum(F.log1p(i / shape) for i in range(_STIRLING_SHIFT))
    correction = (
        (shifted_shape - 0.5) * F.log1p(_STIRLING_SHIFT / shape)
        - _STIRLING_SHIFT
        - recurrence_sum
    )
    return (
        evaluate_polynomial(STIRLING_SERIES, shifted_shape**-2) / shifted_shape
        + correction
    )


def _log_minus_digamma(shape: Column) -> tuple[Column, Column]:
    """Return ln(shape) - digamma(shape) and its derivative, using the derivatives of Stirling's series."""
    z = shape + _STIRLING_SHIFT
    reciprocals = [1 / (shape + i) for i in range(_STIRLING_SHIFT)]
    d1_coeffs = tuple(coeff * (2 * i + 1) for i, coeff in enumerate(STIRLING_SERIES))
    d2_coeffs = tuple(coeff * (2 * i + 2) for i, coeff in enumerate(d1_coeffs))
    value = (
        (0.5 + evaluate_polynomial(d1_coeffs, z**-2) / z) / z
        - F.log1p(_STIRLING_SHIFT / shape)
        + sum(reciprocals)
    )
    derivative = -(
        0.5 + evaluate_polynomial(d2_coeffs, z**-2) / z
    ) / z**2 + _STIRLING_SHIFT / (shape * z)
    return value, derivative - sum(term**2 for term in reciprocals)


def gamma_shape_mle(log_gap: Column) -> Column:
    """Return the maximum likelihood estimate of the gamma shape, given ``log_gap`` = ln(mean(x)) - mean(ln(x)).

    Solves ln(shape) - digamma(shape) = log_gap by generalized Newton iteration (Minka 2002) from a close initial guess.
    """

    def newton_step(shape: Column, _: Column) -> Column:
        value, derivative = _log_minus_digamma(shape)
        return shape / (1 + (value - log_gap) / (shape * derivative))

    initial_shape = (3 - log_gap + F.sqrt((log_gap - 3) ** 2 + 24 * log_gap)) / (
        12 * log_gap
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _NEWTON_STEPS), initial_shape, newton_step
    )


def gamma_density(x: Column, shape: Column, scale: Column) -> Column:
    """Evaluate the gamma PDF at ``x``. Returns null unless ``x`` is positive."""
    ratio = x / (shape * scale)
    remainder = stirling_remainder(shape)
    return F.when(
        x > 0,
        F.exp(shape * (F.ln(ratio) - (ratio - 1)) - remainder)
        * F.sqrt(shape / (2 * math.pi))
        / x,
    )


def dickey_fuller_p_value(statistic: ColumnLike) -> Column:
    """Return the approximate p-value of a Dickey-Fuller statistic under the null hypothesis of a unit root."""
    statistic = as_column(statistic)
    low, high = DICKEY_FULLER_RANGE
    clipped = (
        F.when(statistic < low, low).when(statistic > high, high).otherwise(statistic)
    )
    z_small_p = evaluate_polynomial(DICKEY_FULLER_SMALL_P_COEFFS, clipped)
    z_large_p = evaluate_polynomial(DICKEY_FULLER_LARGE_P_COEFFS, clipped)
    return normal_cdf(
        F.when(clipped <= DICKEY_FULLER_CUTOFF, z_small_p).otherwise(z_large_p)
    )


def dickey_fuller_critical_value(n_obs: ColumnLike) -> Column:
    """Return the critical value below which the unit root hypothesis is rejected at the 5% level."""
    return evaluate_polynomial(
        DICKEY_FULLER_CRITICAL_COEFFS, F.try_divide(F.lit(1.0), n_obs)
    )
