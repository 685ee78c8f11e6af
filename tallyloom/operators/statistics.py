"""Grouped hypothesis tests, correlations and distribution fitting."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, repartition_for_compute
from tallyloom.functions.columns import ColumnLike
from tallyloom.functions.distributions import (
    dickey_fuller_critical_value,
    dickey_fuller_p_value,
    gamma_density,
    gamma_shape_mle,
    normal_density,
    evaluate_polynomial,
    stirling_remainder,
    student_t_tail,
)
from tallyloom.functions.numbers import is_finite
from tallyloom.operators.joins import join_group_summary

# Relative differences up to this size are treated as floating-point error from upstream arithmetic.
ROUNDING_TOLERANCE = 1e-13


def has_variance(value: ColumnLike) -> Column:
    """Aggregate function: return whether the values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * ROUNDING_TOLERANCE


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    return F.when(
        has_variance(x) & has_variance(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )


def t_test(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    labels: tuple[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a one-sided, pooled-variance t-test of whether the second sample has a higher mean than the first.

    Returns ``n_``, ``mean_`` and ``stddev_`` columns for each sample label, plus ``t_stat`` and ``p_value``.
    Groups with fewer than two values in either sample are omitted.
    """
    aggregations = {"n": F.count, "mean": F.avg, "stddev": F.stddev_samp}
    summary = df.groupBy(*by).agg(
        *[
            aggregate(F.when(F.col(sample_col) == label, F.col(value_col))).alias(
                f"{stat}_{label}"
            )
            for label in labels
            for stat, aggregate in aggregations.items()
        ]
    )
    n1, mean1, stddev1 = (F.col(f"{stat}_{labels[0]}") for stat in aggregations)
    n2, mean2, stddev2 = (F.col(f"{stat}_{labels[1]}") for stat in aggregations)
    dof = n1 + n2 - 2
    pooled_variance = ((n1 - 1) * stddev1**2 + (n2 - 1) * stddev2**2) / dof
    return (
        summary.where((n1 >= 2) & (n2 >= 2))
        .withColumn(
            "t_stat",
            F.try_divide(mean2 - mean1, F.sqrt(pooled_variance * (1 / n1 + 1 / n2))),
        )
        .withColumn("p_value", student_t_tail("t_stat", dof))
    )


def correlation_test(series: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Return ``n, pearson, spearman`` and Spearman's two-sided ``p_value`` for each series of at least 3 periods."""

    def average_rank(value_col: str) -> Column:
        rank_window = Window.partitionBy(*by).orderBy(value_col)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    rho, dof = F.abs("spearman"), F.col("n") - 2
    p_value = 2 * student_t_tail(rho * F.sqrt(F.try_divide(dof, 1 - rho * rho)), dof)
    return (
        series.withColumns({"_rank_x": average_rank(x), "_rank_y": average_rank(y)})
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            pearson(x, y).alias("pearson"),
            pearson("_rank_x", "_rank_y").alias("spearman"),
        )
        .where(F.col("n") >= 3)
        .withColumn(
            "p_value", F.when(rho > 1 - ROUNDING_TOLERANCE, 0.0).otherwise(p_value)
        )
    )


def _lag_regression(y: np.ndarray, lags: int, tolerance: float) -> np.ndarray | None:
    """Return R from the QR decomposition of [1, lagged y, lagged diffs..., diff], or None if singular or a perfect fit."""
    dy = np.diff(y)
    n_obs = len(dy) - lags
    lagged_diffs = [dy[lags - lag : -lag] for lag in range(1, lags + 1)]
    r_factor = np.linalg.qr(
        np.column_stack([np.ones(n_obs), y[lags:-1], *lagged_diffs, dy[lags:]]),
        mode="r",
    )
    return (
        r_factor
        if np.abs(np.diag(r_factor)[1:]).min() > tolerance * math.sqrt(n_obs)
        else None
    )


def _dickey_fuller(
    levels: np.ndarray, differences: int
) -> tuple[int | None, float | None]:
    """Return the lag order that minimizes AIC and the t-statistic of the lagged level in that regression."""
    y = np.diff(levels, differences)
    tolerance = ROUNDING_TOLERANCE * np.abs(levels).max()
    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    if (r_factor := _lag_regression(y, max_lags, tolerance)) is None:
        return None, None
    # The models are nested, so the last column of one R factor gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lags = int(
        np.argmin((len(y) - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )
    if (r_factor := _lag_regression(y, lags, tolerance)) is None:
        return None, None
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(y) - 2 * lags - 3)
    return lags, level_row @ r_factor[:-1, -1] / (
        residual_std * np.linalg.norm(level_row)
    )


def unit_root_test(
    series: DataFrame,
    date_col: str,
    value_col: str,
    by: Sequence[str],
    differences: Sequence[int],
    min_length: int = 20,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant on each series, for each order in ``differences``.

    Returns ``diff_order, n, lags, adf_stat, is_stationary`` (at the 5% level) and ``p_value``. The last four are null
    if a regression is singular or fits perfectly.
    """

    @F.pandas_udf("lags int, adf_stat double")
    def adf_udf(levels: pd.Series, diff_order: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_dickey_fuller, levels, diff_order),
            columns=["lags", "adf_stat"],
            dtype=float,
        )

    critical_value = dickey_fuller_critical_value(F.col("n") - 1 - F.col("lags"))
    return (
        repartition_for_compute(series, *by)
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct(date_col, value_col)))[
                value_col
            ].alias("_levels")
        )
        .withColumn("diff_order", F.explode(F.lit(list(differences))))
        .withColumn("n", (F.size("_levels") - F.col("diff_order")).cast("bigint"))
        .where(F.col("n") >= min_length)
        .withColumn("_test", adf_udf("_levels", "diff_order"))
        .select(*by, "diff_order", "n", "_test.*")
        .withColumns(
            {
                "is_stationary": F.col("adf_stat") < critical_value,
                "p_value": dickey_fuller_p_value("adf_stat"),
            }
        )
    )


def fit_distributions(
    df: DataFrame, value_col: str, by: Sequence[str], z: float, margin: float
) -> DataFrame:
    """Fit normal and gamma distributions to each group by the method of moments.

    Also returns the ``sample_size`` needed to estimate the mean to within ``margin`` at z-score ``z``.
    """
    is_nonconstant = F.min(value_col) < F.max(value_col)
    mean = F.avg(value_col)
    variance = F.when(is_nonconstant, F.var_pop(value_col)).otherwise(0.0)
    can_fit_gamma = is_nonconstant & (mean > 0)
    return (
        df.groupBy(*by)
        .agg(
            F.count(value_col).alias("n"),
            mean.alias("mean"),
            F.sqrt(variance).alias("stddev"),
            F.when(can_fit_gamma, F.try_divide(mean * mean, variance)).alias(
                "gamma_shape"
            ),
            F.when(can_fit_gamma, F.try_divide(variance, mean)).alias("gamma_scale"),
            F.when(is_nonconstant, F.ceil(z**2 * F.var_samp(value_col) / margin**2))
            .otherwise(0)
            .alias("sample_size"),
        )
        .where(F.col("n") >= 2)
    )


def fit_gamma(
    counts: DataFrame, value_col: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Fit a gamma distribution with location 0 to each group's positive, finite values by maximum likelihood.

    ``count_col`` holds each row's frequency weight. Returns ``n, mean, shape, scale, log_likelihood``; the last three
    are null unless the group has at least two distinct values. All groups are fitted in two passes. The second works
    with deviations from the mean, to avoid losing precision however large the shape is.
    """
    x, weight, n, mean, gap, shape = map(
        F.col, (value_col, count_col, "n", "mean", "_gap", "shape")
    )
    valid_df = counts.withColumn(value_col, x.cast("double")).where(
        (x > 0) & is_finite(x) & (weight > 0)
    )
    means = valid_df.groupBy(*by).agg((F.sum(x * weight) / F.sum(weight)).alias("mean"))
    rel_deviation = (x - mean) / mean
    taylor_approx = rel_deviation**2 * evaluate_polynomial(
        (1 / 2, -1 / 3, 1 / 4, -1 / 5, 1 / 6), rel_deviation
    )
    log_gap = F.when(F.abs(rel_deviation) < 1e-3, taylor_approx).otherwise(
        rel_deviation - F.ln(x / mean)
    )
    mean_gap = F.when(F.min(x) < F.max(x), F.sum(log_gap * weight) / F.sum(weight))
    mean_loglik = (
        F.ln(shape / (2 * math.pi)) / 2
        - stirling_remainder(shape)
        - (shape - 1) * gap
        - F.ln(mean)
    )
    return (
        join_group_summary(valid_df, as_table(means), by)
        .groupBy(*by, "mean")
        .agg(F.sum(weight).alias("n"), mean_gap.alias("_gap"))
        .withColumn("shape", gamma_shape_mle(gap))
        .select(
            *by,
            n,
            mean,
            shape,
            (mean / shape).alias("scale"),
            (n * mean_loglik).alias("log_likelihood"),
        )
    )


def fitted_densities(
    df: DataFrame, value_col: str, n_points: int, by: Sequence[str]
) -> DataFrame:
    """Evaluate each group's fitted ``normal_density`` and ``gamma_density`` at evenly spaced ``x`` over its range.

    Uses the same fits as ``fit_distributions``. Groups with fewer than two distinct values are omitted.
    """
    low, high, mean, variance, x = map(
        F.col, ("_low", "_high", "_mean", "_variance", "x")
    )
    moments = df.groupBy(*by).agg(
        F.min(value_col), F.max(value_col), F.avg(value_col), F.var_pop(value_col)
    )
    return (
        moments.toDF(*by, "_low", "_high", "_mean", "_variance")
        .where((low < high) & (variance > 0))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("x", low + F.col("point_no") * (high - low) / (n_points - 1))
        .withColumn("normal_density", normal_density(x, mean, F.sqrt(variance)))
        .withColumn(
            "gamma_density",
            F.when(mean > 0, gamma_density(x, mean * mean / variance, variance / mean)),
        )
        .select(*by, "point_no", "x", "normal_density", "gamma_density")
    )


def kernel_density(
    df: DataFrame, value_col: str, n_points: int, by: Sequence[str]
) -> DataFrame:
    """Compute the exact Gaussian kernel ``density`` estimate at evenly spaced ``x`` over each group's range.

    The bandwidth follows Scott's rule. Duplicate values are pre-aggregated, so the kernel is evaluated once per
    distinct value and grid point.
    """
    kde_params = df.groupBy(*by).agg(
        F.count(value_col).alias("_n"),
        F.min(value_col).alias("_low"),
        ((F.max(value_col) - F.min(value_col)) / (n_points - 1)).alias("_step"),
        (F.stddev_samp(value_col) * F.pow(F.count(value_col), -0.2)).alias(
            "_bandwidth"
        ),
    )
    value_counts = repartition_for_compute(
        df.groupBy(*by, value_col).count(), *by, value_col
    )
    z_score = (F.col("x") - F.col(value_col)) / F.col("_bandwidth")
    weight = F.col("count") / (
        F.col("_n") * F.col("_bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        join_group_summary(value_counts, as_table(kde_params), by)
        .where(F.col("_step") > 0)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("x", F.col("_low") + F.col("point_no") * F.col("_step"))
        .groupBy(*by, "point_no", "x")
        .agg(F.sum(weight * F.exp(-z_score * z_score / 2)).alias("density"))
    )
