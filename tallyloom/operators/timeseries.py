"""Operators on time series with one row per key and day or month.

The length of such a series is bounded by the calendar regardless of raw data volume, so window functions are safe.
Aggregate to days first; for sequences of raw events see ``ordering`` and ``sequences``.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.operators.statistics import pearson


def resample(
    df: DataFrame, day: str, amount: str, unit: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``amount`` per ``day`` or ``month``, filling gaps between each group's first and last period with 0.

    The output date column is named after ``unit``.
    """
    if unit not in ("day", "month"):
        raise ValueError(f"unit must be 'day' or 'month', not {unit!r}")
    period = F.col(day) if unit == "day" else month_start(day)
    step = F.expr(f"INTERVAL 1 {unit}")
    fill_end = (
        F.lead("_period").over(Window.partitionBy(*by).orderBy("_period")) - step
    ).cast("date")
    return (
        df.groupBy(*by, period.alias("_period"))
        .agg(F.sum(amount).alias(amount))
        .withColumn("_until", F.coalesce(fill_end, "_period"))
        .withColumn(unit, F.explode(F.sequence("_period", "_until", step)))
        .select(
            *by,
            unit,
            F.when(F.col(unit) == F.col("_period"), F.col(amount))
            .otherwise(0)
            .alias(amount),
        )
    )


def count_per_period(
    df: DataFrame,
    timestamp: str,
    unit: str,
    by: Sequence[str] = (),
    distinct_moments: bool = False,
) -> DataFrame:
    """Count rows (or distinct timestamps, if ``distinct_moments``) per day or month as ``n``, filling gaps with 0."""
    count_expr = F.count_distinct(timestamp) if distinct_moments else F.count("*")
    daily_counts = (
        df.dropna(subset=timestamp)
        .groupBy(*by, F.to_date(timestamp).alias("_day"))
        .agg(count_expr.alias("n"))
    )
    return resample(daily_counts, "_day", "n", unit, by)


def seasonal_profile(df: DataFrame, day: str, amount: str) -> DataFrame:
    """Return the mean monthly total per month of the year and the mean daily total per weekday (Monday is 1)."""
    cycles = {
        "month": ("month", F.month("month")),
        "weekday": ("day", F.weekday("day") + 1),
    }
    by_month, by_weekday = (
        resample(df, day, amount, unit)
        .groupBy(F.lit(cycle).alias("cycle"), slot.alias("slot"))
        .agg(F.count("*").alias("n_periods"), F.avg(amount).alias("mean_count"))
        for cycle, (unit, slot) in cycles.items()
    )
    return by_month.unionByName(by_weekday)


def month_end_values(
    series: DataFrame, day: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Return the latest value in each ``month``."""
    return series.groupBy(*by, month_start(day).alias("month")).agg(
        F.max_by(value, day).alias(value)
    )


def forward_fill_months(
    monthly: DataFrame, until: date, by: Sequence[str]
) -> DataFrame:
    """Forward-fill each missing ``month`` from the previous row, extending the last row through ``until``."""
    fill_end = F.add_months(
        F.lead("month").over(Window.partitionBy(*by).orderBy("month")), -1
    )
    return (
        monthly.where(F.col("month") <= until)
        .withColumn("_until", F.coalesce(fill_end, F.lit(until)))
        .withColumn(
            "month",
            F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))),
        )
        .drop("_until")
    )


def with_lags(
    series: DataFrame, day: str, value: str, lags: int, by: Sequence[str]
) -> DataFrame:
    """Add ``lag_1``, ``lag_2``, etc. by row position, ignoring date gaps, and drop rows where any lag is missing."""
    window = Window.partitionBy(*by).orderBy(day)
    lag_columns = {f"lag_{n}": F.lag(value, n).over(window) for n in range(1, lags + 1)}
    return series.withColumns(lag_columns).dropna(subset=list(lag_columns))


def difference(day: str, value: str, order: int, by: Sequence[str]) -> Column:
    """Return the difference of the given ``order``, ignoring date gaps. The first ``order`` rows are null."""
    terms = [
        F.col(value),
        *[
            F.lag(value, n).over(Window.partitionBy(*by).orderBy(day))
            for n in range(1, order + 1)
        ],
    ]
    while len(terms) > 1:
        terms = [later - earlier for later, earlier in pairwise(terms)]
    return terms[0]


def with_changes(
    series: DataFrame, day: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Add ``diff1, diff2, simple_return, log_return`` and ``running_mean``, ignoring date gaps."""
    window = Window.partitionBy(*by).orderBy(day)
    growth_factor = F.try_divide(value, F.lag(value).over(window))
    return series.withColumns(
        {
            "diff1": difference(day, value, 1, by),
            "diff2": difference(day, value, 2, by),
            "simple_return": growth_factor - 1,
            "log_return": F.ln(growth_factor),
            "running_mean": F.avg(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def autocorrelation(
    series: DataFrame, day: str, value: str, max_lag: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` of a series with itself lagged by ``lag_n`` rows, over ``n_pairs`` pairs."""
    lag = F.col("lag_n")
    overlap = F.greatest(F.size("_values") - lag, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("_values", 1, overlap), F.slice("_values", lag + 1, overlap)
    )
    return (
        series.groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(day, value)))[value].alias("_values"))
        .withColumn("lag_n", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
        .select(*by, "lag_n", F.inline_outer(pairs).alias("earlier", "later"))
        .groupBy(*by, "lag_n")
        .agg(
            F.count("later").alias("n_pairs"),
            pearson("earlier", "later").alias("correlation"),
        )
    )
