"""Feature engineering: scaling, label indexing, indicator encoding, quantile tiers and quadrants."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.functions.strings import split_comma_separated
from tallyloom.operators.aggregates import QUARTILES, quantiles
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_row_number


def index_labels(df: DataFrame, column: str) -> DataFrame:
    """Return a materialized table mapping each distinct non-null value to a zero-based ``label`` in sort order."""
    indexed_df = with_row_number(
        df.select(column).dropna().distinct(), [column], "label", start=0
    )
    return as_table(indexed_df.withColumn("label", F.col("label").cast("int")))


def one_hot(label_col: str, n_labels: int) -> Column:
    """One-hot encode a label index as an array. A null label gives all zeros."""
    return F.transform(
        F.array_repeat(label_col, n_labels),
        lambda label, i: label.eqNullSafe(i).cast("int"),
    )


def explode_tags(
    df: DataFrame, key: str, tags_col: str, excluded: Collection[str]
) -> DataFrame:
    """Explode a comma-separated list into ``key, tag`` rows, dropping duplicate, empty and excluded tags."""
    return df.select(
        key,
        F.explode(
            F.array_except(split_comma_separated(tags_col), F.lit(["", *excluded]))
        ).alias("tag"),
    )


def fit_scaler(
    df: DataFrame, vector_col: str, method: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``centre`` and ``spread`` of each vector element per group, in a column named after ``method``.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the minimum and range, and ``robust``
    the median and interquartile range. A spread of 0 is replaced with 1.
    """
    elements = df.select(*by, F.posexplode(vector_col).alias("at", "x"))
    group_cols = [*by, "at"]
    if method == "robust":
        stats = quantiles(elements, "x", QUARTILES, group_cols).select(
            *group_cols, "median", F.col("q75") - F.col("q25")
        )
    elif method == "minmax":
        stats = elements.groupBy(group_cols).agg(F.min("x"), F.max("x") - F.min("x"))
    elif method == "standard":
        stats = elements.groupBy(group_cols).agg(F.avg("x"), F.stddev_pop("x"))
    else:
        raise ValueError(f"Unknown scaling method {method!r}")
    spread = (
        F.when(F.col("spread") == 0, 1.0).otherwise(F.col("spread")).alias("spread")
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("at", "centre", spread)))
    return (
        stats.toDF(*group_cols, "centre", "spread")
        .groupBy(*by)
        .agg(sorted_stats.alias(method))
    )


def apply_scaler(vector_col: str, scaler_col: str) -> Column:
    """Scale a vector using ``scaler_col``, the output of ``fit_scaler``, which must already be joined to the rows."""
    return F.zip_with(
        vector_col, scaler_col, lambda x, stats: (x - stats["centre"]) / stats["spread"]
    )


def assign_quantile_tiers(
    df: DataFrame,
    value_col: str,
    tiers: dict[str, float | None],
    low: float,
    high: float,
) -> DataFrame:
    """Add a ``tier`` column with the first tier whose range contains the value, or null if none does.

    ``tiers`` maps each name to the quantile level of its inclusive upper bound, which is computed exactly; None
    means ``high``. The lower bound is exclusive and equals the previous tier's upper bound, or ``low`` for the first.
    """
    levels = {
        f"_until_{name}": level for name, level in tiers.items() if level is not None
    }
    bounds = [F.lit(low), *map(F.col, levels), F.lit(high)]
    cases = [
        F.when(
            (F.col(value_col) > bounds[i]) & (F.col(value_col) <= bounds[i + 1]), name
        )
        for i, name in enumerate(tiers)
    ]
    return join_group_summary(df, quantiles(df, value_col, levels).drop("n")).select(
        *df.columns, F.coalesce(*cases).alias("tier")
    )


def assign_quadrants(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add a ``quadrant`` column relative to the means: 1 if both are high, 2 if only y is, 3 if both are low, else 4.

    A value equal to the mean counts as high.
    """

    def clamped_mean(name: str) -> Column:
        # Cap at the maximum so that rounding error cannot push a constant column's mean above its values.
        return F.least(F.avg(name), F.max(name)).alias(f"_mean_{name}")

    high_x, high_y = (F.col(name) >= F.col(f"_mean_{name}") for name in (x, y))
    quadrant = (
        F.when(high_x & high_y, 1)
        .when(~high_x & high_y, 2)
        .when(~high_x & ~high_y, 3)
        .otherwise(4)
    )
    return join_group_summary(df, df.agg(clamped_mean(x), clamped_mean(y))).select(
        *df.columns, quadrant.alias("quadrant")
    )
