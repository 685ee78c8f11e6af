"""Aggregations for groups of any size: exact quantiles, shares, histograms and cross-tabs."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_running_sums

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values with their count (``_copies``) and cumulative count (``_up_to``).

    Spark's ``percentile`` collects all distinct values of a group in one task; this uses a distributed sort instead.
    """
    counts = df.groupBy(*by, value_col).agg(
        F.count(value_col).alias("_copies"), F.count("*").alias("_rows")
    )
    cumulative = with_running_sums(counts, [value_col], {"_up_to": "_copies"}, by)
    mean = F.try_divide(F.sum(F.col(value_col) * F.col("_copies")), F.sum("_copies"))
    return join_group_summary(
        cumulative,
        cumulative.groupBy(*by).agg(F.sum("_copies").alias("_n"), mean.alias("_mean")),
        by,
    )


def _quantile(value_col: str, probability: float) -> Column:
    position = (F.col("_n") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("_up_to") > round_fn(position), F.col(value_col)))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's count ``n`` and exact, linearly interpolated quantiles, named by the keys of ``probabilities``."""
    quantile_cols = [
        _quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        _cumulative_value_counts(df, value_col, by)
        .groupBy(*by)
        .agg(F.sum("_copies").alias("n"), *quantile_cols)
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``n, n_missing, mean, stddev`` (sample), ``min_value``, exact quartiles and ``max_value``."""
    n = F.sum("_copies")
    is_constant = F.min(value_col) == F.max(value_col)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(F.col("_copies") * (F.col(value_col) - F.col("_mean")) ** 2)
    )
    return (
        _cumulative_value_counts(df, value_col, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            (F.sum("_rows") - n).alias("n_missing"),
            F.when(is_constant, F.min(value_col))
            .otherwise(F.max("_mean"))
            .alias("mean"),
            F.when(n > 1, F.sqrt(sum_of_squares / (n - 1))).alias("stddev"),
            F.min(value_col).alias("min_value"),
            *[
                _quantile(value_col, probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value_col).alias("max_value"),
        )
    )


def with_shares(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``share`` column with each row's fraction of the group total of ``count_col``."""
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    return (
        join_group_summary(counts, totals, by)
        .withColumn("share", F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def filter_large_groups(
    df: DataFrame, group_col: str, size_threshold: int
) -> DataFrame:
    """Keep only the groups with more than ``size_threshold`` rows."""
    large_groups = df.groupBy(group_col).count().where(F.col("count") > size_threshold)
    return df.join(as_table(large_groups), group_col, "left_semi").select(df.columns)


def histogram(
    df: DataFrame, value_col: str, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram over each group's range: ``bin, lower_edge, n, density``, including empty bins.

    Each bin includes its lower edge, and the last bin also includes the maximum. Constant groups produce no rows.
    """
    x = F.col(value_col)
    low = F.col("_low")
    width = F.col("_width")
    ranges = df.groupBy(*by).agg(
        F.min(x).alias("_low"), ((F.max(x) - F.min(x)) / n_bins).alias("_width")
    )
    approx_bin = F.floor((x - low) / width)
    # Floating-point division may round across a bin edge, so correct the index against the reported edges.
    exact_bin = (
        approx_bin
        - (x < low + approx_bin * width).cast("int")
        + (x >= low + (approx_bin + 1) * width).cast("int")
    )
    bin_counts = (
        join_group_summary(df, as_table(ranges), by)
        .where(x.isNotNull() & (width > 0))
        .groupBy(
            *by,
            "_low",
            "_width",
            F.least(exact_bin, F.lit(n_bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .groupBy(*by, "_low", "_width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_counts"
            ),
            F.sum("count").alias("_n"),
        )
    )
    n = F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0))
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    ).select(
        *by,
        "bin",
        (low + F.col("bin") * width).alias("lower_edge"),
        n.alias("n"),
        (n / (F.col("_n") * width)).alias("density"),
    )


def cross_tab(
    cells: DataFrame, row_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot cells into a matrix with one column per label, in ascending order, filling missing cells with 0.

    The labels become the schema, so ``pivot_col`` should have a bounded cardinality.
    Labels that differ only in case get their position appended, because column names are case-insensitive.
    """
    labels = sorted(
        label for (label,) in cells.select(pivot_col).dropna().distinct().collect()
    )
    name_counts = Counter(name.lower() for name in [row_col, *labels])
    names = [
        label if name_counts[label.lower()] == 1 else f"{label} ({i})"
        for i, label in enumerate(labels, 1)
    ]
    rows = cells.groupBy(row_col).agg(
        F.map_from_entries(F.collect_list(F.struct(pivot_col, value_col))).alias(
            "_cells"
        )
    )
    dense = F.transform(
        F.lit(labels).cast("array<string>"),
        lambda label: F.coalesce(F.col("_cells")[label], F.lit(0)),
    )
    cell_exprs = [f"_dense[{i}]" for i in range(len(labels))]
    return (
        rows.select(row_col, dense.alias("_dense"))
        .selectExpr(row_col, *cell_exprs)
        .toDF(row_col, *names)
    )
