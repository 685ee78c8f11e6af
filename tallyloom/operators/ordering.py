"""Ranks, running sums and null filling for groups of any size, including a whole table.

A window function processes each group in a single task. These operators instead range-partition the rows,
apply the window within each partition, and propagate state across partitions through small summary rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, get_num_partitions
from tallyloom.functions.columns import ColumnLike
from tallyloom.operators.joins import join_group_summary


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank. Each task keeps only its local top ``k`` before shuffling."""
    if not by:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).where(F.col(rank) <= k)


def _range_partition(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    """Range-partition by the sort order and add the partition ID as ``_slice``.

    Range boundaries are sampled, so callers must materialize the result to keep them stable.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _join_partition_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join a per-partition summary to the rows it describes.

    An ungrouped summary has one row per partition and is broadcast. A grouped summary is materialized so that its
    size determines the join strategy.
    """
    return join_group_summary(
        df, as_table(summary) if by else F.broadcast(summary), [*by, "_slice"]
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum for each entry of ``sums``, which maps output names to non-null amounts."""
    partitioned = materialize(_range_partition(df, order, by))
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in sums.items()}
    )
    if get_num_partitions(partitioned) <= 1:
        return local_sums.drop("_slice")

    prior_partitions = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in sums}
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*[F.sum(amount).alias(offset_cols[name]) for name, amount in sums.items()])
        .withColumns(
            {
                column: F.sum(column).over(prior_partitions)
                for column in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    return (
        join_group_summary(local_sums, F.broadcast(offsets), [*by, "_slice"])
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset_cols[name]) for name in sums}
        )
        .drop("_slice", *offset_cols.values())
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnLike],
    output_col: str,
    by: Sequence[str] = (),
    start: int | Column = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``. The rows are shuffled only once."""
    sorted_df = _range_partition(df, order, by).sortWithinPartitions(*by, *order)
    rows = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    if by or get_num_partitions(rows) > 1:
        prior_partitions = (
            Window.partitionBy(*by)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = F.zeroifnull(F.sum(F.count("*")).over(prior_partitions)) - F.min(
            output_col
        )
        offsets = rows.groupBy(*by, "_slice").agg(offset.alias("_shift"))
        rows = _join_partition_summary(rows, offsets, by).withColumn(
            output_col, F.col(output_col) + F.col("_shift")
        )
    return rows.withColumn(output_col, F.col(output_col) + start).drop(
        "_slice", "_shift"
    )


def with_rank(
    df: DataFrame, order: Sequence[str], rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group that sort strictly earlier.

    Ties are pre-aggregated, so any number of rows may share a sort key.
    """
    ties = df.groupBy(*by, *order).agg(F.count("*").alias("_ties"))
    ranks = with_running_sums(ties, order, {rank_col: "_ties"}, by).withColumn(
        rank_col, F.col(rank_col) - F.col("_ties") + 1
    )
    return join_group_summary(df, ranks.drop("_ties"), [*by, *order])


def fill_gaps(
    df: DataFrame, order: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls within each group, then backfill any leading nulls."""
    partitioned = materialize(_range_partition(df, [order], by))
    partition_window = Window.partitionBy(*by).orderBy("_slice")
    prior_partitions = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    boundary_aggs, fallbacks, fill_exprs = [], [], {}
    for name in columns:
        first_col = f"_first_{name}"
        last_col = f"_last_{name}"
        fallback_col = f"_carried_{name}"
        position = F.when(F.col(name).isNotNull(), F.col(order))
        boundary_aggs += [
            F.min_by(name, position).alias(first_col),
            F.max_by(name, position).alias(last_col),
        ]
        fallback = F.coalesce(
            F.last(last_col, True).over(prior_partitions),
            F.first(first_col, True).over(all_partitions),
        )
        fallbacks.append(fallback.alias(fallback_col))
        fill_exprs[name] = F.coalesce(
            F.last(name, True).over(running_window), fallback_col
        )

    summary = (
        partitioned.groupBy(*by, "_slice")
        .agg(*boundary_aggs)
        .select(*by, "_slice", *fallbacks)
    )
    return (
        _join_partition_summary(partitioned, summary, by)
        .withColumns(fill_exprs)
        .select(df.columns)
    )
