"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files.

Each dimension is bucketed into cells of roughly equal weight. Rows are sorted by their cell's Hilbert index and split
into contiguous runs of equal weight. Boundaries fall between rows rather than cells, so a skewed source or a large set
of duplicates is spread over several shards. Only DataFrame functions are used, and full rows are shuffled once.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, run_concurrently
from tallyloom.functions.columns import ColumnLike, as_column
from tallyloom.llm.hilbert import hilbert_index

BITS_PER_DIMENSION = 8
MAX_BITS_PER_DIMENSION = 16
MAX_SHARDS = 1 << 20


def text_size(text: ColumnLike = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for the trailing separator."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 1


def _split_into_balanced_runs(
    df: DataFrame, order: Sequence[ColumnLike], n_runs: int
) -> DataFrame:
    """Sort rows and split them into runs of equal ``load``, adding each row's ``run`` and its ``slot`` in that run.

    A row is assigned to the run that contains its midpoint. Rows are range-partitioned, sorted and materialized. Run
    boundaries are then computed from two narrow columns and joined back as one row per segment (the overlap of a
    partition and a run). There are fewer segments than partitions and runs combined.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    df = as_table(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )

    def sum_preceding(col_name: str, window: Window) -> Column:
        return F.zeroifnull(
            F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partition_loads = df.groupBy("slice").agg(F.sum("load").alias("load"))
    partition_offsets = partition_loads.select(
        "slice",
        sum_preceding("load", Window.orderBy("slice")),
        F.sum("load").over(Window.partitionBy()),
    )
    preceding_load = F.col("carry") + sum_preceding(
        "load", Window.partitionBy("slice").orderBy("place")
    )
    doubled_midpoint = (2 * preceding_load + F.col("load")).cast("decimal(20)")
    run = F.call_function("div", doubled_midpoint * n_runs, 2 * F.col("total")).cast(
        "int"
    )
    segments = (
        df.join(F.broadcast(partition_offsets.toDF("slice", "carry", "total")), "slice")
        .select("slice", "place", run.alias("run"))
        .groupBy("slice", "run")
        .agg(F.min("place").alias("first"), F.count("*").alias("length"))
        .withColumn(
            "first_slot",
            sum_preceding("length", Window.partitionBy("run").orderBy("slice")),
        )
    )
    offset = F.col("place") - F.col("first")
    assigned_df = df.join(F.broadcast(as_table(segments)), "slice").where(
        (offset >= 0) & (offset < F.col("length"))
    )
    return assigned_df.select(
        *sorted_df.columns, "run", (F.col("first_slot") + offset).alias("slot")
    )


def _compute_cell_lower_bounds(points: DataFrame, dimension: str, bits: int) -> Column:
    """Return the minimum ``value`` of each non-empty ``cell`` in ascending order, using exact counts of all rows."""
    loads = points.groupBy(F.col(dimension).alias("value")).agg(
        F.sum("load").alias("load")
    )
    bounds = (
        _split_into_balanced_runs(loads, ["value"], 1 << bits)
        .groupBy("run")
        .agg(F.min("value").alias("value"))
        .dropna()
    )
    return as_table(
        bounds.agg(
            F.sort_array(F.collect_list(F.struct(F.col("run").alias("cell"), "value")))
        )
    ).scalar()


def _cell(value: Column, lower_bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``. Nulls sort first and map to cell 0."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step)["value"] <= value, index + step
        ).otherwise(index)

    steps = F.lit([1 << level for level in range(bits, -1, -1)])
    return F.zeroifnull(
        F.get(lower_bounds, F.aggregate(steps, F.lit(-1), search_step))["cell"]
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[ColumnLike],
    n_shards: int,
    size: ColumnLike | None = None,
    ties: Sequence[ColumnLike] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), its ``shard`` and its contiguous position in that shard (``slot``).

    If ``size`` is given, each shard's total size differs from the mean by at most the largest row; sizes that are null
    or below 1 count as 1. Otherwise, shard row counts differ by at most one. Shards may be empty if there are few rows
    or very large ones.

    Dimensions may be of any sortable type; null sorts first and NaN last. Rows in the same cell are ordered by
    ``ties``, nulls first. Rows that still tie, including duplicates, get consecutive positions in arbitrary order.
    Input columns are preserved unless they share a name with one of the three output columns, which overwrite them.
    Empty input returns an empty result.
    """
    if not (1 <= n_shards <= MAX_SHARDS and 1 <= bits <= MAX_BITS_PER_DIMENSION):
        raise ValueError(
            f"There are 1 to {MAX_SHARDS} shards, and 1 to {MAX_BITS_PER_DIMENSION} bits per dimension."
        )
    axes = {f"axis_{i}": as_column(dimension) for i, dimension in enumerate(dimensions)}
    curve = hilbert_index([F.col(axis) for axis in axes], bits).alias("curve")
    load = (
        F.greatest(F.lit(1) if size is None else as_column(size), F.lit(1))
        .cast("bigint")
        .alias("load")
    )
    # The trailing unique ID lets the range partitioner split rows that are otherwise identical.
    tiebreaker = F.struct(*ties, F.monotonically_increasing_id()).alias("tie")
    points = df.select(
        F.struct("*").alias("row"),
        load,
        tiebreaker,
        *[col.alias(axis) for axis, col in axes.items()],
    )

    point_loads = as_table(points.groupBy(*axes).agg(F.sum("load").alias("load")))
    lower_bounds = run_concurrently(
        df.sparkSession,
        [partial(_compute_cell_lower_bounds, point_loads, axis, bits) for axis in axes],
    )
    with_bounds = points.withColumns(
        {f"{axis}_starts": bounds for axis, bounds in zip(axes, lower_bounds)}
    )
    cells = with_bounds.withColumns(
        {axis: _cell(F.col(axis), F.col(f"{axis}_starts"), bits) for axis in axes}
    )
    runs = _split_into_balanced_runs(
        cells.select("row", "load", "tie", curve), ["curve", "tie"], n_shards
    )

    output_cols = {"curve": "curve", "shard": "run", "slot": "slot"}
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop(*output_cols).columns
    ]
    return runs.select(
        *passthrough_cols,
        *[F.col(source).alias(name) for name, source in output_cols.items()],
    )


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory at ``path`` without a shuffle and return its manifest.

    The manifest is written last. It lists each ``shard`` with its ``n_rows`` and its minimum (``low``) and maximum
    (``high``) in each dimension.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/shards"
    )
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    low, high = (
        F.struct(*[agg_fn(name).alias(name) for name in dimensions])
        for agg_fn in (F.min, F.max)
    )
    manifest = sharded_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    )
    manifest.write.parquet(f"{path}/manifest")
    return sharded_df.sparkSession.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within an inclusive (low, high) range for each named dimension. None means unbounded.

    Shards whose min/max statistics in the manifest do not overlap the ranges are skipped.
    """

    def overlaps_ranges(low: Column, high: Column) -> Column:
        lower_checks = [
            high[name] >= lower
            for name, (lower, _) in ranges.items()
            if lower is not None
        ]
        upper_checks = [
            low[name] <= upper
            for name, (_, upper) in ranges.items()
            if upper is not None
        ]
        return reduce(and_, [*lower_checks, *upper_checks], F.lit(True))

    empty_df = spark.read.parquet(f"{path}/schema")
    manifest = spark.read.parquet(f"{path}/manifest")
    shards = (
        manifest.where(overlaps_ranges(F.col("low"), F.col("high")))
        .select("shard")
        .collect()
    )
    if not shards:
        return empty_df
    reader = spark.read.schema(empty_df.schema).option("basePath", f"{path}/shards")
    df = reader.parquet(*[f"{path}/shards/shard={shard}" for (shard,) in shards])
    return df.where(overlaps_ranges(F.struct(*ranges), F.struct(*ranges))).select(
        empty_df.columns
    )
