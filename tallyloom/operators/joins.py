"""Join helpers with no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, repartition_for_compute
from tallyloom.functions.numbers import is_finite

MEMBERS_PER_CHUNK = 1000
MAX_BROADCAST_ROWS = 1 << 17


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``summary``, which has one row per group, to ``df`` using null-safe key equality.

    Without join keys, the summary must be a single row and is attached as a scalar subquery.
    """
    if not by:
        return df.withColumn("_summary", summary.select(F.struct("*")).scalar()).select(
            *df.columns, "_summary.*"
        )
    key_aliases = {key: f"_summary_{key}" for key in by}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def sum_array_lookups(
    df: DataFrame, key: str, entries: str, amounts: DataFrame
) -> DataFrame:
    """Look up each element of the ``entries`` array in ``amounts`` (entry, amount) and return a ``total`` per ``key``.

    Duplicate entries count each time, unmatched entries add 0, and a null array gives a null total.
    """
    exploded = df.select(
        key,
        F.col(entries).isNotNull().alias("has_list"),
        F.explode_outer(entries).alias("entry"),
    )
    amount = F.when(F.col("has_list"), F.coalesce("amount", F.lit(0.0)))
    return (
        exploded.join(amounts, "entry", "left")
        .groupBy(key)
        .agg(F.sum(amount).alias("total"))
    )


def join_first_matching_band(df: DataFrame, value: str, bands: DataFrame) -> DataFrame:
    """Add the ``band_no`` and ``label`` of the lowest-numbered band containing ``value``, or nulls if none matches.

    ``bands`` has ``band_no, label, low, high``; both bounds are finite and inclusive, and bands may overlap.
    Values are binned by the mean band width, which turns the range join into an equi-join and
    replicates each band at most three times on average.
    """
    bands = bands.where(F.col("low") <= F.col("high"))
    bin_width = bands.agg(F.avg(F.col("high") - F.col("low"))).first()[0] or 1.0
    bin_ids = F.sequence(
        F.floor(F.col("low") / bin_width), F.floor(F.col("high") / bin_width)
    )
    bands_by_bin = (
        bands.withColumn("_cell", F.explode(bin_ids))
        .groupBy("_cell")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("band_no", "label", "low", "high"))
            ).alias("_bands")
        )
    )
    matching_bands = F.filter(
        "_bands", lambda band: F.col(value).between(band["low"], band["high"])
    )
    return (
        df.withColumn(
            "_cell", F.when(is_finite(value), F.floor(F.col(value) / bin_width))
        )
        .join(bands_by_bin, "_cell", "left")
        .withColumn("_band", F.get(matching_bands, 0))
        .select(*df.columns, "_band.band_no", "_band.label")
    )


def co_membership_pairs(
    members: DataFrame, group: Sequence[str], member_col: str
) -> DataFrame:
    """Project distinct memberships to edges: one ``group, a, b`` row, with a < b, per pair of members in a group.

    Every pair is part of the output, so none can be pruned. To limit skew, large groups are salted into chunks,
    and the chunk pairs are repartitioned across the cluster before they are exploded.
    """
    group = list(group)
    chunk_counts = members.groupBy(*group).agg(
        F.ceil(F.count("*") / MEMBERS_PER_CHUNK).alias("_chunks")
    )
    salted = members.join(as_table(chunk_counts), group).withColumn(
        "_own", F.pmod(F.xxhash64(member_col), "_chunks")
    )
    # Repartition explicitly, or the aggregation would reuse the join's partitioning and keep each group in one task.
    chunks = (
        salted.repartition(*group, "_own")
        .groupBy(*group, "_chunks", "_own")
        .agg(F.collect_list(member_col).alias("_members"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("_tile", F.sort_array(F.array("_own", "_other")))
    )
    chunk_pairs = (
        repartition_for_compute(chunks, *group, "_tile")
        .groupBy(*group, "_tile")
        .agg(F.collect_list("_members").alias("_sides"))
    )
    return (
        chunk_pairs.withColumn("_x", F.explode(F.element_at("_sides", 1)))
        .select(
            *group,
            "_x",
            F.size("_sides").alias("_n"),
            F.explode(F.element_at("_sides", -1)).alias("_y"),
        )
        .where((F.col("_n") == 2) | (F.col("_x") < F.col("_y")))
        .select(
            *group, F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")
        )
    )
