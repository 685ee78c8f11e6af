"""Hash-based sampling and splitting. A given seed selects the same rows regardless of input order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, repartition_for_compute
from tallyloom.functions.columns import ColumnLike
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_row_number, top_k

COPIES_PER_CHUNK = 100_000

_SAMPLE_ORDER = ["_draw", "_copy", "_digest"]


def hash_uniform(keys: Sequence[ColumnLike], seed: int | Column) -> Column:
    """Return a uniform pseudorandom number in [0, 1) that depends only on the keys and the seed."""
    # Hash twice to decorrelate the values for consecutive seeds and IDs.
    return F.shiftrightunsigned(F.xxhash64(F.xxhash64(F.lit(seed), *keys)), 11) / float(
        1 << 53
    )


def is_held_out(
    keys: Sequence[ColumnLike], fraction: float, seed: int | Column
) -> Column:
    """Return a flag that is true for each key independently with probability ``fraction``."""
    return hash_uniform(keys, seed) < fraction


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` number that distinguishes duplicate rows.

    Duplicates are pre-aggregated to avoid shuffling every copy. Heavily duplicated rows are expanded
    again in chunks across multiple tasks to avoid skew.
    """
    return _replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies"
    )


def _replicate_rows(counted: DataFrame, times: str) -> DataFrame:
    chunks = counted.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), times, F.lit(COPIES_PER_CHUNK)))
    )
    is_skewed = F.col(times) > COPIES_PER_CHUNK
    chunks = chunks.where(~is_skewed).union(
        repartition_for_compute(chunks.where(is_skewed), "_from")
    )
    chunk_end = F.least(times, F.col("_from") + (COPIES_PER_CHUNK - 1))
    return chunks.select(
        *counted.drop(times).columns,
        F.explode(F.sequence("_from", chunk_end)).alias("_copy"),
    )


def _with_row_digests(df: DataFrame) -> DataFrame:
    """Add a 128-bit ``_digest`` of the whole row. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    hash_inputs = [*df.columns, *[F.isnull(name) for name in df.columns]]
    return df.withColumn(
        "_digest",
        F.struct(*[F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in "ab"]),
    )


def _with_random_keys(df: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Project each row to its digest and a random ``_draw`` key, so that sampling avoids shuffling full rows."""
    return with_copy_numbers(_with_row_digests(df).select(*by, "_digest")).withColumn(
        "_draw", hash_uniform(_SAMPLE_ORDER[1:], seed)
    )


def _fetch_sampled_rows(df: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Look up the full rows for the sampled digests, repeating each as many times as it was sampled."""
    digest_counts = as_table(
        sampled_keys.groupBy("_digest").agg(F.count("*").alias("_times"))
    )
    return (
        _with_row_digests(df)
        .join(digest_counts, "_digest")
        .distinct()
        .transform(_replicate_rows, "_times")
        .select(df.columns)
    )


def sample_rows(df: DataFrame, size: int | Fraction, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or that fraction of the rows rounded up, uniformly without replacement.

    Selects the rows with the lowest random keys. Only rows below a threshold slightly above the
    sampling rate are ranked; the threshold is doubled until there are enough candidates.
    """
    n_rows = df.count()
    sample_size = min(
        n_rows, math.ceil(n_rows * size) if isinstance(size, Fraction) else size
    )
    if sample_size <= 0:
        return df.limit(0)
    random_keys = _with_random_keys(df, [], seed)
    threshold = (sample_size + 4 * math.sqrt(sample_size) + 10) / n_rows
    while (
        candidates := materialize(random_keys.where(F.col("_draw") < threshold))
    ).count() < sample_size:
        threshold *= 2
    return _fetch_sampled_rows(
        df,
        with_row_number(candidates, _SAMPLE_ORDER, "_position").where(
            F.col("_position") <= sample_size
        ),
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, keeping smaller groups whole. Intended for sizes up to 1,000; see ``top_k``."""
    return _fetch_sampled_rows(
        df, top_k(_with_random_keys(df, by, seed), size, _SAMPLE_ORDER, by, "_position")
    )


def sample_groups(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` non-null groups uniformly, regardless of their row counts, and return all their rows."""
    sampled_groups = (
        df.select(group_col)
        .dropna()
        .distinct()
        .orderBy(hash_uniform([group_col], seed), group_col)
        .limit(size)
    )
    return df.join(F.broadcast(sampled_groups), group_col, "left_semi")


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a random 1-based ``fold``, such that fold sizes within a group differ by at most 1."""
    permuted = with_row_number(
        df, [hash_uniform(keys, seed), *keys], "fold", by, start=0
    )
    return permuted.withColumn("fold", (F.col("fold") % n_folds + 1).cast("int"))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    holdout_fraction: Fraction,
    n_folds: int,
    seed: int,
) -> DataFrame:
    """Hold out a fraction of each stratum, rounded up, and assign the remaining rows evenly to folds.

    Adds a 1-based ``fold`` column, which is null for holdout rows.
    """
    permuted = with_row_number(
        df, [hash_uniform(keys, seed), *keys], "_position", [stratum_col], start=0
    )
    holdout_size = F.ceil(
        F.count("*") * holdout_fraction.numerator / holdout_fraction.denominator
    )
    train_index = F.col("_position") - F.col("_held")
    return (
        join_group_summary(
            permuted,
            permuted.groupBy(stratum_col).agg(holdout_size.alias("_held")),
            [stratum_col],
        )
        .withColumn(
            "fold", F.when(train_index >= 0, train_index % n_folds + 1).cast("int")
        )
        .drop("_position", "_held")
    )
