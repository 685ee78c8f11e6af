"""Occurrence and waiting-time statistics for event logs, which may be heavily skewed towards one entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_running_sums, top_k


def _collapse_tied_events(
    events: DataFrame, entity_col: str, order: Sequence[str]
) -> DataFrame:
    """Collapse events with the same entity and sort key, which are consecutive, into one row with a ``copies`` count."""
    return events.groupBy(entity_col, *order).agg(F.count("*").alias("copies"))


def nth_occurrence_stats(
    events: DataFrame, entity_col: str, order: Sequence[str], type_col: str, max_n: int
) -> DataFrame:
    """Summarize the first ``max_n`` occurrences of each event type across entities.

    For each type and ``occurrence``, returns the ``n_entities`` that reach it and its ``mean_position`` in their logs.
    ``mean_gap`` is the mean difference between a type's successive mean positions. Ties in ``order`` are broken by type.
    """
    runs = with_running_sums(
        _collapse_tied_events(events, entity_col, [*order, type_col]),
        [*order, type_col],
        {"last": "copies"},
        [entity_col],
    )
    run_start = F.col("last") - F.col("copies") + 1
    positions = runs.select(
        entity_col,
        type_col,
        F.explode(F.sequence(run_start, F.least("last", run_start + max_n - 1))).alias(
            "at"
        ),
    )
    type_window = Window.partitionBy(type_col)
    first_mean, last_mean = (
        agg("mean_position", "occurrence").over(type_window)
        for agg in (F.min_by, F.max_by)
    )
    return (
        top_k(positions, max_n, ["at"], [entity_col, type_col], rank="occurrence")
        .groupBy(type_col, "occurrence")
        .agg(F.count("*").alias("n_entities"), F.avg("at").alias("mean_position"))
        .withColumn(
            "mean_gap",
            F.try_divide(last_mean - first_mean, F.count("*").over(type_window) - 1),
        )
    )


def waiting_time_distribution(
    events: DataFrame, entity_col: str, order: Sequence[str], is_hit: Column
) -> DataFrame:
    """Return the distribution of the number of events up to each hit: ``wait, n_hits, share, cumulative_share``.

    ``is_hit`` is a predicate on the ``order`` columns. Events with the same number of preceding hits form
    one segment, whose length is the waiting time of the hit that ends it.
    """
    runs = _collapse_tied_events(events, entity_col, order).withColumn(
        "hits", F.when(is_hit, F.col("copies")).otherwise(0)
    )
    segments = (
        with_running_sums(runs, order, {"hits_so_far": "hits"}, [entity_col])
        .groupBy(
            entity_col, (F.col("hits_so_far") - F.col("hits")).alias("earlier_hits")
        )
        .agg(
            (F.sum(F.col("copies") - F.col("hits")) + 1).alias("length"),
            F.sum("hits").alias("hits"),
        )
        .where(F.col("hits") > 0)
    )
    one = F.lit(1).cast("bigint")
    first_and_tied_hits = F.stack(
        F.lit(2), F.col("length"), one, one, F.col("hits") - 1
    )
    wait_counts = (
        segments.select(first_and_tied_hits.alias("wait", "n_hits"))
        .where(F.col("n_hits") > 0)
        .groupBy("wait")
        .agg(F.sum("n_hits").alias("n_hits"))
    )
    cumulative = with_running_sums(wait_counts, ["wait"], {"up_to": "n_hits"})
    return join_group_summary(
        cumulative, cumulative.agg(F.sum("n_hits").alias("total"))
    ).select(
        "wait",
        "n_hits",
        (F.col("n_hits") / F.col("total")).alias("share"),
        (F.col("up_to") / F.col("total")).alias("cumulative_share"),
    )
