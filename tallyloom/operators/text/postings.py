"""Store postings (doc_id, term, weight) so that a search can skip most data unrelated to its query terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, estimate_scan_task_count, session_setting
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.text.terms import COMMON_TERMS
from tallyloom.sources.tables import StagedTable

MAX_TERM_BUCKETS = 1 << 14
# Up to this many terms are pushed down to the Parquet reader, which then skips pages that contain none of them.
MAX_PUSHDOWN_TERMS = 1000

# Postings grow to ten times their shuffle size once expanded, and each task should sort its partition in memory.
_SHUFFLE_SIZE_PER_FILE = "16m"


def with_document_norms(
    weights: DataFrame, postings: DataFrame | None = None
) -> DataFrame:
    """Add ``length``, the L2 norm of the document's full ``weights`` vector, to each posting.

    ``postings`` defaults to ``weights``. A shuffle hash join avoids sorting the postings.
    """
    norms = weights.groupBy("doc_id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    return (weights if postings is None else postings).join(
        as_table(norms).hint("shuffle_hash"), "doc_id"
    )


def with_term_buckets(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Hash each term into a ``term_group`` bucket. The bucket count scales with the size of the stored ``counts``."""
    return terms.withColumn(
        "term_group",
        F.pmod(F.hash("term"), min(estimate_scan_task_count(counts), MAX_TERM_BUCKETS)),
    )


def store_postings(weights: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the ``tf_idf`` weights for the stored ``terms``, plus document norms.

    The table is partitioned by ``term_group`` and sorted by term. A common term spans many files. Its postings are
    shuffled with ``term_id`` in place of the term and weight, which are restored in the write task.
    """
    spark = weights.sparkSession
    doc_frequencies = terms.select("df").orderBy(F.desc("df"))
    is_rare = F.col("df") <= (doc_frequencies.offset(COMMON_TERMS).first() or [0])[0]
    common_terms = F.broadcast(
        terms.where(~is_rare).select("term_id", F.col("term").alias("spelling"), "idf")
    )
    compact_weights = weights.withColumns(
        {name: F.when(is_rare, F.col(name)) for name in ("term", "weight")}
    ).drop("df")
    postings = with_document_norms(weights, compact_weights)
    restored_columns = {
        "term": F.coalesce("term", "spelling"),
        "weight": F.coalesce("weight", F.col("tf") * F.col("idf")),
    }
    rebalanced = (
        postings.hint("rebalance", "term_group")
        .join(common_terms, "term_id", "left")
        .withColumns(restored_columns)
    )
    clustered = rebalanced.select(postings.columns).sortWithinPartitions(
        "term_group", "term", "doc_id"
    )
    partition_columns = [] if terms.isEmpty() else ["term_group"]
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SHUFFLE_SIZE_PER_FILE
    ):
        return StagedTable(spark, path, clustered.schema).replace(
            clustered, partition_columns
        )


def lookup_postings(weights: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the postings for the stored table ``query_terms``, with partition pruning if the postings are stored."""
    if "term_group" in query_terms.columns:
        buckets = [
            bucket
            for (bucket,) in query_terms.select("term_group").distinct().collect()
        ]
        weights = weights.where(F.col("term_group").isin(buckets))
        terms = [
            term
            for (term,) in query_terms.select("term")
            .distinct()
            .take(MAX_PUSHDOWN_TERMS + 1)
        ]
        if len(terms) <= MAX_PUSHDOWN_TERMS:
            return weights.where(F.col("term").isin(terms))
    return weights.join(
        broadcast_if_small(query_terms.select("term").distinct()), "term", "left_semi"
    )
