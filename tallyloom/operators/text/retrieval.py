"""Evaluate ranking schemes against document labels.

The first document of each label is used as a query, and documents with the same label are relevant. The
metrics are defined on a query's full ranking, which is sorted in slices like any other large group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.functions.numbers import ratio_or_zero
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ordering import with_row_number, with_running_sums
from tallyloom.operators.text.terms import tf_idf, vocabulary

SCHEMES = ("cosine", "euclidean", "l1", "l2", "tfidf")
# Distances are rounded to this many decimals, and ties are broken by the lower id.
DECIMALS = 9


def _distance(scheme: str) -> Column:
    """Compute the scheme's distance from dot products, so that only shared terms need to be joined."""
    dot_product = F.zeroifnull("shared")
    doc_norm_sq = F.col("square")
    query_norm_sq = F.col("query.square")
    doc_size = F.col("size")
    query_size = F.col("query.size")
    cosine = dot_product / F.sqrt(doc_norm_sq * query_norm_sq)
    squared_distances = {
        "euclidean": doc_norm_sq + query_norm_sq - 2 * dot_product,
        "l1": doc_norm_sq / (doc_size * doc_size)
        + query_norm_sq / (query_size * query_size)
        - 2 * (dot_product / (doc_size * query_size)),
        "l2": 2 - 2 * cosine,
    }
    if scheme in squared_distances:
        return F.sqrt(F.greatest(squared_distances[scheme], F.lit(0.0)))
    tfidf_cosine = ratio_or_zero(
        "shared_weight", F.sqrt(F.col("weight_square") * F.col("query.weight_square"))
    )
    return 1 - {"cosine": cosine, "tfidf": tfidf_cosine}[scheme]


def rank_labelled_documents(
    counts: DataFrame, schemes: Sequence[str] = SCHEMES
) -> DataFrame:
    """Rank all documents of ``counts`` (doc_id, label, term, tf) for every query and scheme.

    Returns ``query_id, scheme, rank, doc_id, is_relevant``, the cumulative ``hits`` at that rank and ``n_relevant``.
    """
    counts = as_table(counts)
    documents = counts.select("doc_id", "label").distinct()
    by_label = documents.groupBy("label").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_relevant")
    )
    queries = as_table(with_row_number(by_label.drop("label"), ["doc_id"], "query_no"))
    n_queries, n_documents = queries.agg(
        F.count("*"), F.zeroifnull(F.sum("n_relevant"))
    ).first()

    weights = tf_idf(counts, as_table(vocabulary(counts, n_documents)))
    tf = F.col("tf").cast("double")
    weight = F.col("weight")
    doc_norms = as_table(
        weights.groupBy("doc_id", "label").agg(
            F.sum(tf).alias("size"),
            F.sum(tf * tf).alias("square"),
            F.sum(weight * weight).alias("weight_square"),
        )
    )
    query_weights = weights.join(broadcast_if_small(queries), "doc_id", "left_semi")
    query_terms = as_table(
        query_weights.selectExpr(
            "doc_id AS query_id", "term", "tf AS q_tf", "weight AS q_weight"
        )
    )
    dot_products = (
        counts.join(broadcast_if_small(query_terms), "term")
        .groupBy("query_id", "doc_id")
        .agg(
            F.sum(tf * F.col("q_tf")).alias("shared"),
            F.sum(tf * F.col("q_weight") * F.col("q_weight") / F.col("q_tf")).alias(
                "shared_weight"
            ),
        )
    )
    distances = F.create_map(
        *[
            part
            for name in schemes
            for part in (F.lit(name), F.round(_distance(name), DECIMALS))
        ]
    )
    query_norms = broadcast_if_small(as_table(doc_norms.join(queries, "doc_id")))
    scored_pairs = (
        doc_norms.withColumn(
            "query_no", F.explode(F.sequence(F.lit(1), F.lit(n_queries)))
        )
        .join(
            query_norms.selectExpr(
                "query_no", "doc_id AS query_id", "n_relevant", "struct(*) AS query"
            ),
            "query_no",
        )
        .join(dot_products, ["query_id", "doc_id"], "left")
        .withColumn("is_relevant", F.col("label") == F.col("query.label"))
        .select(
            "query_id",
            "doc_id",
            "n_relevant",
            "is_relevant",
            F.explode(distances).alias("scheme", "distance"),
        )
    )
    running_sums = {"rank": F.lit(1), "hits": F.col("is_relevant").cast("int")}
    return with_running_sums(
        scored_pairs, ["distance", "doc_id"], running_sums, ["query_id", "scheme"]
    )


def precision_recall_curves(rankings: DataFrame) -> DataFrame:
    """Return ``precision`` and ``recall`` at every rank, starting from rank 0 with precision 1 and recall 0."""
    rank = F.col("at")
    ranks = F.when(F.col("rank") == 1, F.array(F.lit(0), "rank")).otherwise(
        F.array("rank")
    )
    return rankings.withColumn("at", F.explode(ranks)).select(
        "query_id",
        "scheme",
        rank.alias("rank"),
        F.when(rank > 0, F.col("doc_id")).alias("doc_id"),
        F.when(rank > 0, F.col("hits") / rank).otherwise(1.0).alias("precision"),
        F.when(rank > 0, F.col("hits") / F.col("n_relevant"))
        .otherwise(0.0)
        .alias("recall"),
    )


def ranking_metrics(rankings: DataFrame, k: int, beta: float = 1.0) -> DataFrame:
    """Compute the confusion matrix, ``precision``, ``recall`` and ``f_score`` at ``k``, and trapezoidal ``auc_pr``."""
    rank = F.col("rank")
    hits = F.col("hits")
    is_relevant = F.col("is_relevant")
    tp = F.count_if((rank <= k) & is_relevant)
    fp = F.count_if((rank <= k) & ~is_relevant)
    fn = F.count_if((rank > k) & is_relevant)
    tn = F.count_if((rank > k) & ~is_relevant)
    # Recall only changes at a relevant document, where the previous rank's precision can be derived without a lag.
    prev_precision = F.coalesce(F.try_divide(hits - 1, rank - 1), F.lit(1.0))
    trapezoid_area = F.when(
        is_relevant, (prev_precision + hits / rank) / 2 / F.col("n_relevant")
    )
    return rankings.groupBy("query_id", "scheme").agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(
            (1 + beta**2) * tp, (1 + beta**2) * tp + beta**2 * fn + fp
        ).alias("f_score"),
        F.sum(trapezoid_area).alias("auc_pr"),
    )
