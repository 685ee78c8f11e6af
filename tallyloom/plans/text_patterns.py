"""Bulk regular expression matching using a trigram index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import repartition_for_compute
from tallyloom.operators.text.patterns import TrigramIndex, analyse_patterns
from tallyloom.sources.tables import JobOutputs


def _validate_patterns(patterns: DataFrame, output_dir: str | None) -> DataFrame:
    analysed = analyse_patterns(patterns.select("pattern"))
    malformed = analysed.select("pattern", "error").dropna()
    JobOutputs(patterns.sparkSession, output_dir, "pattern_search").save(
        "malformed_patterns", malformed
    )
    return analysed


def match_patterns(
    spark: SparkSession,
    texts_path: str,
    patterns_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Match Parquet texts (``id, text``) against Parquet regexes (``pattern``); write the malformed patterns."""
    index = TrigramIndex(spark.read.parquet(texts_path), "text", ["id"])
    return index.matches(
        _validate_patterns(spark.read.parquet(patterns_path), output_dir)
    )


def count_review_matches(
    reviews: DataFrame, patterns: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return the number of matching reviews and their min and max id for each distinct ``pattern``.

    Texts are lowercased and deduplicated before matching. Malformed patterns get null results and are
    written out with their error message.
    """
    review_texts = reviews.select(
        F.lower("review_text").alias("text"), "review_id"
    ).dropna(subset="text")
    text_stats = review_texts.groupBy("text").agg(
        F.count("*"), F.min("review_id"), F.max("review_id")
    )
    index = TrigramIndex(
        repartition_for_compute(text_stats.toDF("text", "n", "low", "high"), "low"),
        "text",
        ["n", "low", "high"],
    )
    analysed = _validate_patterns(patterns, output_dir)
    is_valid = F.isnull("error")
    match_stats = (
        index.matches(analysed)
        .groupBy("pattern")
        .agg(F.sum("n"), F.min("low"), F.max("high"))
    )
    return analysed.join(
        match_stats.toDF("pattern", "n", "min_review_id", "max_review_id"),
        "pattern",
        "left",
    ).select(
        "pattern",
        is_valid.alias("is_valid"),
        F.when(is_valid, F.zeroifnull("n")).alias("n_rows"),
        "min_review_id",
        "max_review_id",
    )
