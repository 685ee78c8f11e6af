"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination and tokenization.

Every stage takes the session, the output of the previous stage and the input table directory. Its output is written
to Parquet and read back, so each stage starts from durable data. A stage whose last step runs in Python materializes
its own output to keep its batches small. All stages but the last preserve the ``documents`` schema. See the operators'
docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import Vocabulary, encode
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.documents import materialize
from tallyloom.llm.language import drop_unidentified, fit_language_model
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects, including null texts."""
    return materialize(drop_unidentified(docs, fit_language_model(docs)))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id per cluster. Also removes duplicate rows."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, drop documents left empty and recompute ``n_chars``."""
    return materialize(
        remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are kept.

    The previous stage may have split a leaked item, so a document is also dropped if its original text in
    ``documents`` met that threshold and it still contains a passage of the item.
    """
    benchmark, originals = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark, originals=originals)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and the token count ``n_tokens`` (0 for null text) for each row."""
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return materialize(
        encode(docs, Vocabulary.load()).select("doc_id", "ids", n_tokens)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
