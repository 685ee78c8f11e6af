"""Training data preparation for character-level language models and machine translation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.operators.text.characters import (
    collect_alphabet,
    fit_bigram_model,
    context_windows,
    split_corpus,
    decode_characters,
    encode_characters,
)
from tallyloom.operators.text.sentence_pairs import (
    encode_pairs,
    filter_short_pairs,
    vocabularies,
)
from tallyloom.sources import schemas
from tallyloom.sources.files import read_csv, read_whole_texts
from tallyloom.sources.tables import JobOutputs, StagedTable, read_table

TRAIN_FRACTION = Fraction(9, 10)
CONTEXT_SIZE = 256
MAX_SENTENCE_TOKENS = 10
TARGET_PREFIXES = ("the ", "this ", "it ", "a ")


def _pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_corpus(
        read_table(spark, data_dir, "documents"), "doc_id", "text", TRAIN_FRACTION
    )


def _save_char_vocabulary(texts: DataFrame, outputs: JobOutputs) -> list[int]:
    code_points = collect_alphabet(texts)
    outputs.report(
        "vocabulary", enumerate(map(chr, code_points)), "char_id int, character string"
    )
    return code_points


def encode_text_files(
    spark: SparkSession, source_dir: str, corpus_dir: str
) -> DataFrame:
    """Encode the numbered text files in ``source_dir`` as character IDs and save ``sequences`` and ``vocabulary``."""
    texts = read_whole_texts(spark, source_dir)
    outputs = JobOutputs(spark, corpus_dir, "encoded_corpus")
    ids = encode_characters("text", _save_char_vocabulary(texts, outputs)).alias("ids")
    file_no = (
        F.regexp_extract("file_name", r"(?:\A-)?[0-9]+", 0)
        .try_cast("bigint")
        .alias("file_no")
    )
    return outputs.save(
        "sequences",
        texts.select(file_no, F.length("text").cast("bigint").alias("n_chars"), ids),
    )


def decode_text_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the sequences saved by ``encode_text_files`` and add ``decoded_text`` using the saved vocabulary."""
    sequences, vocabulary = (
        StagedTable(spark, f"{corpus_dir}/{name}").read()
        for name in ("sequences", "vocabulary")
    )
    return sequences.withColumn("decoded_text", decode_characters("ids", vocabulary))


def char_context_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the corpus as character-level context windows with shifted targets, and write the vocabulary."""
    chunks = _pieces(spark, data_dir)
    code_points = _save_char_vocabulary(
        chunks, JobOutputs(spark, output_dir, "char_context_windows")
    )
    return context_windows(chunks, code_points, CONTEXT_SIZE)


def char_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed character bigram model as a language modelling baseline."""
    return fit_bigram_model(_pieces(spark, data_dir))


def prepare_sentence_pairs(
    spark: SparkSession,
    pairs_dir: str,
    output_dir: str | None = None,
    swap_sides: bool = False,
) -> DataFrame:
    """Normalize, filter and encode the tab-separated sentence pairs in ``pairs_dir``, and write both vocabularies."""
    keys = ["doc_id", "pair_no"]
    pairs = read_csv(spark, pairs_dir, schemas.SENTENCE_PAIRS, sep="\t")
    if swap_sides:
        pairs = pairs.select(*keys, "target_text", "source_text").toDF(*pairs.columns)
    filtered_pairs = as_table(
        filter_short_pairs(pairs, MAX_SENTENCE_TOKENS, TARGET_PREFIXES)
    )
    vocabulary = JobOutputs(spark, output_dir, "sentence_pairs").save(
        "vocabularies", vocabularies(filtered_pairs, keys)
    )
    return encode_pairs(filtered_pairs, keys, vocabulary)
