"""Prepare sentence pairs (keys, source_text, target_text) for training a translation model."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.strings import normalize_sentence, strip_accents
from tallyloom.operators.ordering import with_row_number

SIDES = ("source", "target")
# Ids 0 and 1 are reserved for the start-of-sentence and end-of-sentence (EOS) tokens.
EOS_TOKEN_ID = 1
FIRST_WORD_ID = 2


def filter_short_pairs(
    pairs: DataFrame, max_tokens: int, target_prefixes: Sequence[str]
) -> DataFrame:
    """Normalise both sides, and keep the pairs under ``max_tokens`` whose target starts with a listed prefix."""

    def normalize_and_filter(df: DataFrame, text: str) -> DataFrame:
        normalized = df.withColumn(
            text, evaluate_once(normalize_sentence(strip_accents(F.lower(text))))
        )
        return normalized.where(
            (F.col(text) != "") & (F.size(F.split(text, " ")) < max_tokens)
        )

    has_prefix = reduce(or_, map(F.col("target_text").startswith, target_prefixes))
    return normalize_and_filter(
        normalize_and_filter(pairs, "target_text").where(has_prefix), "source_text"
    )


def _explode_tokens(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    sentences = pairs.unpivot(
        list(keys),
        [F.col(f"{side}_text").alias(side) for side in SIDES],
        "side",
        "text",
    )
    return sentences.select(
        *keys, "side", F.posexplode(F.split("text", " ")).alias("at", "token")
    )


def vocabularies(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a vocabulary per ``side``: each ``token``, its count ``n`` and a ``token_id`` in first-occurrence order."""
    first_occurrence = F.min(F.struct(*keys, "at")).alias("first")
    token_counts = (
        _explode_tokens(pairs, keys)
        .groupBy("side", "token")
        .agg(F.count("*").alias("n"), first_occurrence)
    )
    numbered = with_row_number(
        token_counts, ["first"], "token_id", ["side"], start=FIRST_WORD_ID
    )
    return numbered.select("side", "token", F.col("token_id").cast("int"), "n")


def encode_pairs(
    pairs: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add ``source_ids`` and ``target_ids``: the token ids followed by the EOS token."""

    def collect_token_ids(side: str) -> Column:
        sorted_tokens = F.sort_array(
            F.collect_list(F.when(F.col("side") == side, F.struct("at", "token_id")))
        )
        return F.array_append(sorted_tokens["token_id"], EOS_TOKEN_ID).alias(
            f"{side}_ids"
        )

    encoded = (
        _explode_tokens(pairs, keys)
        .join(vocabulary, ["side", "token"])
        .groupBy(*keys)
        .agg(*map(collect_token_ids, SIDES))
    )
    return pairs.join(encoded, list(keys))
