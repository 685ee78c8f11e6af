"""Character-level operators that treat a corpus as one sequence while keeping it distributed."""

import json
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, spread
from tallyloom.functions.columns import ColumnLike
from tallyloom.operators.batches import Batches
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_running_sums

_N_CODE_POINTS = 0x110000
_BYTES_PER_CHUNK = 1 << 19


def split_corpus(
    documents: DataFrame, key: str, text: str, train_fraction: Fraction
) -> DataFrame:
    """Split the corpus into training and validation sets by character offset.

    The corpus is the concatenation of the texts in ``key`` order, each followed by a newline. Returns ``split``
    (train or val), ``offset`` within the split and ``text``. A document that spans the boundary is divided in two.
    Only the document lengths are sorted, not the texts.
    """
    texts = documents.where(F.col(text).isNotNull()).select(
        key, F.concat(text, F.lit("\n")).alias("text")
    )
    sizes = materialize(texts.select(key, F.length("text").alias("size")))
    end_offsets = as_table(with_running_sums(sizes, [key], {"end": "size"}))
    boundary = math.floor(
        (end_offsets.agg(F.max("end")).first()[0] or 0) * train_fraction
    )

    start = F.col("end") - F.col("size")
    n_train = F.greatest(F.least(boundary - start, "size"), F.lit(0)).cast("int")
    train = (F.lit("train"), start, F.left("text", n_train))
    val = (F.lit("val"), start + n_train - boundary, F.substr("text", n_train + 1))
    split_rows = F.stack(F.lit(2), *train, *val).alias("split", "offset", "text")
    return (
        spread(texts)
        .join(end_offsets, key)
        .select(split_rows)
        .where(F.col("text") != "")
    )


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.int32)


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in small chunks, since decoding and counting need over ten times the input's memory."""
    starts = np.unique(
        np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_PER_CHUNK,
        return_index=True,
    )[1]
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def _distinct_code_points(batches: Batches) -> Batches:
    is_seen = np.zeros(_N_CODE_POINTS, bool)
    for texts in (
        chunk for batch in batches for chunk in _iter_text_chunks(batch["text"])
    ):
        is_seen[_to_code_points(texts)] = True
    yield pa.record_batch({"code": np.flatnonzero(is_seen)})


def collect_alphabet(corpus: DataFrame) -> list[int]:
    """Return the distinct code points in ascending order. Safe to collect, as Unicode bounds their number."""
    return sorted(
        code
        for (code,) in corpus.select("text")
        .mapInArrow(_distinct_code_points, "code bigint")
        .distinct()
        .collect()
    )


def encode_characters(text: ColumnLike, alphabet: list[int]) -> Column:
    """Encode each character of a non-null text as its index in ``alphabet`` (see ``collect_alphabet``)."""
    code_points = np.array(alphabet, np.int32)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        id_lookup = np.zeros(code_points.max(initial=0) + 1, np.int32)
        id_lookup[code_points] = np.arange(len(code_points))
        offsets = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy())).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, id_lookup[_to_code_points(texts)])

    return encode(text)


def decode_characters(ids: ColumnLike, vocabulary: DataFrame) -> Column:
    """Decode ids to text using ``vocabulary`` (char_id, character), which Unicode keeps small enough to collect."""
    characters_by_id = vocabulary.toArrow().sort_by("char_id")["character"].to_pylist()
    # Pass a single JSON string, which the optimizer constant-folds into an array literal.
    characters = F.from_json(F.lit(json.dumps(characters_by_id)), "array<string>")
    return F.array_join(F.transform(ids, lambda char_id: characters[char_id]), "")


def context_windows(corpus: DataFrame, alphabet: list[int], size: int) -> DataFrame:
    """Divide each split into ``inputs`` of ``size`` character ids, with ``targets`` shifted by one character.

    A window covers size + 1 characters. Each text is split at the window boundaries, and the fragments of
    each window, which may come from several documents, are then concatenated.
    """
    first_window = F.expr(f"(offset + {size - 1}) div {size}") - 1
    head_length = ((first_window + 1) * size - F.col("offset") + 1).cast("int")
    window_regex = F.lit(f"(?s)(?=(.{{1,{size + 1}}})).{{1,{size}}}")
    fragments = F.array_prepend(
        F.regexp_extract_all(F.substr("text", head_length), window_regex, 1),
        F.left("text", head_length),
    )
    return (
        corpus.select("split", "offset", F.posexplode(fragments).alias("at", "text"))
        .groupBy("split", (first_window + F.col("at")).alias("window_no"))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("offset", "text")))["text"], ""
            ).alias("text")
        )
        .where(F.length("text") == size + 1)
        .withColumn("ids", encode_characters("text", alphabet))
        .select(
            "split",
            "window_no",
            F.slice("ids", 1, size).alias("inputs"),
            F.slice("ids", 2, size).alias("targets"),
        )
    )


def _count_bigrams(batches: Batches) -> Batches:
    for batch in batches:
        for split in pc.unique(batch["split"]):
            texts = batch["text"].filter(pc.equal(batch["split"], split))
            codes = _to_code_points(texts).astype(np.int64)
            boundaries = np.cumsum(pc.utf8_length(texts).to_numpy())[:-1] - 1
            bigrams, counts = np.unique(
                np.delete(codes[:-1] * _N_CODE_POINTS + codes[1:], boundaries),
                return_counts=True,
            )
            prev_codes, next_codes = (
                part.astype(np.int32) for part in np.divmod(bigrams, _N_CODE_POINTS)
            )
            splits = pa.repeat(split, len(bigrams))
            yield pa.record_batch(
                {
                    "split": splits,
                    "prev_code": prev_codes,
                    "next_code": next_codes,
                    "n": counts,
                }
            )


def fit_bigram_model(corpus: DataFrame) -> DataFrame:
    """Return each observed bigram's add-one smoothed next-character ``probability``, with the mean loss per split."""

    def split_count(split: str) -> Column:
        return F.sum(F.when(F.col("split") == split, F.col("n")).otherwise(0)).alias(
            f"n_{split}"
        )

    def split_loss(split: str) -> Column:
        n = F.col(f"n_{split}")
        return F.try_divide(F.sum(-F.ln("probability") * n), F.sum(n)).alias(
            f"{split}_loss"
        )

    # Every text but the first in its split is preceded by the newline that ends the previous document.
    prefixed_text = F.when(
        F.col("offset") > 0, F.concat(F.lit("\n"), "text")
    ).otherwise(F.col("text"))
    bigrams = materialize(
        corpus.select("split", prefixed_text.alias("text"))
        .mapInArrow(
            _count_bigrams, "split string, prev_code int, next_code int, n bigint"
        )
        .groupBy("prev_code", "next_code")
        .agg(split_count("train"), split_count("val"))
    )
    codes = bigrams.select(
        F.explode(F.array("prev_code", "next_code", F.lit(ord("\n"))))
    )
    context_count = F.sum("n_train").over(Window.partitionBy("prev_code"))
    model = bigrams.withColumn(
        "probability",
        (F.col("n_train") + 1) / (context_count + codes.distinct().count()),
    )
    return join_group_summary(model, model.agg(split_loss("train"), split_loss("val")))
