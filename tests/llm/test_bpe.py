"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tallyloom.llm.bpe import MAX_FOLD_WORD_BYTES, Vocabulary, decode, encode
from tallyloom.llm.jobs import document_tokens
from tallyloom.llm.word_split import (
    SPLIT_PATTERN,
    build_character_class_table,
    split_words,
)
from tests.llm.support import DOCS_SCHEMA, get_physical_plan
from tests.support import assert_rows_equal, get_input_data_dir


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def build_reference_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(table, vocabulary, rows, **options):
    reference_encode = build_reference_encoder(vocabulary)
    encoded_df = encode(
        table(rows, DOCS_SCHEMA).withColumn("ids", F.lit("clashes")),
        vocabulary,
        **options,
    )
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", decode("ids", vocabulary)), expected
    )


def test_split_words_matches_regex():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("'''stlrevmdS   \n\xa0\x00é1.😀", k=rng.randrange(9)))
        for _ in range(30_000)
    ]
    words, counts = split_words(texts, build_character_class_table())
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("number, pattern", [*enumerate([r"\s", r"\p{L}", r"\p{N}"])])
def test_character_classes_match_tiktoken_for_all_code_points(number, pattern):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(matcher.encode_ordinary(characters)).decode()
    assert np.flatnonzero(build_character_class_table() == number).tolist() == list(
        map(ord, matched)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(table, vocabulary):
    rng = random.Random(0)
    characters = "aeinrst ééß \t\n\r\x00\x1c\x85\xa0 \ufeff'.,1٣²漢字😀\u0301<|>"
    texts = [
        None,
        "",
        " ",
        "a",
        "<|endoftext|>",
        "I'll  say it's   so \n\n",
        "word " * 50_000,
    ]
    texts += ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        char * length
        for char in "a ="
        for length in (MAX_FOLD_WORD_BYTES, MAX_FOLD_WORD_BYTES + 1, 20_001)
    ]
    texts += [
        "".join(rng.choices("etaoinéñ", k=length)) for length in (100, 200, 300, 30_000)
    ]
    texts += [
        f"{new_unicode_char}'s 1{new_unicode_char}2"
        for new_unicode_char in "\u1c89\ua7ce\U00011de0\U000323b0"
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "same id")]
    assert_matches_reference_encoder(
        table, vocabulary, rows, block_bytes=200, known_bytes=1000
    )


def test_merges_follow_rank_order_when_longer_tokens_rank_first(table):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(90)}
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, len(tokens))]
    words = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 40)] * 5 + [300, 400, 500]
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    assert_matches_reference_encoder(table, vocabulary, [*enumerate(words)])


def test_document_tokens_job_hashes_token_ids_of_all_documents(
    spark, rough, vocabulary
):
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in (
        pd.read_parquet(f"{rough}/documents.parquet")[["doc_id", "text"]]
        .fillna("")
        .values
    ):
        ids = np.array(reference_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(document_tokens(spark, rough), expected)


def test_unknown_ids_decode_to_replacement_character(table, vocabulary):
    ids_df = table(
        [([vocabulary.ranks[b"a"], None, -1, 10**6],), (None,)], "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(decode("ids", vocabulary)),
        [("a\ufffd\ufffd\ufffd".encode(),), (None,)],
    )


def test_encode_avoids_shuffle_and_handles_empty_input(spark, table, vocabulary):
    empty_df = spark.read.parquet(
        f"{get_input_data_dir('sf0.001')}/documents.parquet"
    ).limit(0)
    assert encode(empty_df, vocabulary).isEmpty()
    assert "Exchange hashpartitioning" not in get_physical_plan(
        encode(table([(1, "a")], DOCS_SCHEMA), vocabulary)
    )
