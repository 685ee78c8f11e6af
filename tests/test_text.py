"""Tests for term weights, retrieval metrics, sentiment and training inputs against hand-computed values."""

import math
import tracemalloc
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.text import characters, retrieval, terms
from tallyloom.plans import corpus
from tests.support import assert_rows_equal, write_table


def test_tf_idf(table):
    documents_df = table([(1, "b a a"), (2, "b"), (3, None)], "id int, text string")
    counts_df = terms.term_counts(documents_df, ["id"], F.split("text", " "))
    weights_df = terms.tf_idf(counts_df, terms.vocabulary(counts_df, 2)).select(
        "id", "term", "weight"
    )
    assert_rows_equal(
        weights_df, [(1, "a", 2 * math.log(2)), (1, "b", 0.0), (2, "b", 0.0)]
    )


def test_lemmatization_accepts_mapping_or_dataframe(table):
    words_df = table(
        [(1, ["eggs", "ham", "eggs", "leaves"]), (2, ["ham"]), (3, None)],
        "id int, words array<string>",
    )
    lemma_rows = [
        ("eggs", "egg"),
        ("leaves", "leave"),
        ("leaves", "leaf"),
        ("ham", None),
        (None, "none"),
    ]
    for lemmas in (
        {"eggs": "egg", "leaves": "leaf"},
        table(lemma_rows, "word string, lemma string"),
    ):
        expected = [(1, ["egg", "ham", "egg", "leaf"]), (2, ["ham"]), (3, None)]
        assert_rows_equal(
            terms.with_base_forms(words_df, "id", "words", lemmas), expected
        )


def test_ranking_metrics(table):
    rows = [
        (1, "s", rank, relevant, hits, 2)
        for rank, relevant, hits in [(1, True, 1), (2, False, 1), (3, True, 2)]
    ]
    ranking_df = table(
        rows,
        "query_id int, scheme string, rank int, is_relevant boolean, hits int, n_relevant int",
    )
    assert_rows_equal(
        retrieval.ranking_metrics(ranking_df, k=1, beta=2),
        [(1, "s", 1, 0, 1, 1, 1.0, 0.5, 5 / 9, 19 / 24)],
    )


def test_sentiment_negation_applies_across_punctuation(table):
    reviews_df = table(
        [(1, "Not... GOOD"), (2, "plain"), (3, "!"), (4, None)], "id int, text string"
    )
    negated_row = (1, 2.48 / 3.48, 1 / 3.48, 0.0, -1.48 / math.sqrt(1.48**2 + 15))
    expected = [
        negated_row,
        (2, 0.0, 1.0, 0.0, 0.0),
        (3, 0.0, 0.0, 0.0, 0.0),
        (4, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        terms.score_sentiment(reviews_df, "text", {"good": 2}, ["not"]), expected
    )
    lexicon_df = table([("good", 2.0)], "word string, valence double")
    assert_rows_equal(
        terms.score_sentiment(
            reviews_df.union(reviews_df), "text", lexicon_df, ["not"]
        ),
        2 * expected,
    )


@pytest.mark.parametrize("size", [1, 4])
def test_context_windows_decode_to_original_corpus(table, many_partitions, size):
    texts = ["a😀b", "", None, "x", "line\r\nbreak é" * 3, "abc", "z" * 9]
    segments_df = characters.split_corpus(
        table(enumerate(texts), "id int, text string"), "id", "text", Fraction(2, 3)
    )
    alphabet = characters.collect_alphabet(segments_df)
    corpus_text = "".join(f"{text}\n" for text in texts if text is not None)
    splits = {
        "train": corpus_text[: len(corpus_text) * 2 // 3],
        "val": corpus_text[len(corpus_text) * 2 // 3 :],
    }
    expected = [
        (
            split,
            start // size,
            split_text[start : start + size],
            split_text[start + 1 : start + size + 1],
        )
        for split, split_text in splits.items()
        for start in range(0, len(split_text) - size, size)
    ]
    windows = characters.context_windows(segments_df, alphabet, size).collect()
    assert_rows_equal(
        [
            (*row[:2], *("".join(chr(alphabet[n]) for n in ids) for ids in row[2:]))
            for row in windows
        ],
        expected,
    )


def test_sentence_pairs_are_filtered_encoded_and_swapped(spark, tmp_path):
    # The sentences are synthetic.
    pairs = [
        ("It is late!", "Il est tard!"),
        ("Theirs.", "Le leur."),
        ("A b c d e f g h i.", "Long."),
        ("It it", "Où, il"),
    ]
    lines = [
        "doc\tno\tenglish\tfrench",
        *(f"1\t{n}\t{english}\t{french}" for n, (english, french) in enumerate(pairs)),
    ]
    (tmp_path / "pairs.tsv").write_text("\n".join(lines))
    assert_rows_equal(
        corpus.prepare_sentence_pairs(spark, str(tmp_path), swap_sides=True),
        [
            (1, 0, "il est tard !", "it is late !", [2, 3, 4, 5, 1], [2, 3, 4, 5, 1]),
            (1, 3, "ou il", "it it", [6, 2, 1], [2, 2, 1]),
        ],
    )


def test_distinct_code_points_peak_memory_is_below_batch_size():
    batch = pa.record_batch({"text": ["abc " * 1000] * 4000 + ["", "é"]})
    tracemalloc.start()
    (result,) = characters._distinct_code_points(iter([batch]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        result["code"].to_pylist() == sorted(map(ord, "abc é"))
        and peak_bytes < batch.nbytes
    )
