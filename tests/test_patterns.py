"""Test the trigram index against brute-force regex matching."""

import random
import re

import pytest

from tallyloom.operators.text.patterns import TrigramIndex, analyse_patterns
from tallyloom.operators.text.trigrams import (
    MATCH_ALL_TRIGRAM,
    required_trigrams,
    extract_trigrams,
)
from tallyloom.plans import text_patterns
from tallyloom.sources.tables import StagedTable
from tests.support import assert_rows_equal, run_sql, write_table

REGEX_FRAGMENTS = [
    "a",
    "b",
    "c",
    "ab",
    "bc",
    "K",
    "ſ",
    "é",
    ".",
    "[ab]",
    "[a-c]",
    "[^a]",
    r"\b",
    r"\w",
    "^",
    "$",
    "(?!a)",
    "()",
]


def generate_random_pattern(rng, depth=2):
    def generate_fragment():
        if not depth or rng.random() < 0.7:
            return rng.choice(REGEX_FRAGMENTS)
        branches = "|".join(
            generate_random_pattern(rng, depth - 1) for _ in range(rng.randint(1, 2))
        )
        return f"({rng.choice(['', '?:', '?i:', '?>'])}{branches}){rng.choice(['', '', '+', '*', '?', '{2}', '+?'])}"

    return "".join(generate_fragment() for _ in range(rng.randint(0, 4)))


def test_trigram_filter_has_no_false_negatives():
    rng, n_selective = random.Random(0), 0
    texts = [
        "".join(rng.choices("aaabbbccAkKsSéÉ \n", k=rng.randint(0, 14)))
        for _ in range(400)
    ]
    trigrams, text_indices = extract_trigrams(texts)
    trigram_sets = [
        set(trigrams[text_indices == i].tolist()) for i in range(len(texts))
    ]
    for pattern in (generate_random_pattern(rng) for _ in range(3000)):
        clauses, search = required_trigrams(pattern), re.compile(pattern).search
        matching_sets = [
            trigram_set
            for trigram_set, text in zip(trigram_sets, texts)
            if search(text)
        ]
        assert all(
            trigram_set.intersection(clause)
            for trigram_set in matching_sets
            for clause in clauses
        ), pattern
        n_selective += bool(matching_sets) and clauses != [[MATCH_ALL_TRIGRAM]]
    assert n_selective > 150


@pytest.mark.parametrize(
    "pattern, sizes",
    [("cakes", [1, 1, 1]), ("pie.*(hot|cold)", [1, 2, 2]), ("ab[cd]", [2])],
)
def test_clause_sizes_for_literals_character_classes_and_alternations(pattern, sizes):
    assert [len(clause) for clause in required_trigrams(pattern)] == sizes


def test_index_prunes_candidates_for_thousands_of_patterns(table, rough):
    texts = run_sql(
        rough,
        "SELECT review_id, review_text FROM reviews WHERE length(review_text) < 200",
    )[1]
    words = sorted(
        {word for _, text in texts for word in re.findall("[a-z]{6,}", text)}
    )
    patterns = [
        pattern
        for word in words
        for pattern in (word, f"(?i){word[:4].upper()}.{word[5:]}", f"{word}[ ,]+not")
    ]
    matchers = [(pattern, re.compile(pattern).search) for pattern in set(patterns)]
    expected = [
        (review_id, pattern)
        for pattern, search in matchers
        for review_id, text in texts
        if search(text)
    ]

    index = TrigramIndex(
        table(texts, "id bigint, text string"), "text", ["id"], bytes_per_segment=20_000
    )
    analysed_patterns = analyse_patterns(table(zip(patterns), "request string"))
    assert_rows_equal(index.matches(analysed_patterns), expected)
    assert (
        len(matchers) > 2000
        and index.candidates(analysed_patterns).count()
        < len(matchers) * len(texts) / 100
    )


def test_malformed_patterns_are_quarantined_without_affecting_valid_patterns(
    spark, table, tmp_path
):
    reviews = [
        (1, "Apple PIE"),
        (1, "Apple PIE"),
        (5, "12 pies\nbad"),
        (9, ""),
        (3, None),
        (4, "x" * 50_000 + "pié"),
    ]
    patterns = [
        "pie",
        "pie",
        "pie (",
        "a{99999999999}",
        "pie.*bad",
        "^bad",
        "^[0-9]+",
        "",
        "pié$",
        None,
    ]
    input_dfs = table(reviews, "review_id bigint, review_text string"), table(
        zip(patterns), "pattern string"
    )
    match_stats = [
        ("pie", 3, 1, 5),
        ("^[0-9]+", 1, 5, 5),
        ("", 5, 1, 9),
        ("pié$", 1, 4, 4),
    ]
    match_stats += [("pie.*bad", 0, None, None), ("^bad", 0, None, None)]
    expected = [(pattern, True, *stats) for pattern, *stats in match_stats] + [
        (pattern, False, *[None] * 3) for pattern in patterns[2:4]
    ]
    assert_rows_equal(
        text_patterns.count_review_matches(*input_dfs, str(tmp_path)), expected
    )
    assert_rows_equal(
        StagedTable(spark, f"{tmp_path}/malformed_patterns").read().select("pattern"),
        zip(patterns[2:4]),
    )


def test_empty_tables_return_no_matches(spark, tmp_path):
    write_table(tmp_path, "texts", "id bigint, text string", [])
    write_table(tmp_path, "patterns", "pattern string", [])
    assert text_patterns.match_patterns(
        spark, f"{tmp_path}/texts.parquet", f"{tmp_path}/patterns.parquet"
    ).isEmpty()
