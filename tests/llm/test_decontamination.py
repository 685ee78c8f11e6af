"""Tests comparing greedy string tiling and benchmark decontamination with brute force, using synthetic items."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm.decontamination import drop_contaminated, find_contamination
from tallyloom.llm.jobs import document_contamination
from tallyloom.llm.tiling import greedy_string_tiling
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_input_data_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def naive_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start, doc_start):
        pairs = enumerate(zip([*item[item_start:], None], [*doc[doc_start:], None]))
        return next(
            length for length, (left, right) in pairs if left is None or left != right
        )

    while True:
        starts = [
            (i, j)
            for i, item_token in enumerate(item)
            for j, doc_token in enumerate(doc)
            if doc_token == item_token
        ]
        item_start, doc_start = max(
            starts, key=lambda pair: get_match_length(*pair), default=(0, 0)
        )
        if (length := get_match_length(item_start, doc_start)) < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


def brute_force_contamination(docs, items, min_match, min_coverage):
    for doc_id, text in docs:
        tilings = [
            (
                item_id,
                naive_greedy_tiling(item.split(), text.split(), min_match),
                len(item.split()),
            )
            for item_id, item in items
        ]
        coverages = [
            (item_id, sum(tile[2] for tile in tiles) / n_tokens, tiles)
            for item_id, tiles, n_tokens in tilings
        ]
        matches = [
            match
            for match, (*_, n_tokens) in zip(coverages, tilings)
            if match[1] >= max(min_coverage, min(8 / n_tokens, 1))
        ]
        yield doc_id, bool(matches), len(matches), *max(
            matches, key=lambda match: match[1], default=(None, 0.0, None)
        )


@pytest.mark.parametrize("min_match", [1, 3])
def test_tiling_matches_naive_implementation(min_match):
    rng = np.random.default_rng(min_match)
    for _ in range(150):
        item, doc = rng.integers(-1, 2, rng.integers(1, 25)), rng.integers(
            -1, 2, rng.integers(1, 50)
        )
        sampled_positions = np.flatnonzero(rng.random(len(doc)) < 0.9)
        masked_doc = [
            token if position in sampled_positions else None
            for position, token in enumerate(doc)
        ]
        assert greedy_string_tiling(
            item, doc[sampled_positions], sampled_positions, min_match
        ) == naive_greedy_tiling(item, masked_doc, min_match)


@pytest.mark.parametrize(
    "min_match, min_coverage, filter_bits", [(4, 0.5, 1 << 20), (2, 0.3, 64)]
)
def test_contamination_matches_brute_force_when_items_share_template(
    table, min_match, min_coverage, filter_bits
):
    rng = random.Random(0)
    template = generate_text(rng, 6)
    items = [
        (item_id, f"{template} {generate_text(rng, rng.randint(2, 20))}")
        for item_id in range(24)
    ]

    def sample_fragment(words):
        start = rng.randrange(len(words))
        return " ".join(
            [*words[start : start + rng.randint(2, 9)], generate_text(rng, 2)]
        )

    sources = [rng.choice(items)[1].split() for _ in range(120)]
    docs = [
        (i, " ".join(sample_fragment(words) for _ in range(4)))
        for i, words in enumerate(sources)
    ]
    docs += [(-i, sample_fragment(words)) for i, words in enumerate(sources[:30], 1)]
    expected = list(brute_force_contamination(docs, items, min_match, min_coverage))
    assert 10 < sum(row[1] for row in expected) < len(docs)
    result_df = find_contamination(
        table(docs, DOCS_SCHEMA),
        table(items, ITEMS_SCHEMA),
        min_match,
        min_coverage,
        filter_bits,
    )
    assert_rows_equal(result_df, expected)


def test_drops_reordered_and_reformatted_matches_and_keeps_clean_edge_cases(table):
    rng = random.Random(1)
    words = generate_text(rng, 30, "cc").split()
    cjk_text = "今天天气很好我们去公园散步"
    reordered = " – ".join(
        ", ".join(words[start : start + 5]).upper() for start in (25, 10, 0, 20, 5, 15)
    )
    clean_rows = [
        (1, None, 0),
        (2, "", 0),
        (3, " ".join(words[:14] * 9), 0),
        (4, " ".join(reversed(words)), 0),
    ]
    clean_rows += [(None, "no id", 0), (5, "twice", 0), (5, "twice", 0)]
    contaminated_rows = [
        (5, reordered, 1),
        (None, reordered, 1),
        (6, f"{generate_text(rng, 150_000)} {' '.join(words[:15])}", 1),
    ]
    contaminated_rows += [(7, f"他说{cjk_text}吧", 1)] * 2
    docs_df = table(clean_rows + contaminated_rows, f"{DOCS_SCHEMA}, version int")
    benchmark_df = table(
        [(1, " ".join(words))] * 2
        + [(None, cjk_text), (2, None), (3, ""), (4, "twice")],
        ITEMS_SCHEMA,
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), clean_rows)
    result_df = (
        find_contamination(docs_df, benchmark_df)
        .where("contaminated")
        .select("doc_id", "n_items", "item_id", "coverage")
    )
    assert_rows_equal(
        result_df,
        [
            (5, 1, 1, 1.0),
            (None, 1, 1, 1.0),
            (6, 1, 1, 0.5),
            (7, 1, None, 1.0),
            (7, 1, None, 1.0),
        ],
    )


def test_short_items_require_full_match(table):
    items_df = table(
        [
            (1, "What is the capital of Australia?"),
            (2, "Who wrote Hamlet"),
            (3, "is the"),
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        "Paris is the capital of France.",
        "Ask who wrote 'Hamlet'.",
        "So what is the capital of Australia",
        "Who",
    ]
    result_df = find_contamination(table(enumerate(texts), DOCS_SCHEMA), items_df)
    assert_rows_equal(
        result_df.select("doc_id", "item_id"), [(0, None), (1, 2), (2, 1), (3, None)]
    )


def test_handles_empty_documents_or_benchmark(table):
    row = (1, "one two three four")
    assert_rows_equal(
        find_contamination(table([row], DOCS_SCHEMA), table([], ITEMS_SCHEMA)),
        [(1, False, 0, None, 0.0, None)],
    )
    assert find_contamination(
        table([], DOCS_SCHEMA), table([row], ITEMS_SCHEMA)
    ).isEmpty()


def test_contamination_job_flags_only_documents_containing_benchmark_items(spark):
    data_dir = get_input_data_dir("sf0.01")
    docs_pdf, items_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    item_texts, doc_texts = (
        [" ".join(re.findall(r"\w+", text.lower())) for text in pdf.text]
        for pdf in (items_pdf, docs_pdf)
    )
    expected = [
        (doc_id, any(item_text in text for item_text in item_texts))
        for doc_id, text in zip(docs_pdf.doc_id, doc_texts)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        document_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
