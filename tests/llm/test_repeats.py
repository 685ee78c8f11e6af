"""Test suffix sorting and repeated-passage removal against brute force."""

import hashlib
import random
import re
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyloom.llm.jobs import document_repeats
from tallyloom.llm.repeats import _emit_stretch_keys, remove_repeats, find_repeats
from tallyloom.llm.suffix_sort import compute_suffix_ranks
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_rows_equal


def brute_force_repeats(rows, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        is_repeat = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                is_repeat[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", is_repeat.tobytes())]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~is_repeat].tobytes(),
            )
        )
    return results


@pytest.mark.parametrize("depth", [8, 21, 100])
def test_suffix_ranks_match_sorted_strings(depth):
    rng = random.Random(depth)
    phrases = [rng.randbytes(rng.randint(1, 70)) for _ in range(12)] + [
        b"\0" * 60,
        b"\xff" * 60,
        b"ab" * 40,
    ]
    data = b"".join(rng.choices(phrases, k=300))
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(
        np.frombuffer(data, np.uint8), starts, depth, starts % 2
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    "length, stretches_per_bucket", [(100, 4096), (100, 12), (8, 200), (50, 30)]
)
def test_repeats_match_brute_force_across_bucket_sizes(
    table, length, stretches_per_bucket
):
    rng = random.Random(0)
    shared_passages = [
        generate_text(rng, 60)[:size] for size in (40, 92, 98, 99, 100, 101, 350)
    ] + ["é😀" * 30]
    texts = [
        "".join(
            rng.choice(
                [*shared_passages, *shared_passages, generate_text(rng, 3), str(n)]
            )
            for _ in range(6)
        )
        for n in range(150)
    ]
    texts += [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "a" * 70_000,
        "abc" * 500,
        shared_passages[-2][:170],
        shared_passages[-2][170:],
    ]
    texts += [
        (
            long_text := generate_text(
                rng, 11_000 if stretches_per_bucket > 1000 else 50
            )
        ),
        f"x{long_text}y",
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_rows_equal(
        find_repeats(
            table(rows, DOCS_SCHEMA).repartition(3), length, stretches_per_bucket
        ),
        brute_force_repeats(rows, length),
    )


def test_job_matches_brute_force_with_many_duplicate_documents(spark, rough):
    rows = (
        pd.read_parquet(f"{rough}/documents.parquet")[["doc_id", "text"]]
        .fillna("")
        .values.tolist()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 100)
    ]
    assert_rows_equal(document_repeats(spark, rough), expected)


def test_passage_in_every_batch_is_routed_only_twice_and_always_remains_a_candidate():
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    texts = [f"{passage} {generate_text(rng, 40)}".encode() for _ in range(50)]
    batches = (
        pa.record_batch({"doc": [doc_id], "version": [0], "text": [text]})
        for doc_id, text in enumerate(texts)
    )
    keys_pdf = pa.Table.from_batches(list(_emit_stretch_keys(100, batches))).to_pandas()
    rows_per_route = keys_pdf.groupby("route")["doc"].transform("size")
    assert rows_per_route.max() == 2

    is_candidate = np.zeros((len(texts), len(passage) - 99), bool)
    for row in keys_pdf[keys_pdf["is_suspect"] | (rows_per_route > 1)].itertuples():
        is_candidate[row.doc, row.start : row.stop] = True
    assert is_candidate.all()


def test_repeats_match_brute_force_across_arrow_batches(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rng = random.Random(4)
    passages = [generate_text(rng, 30) for _ in range(40)]
    rows = [
        (doc_id, f"{passages[0]} {generate_text(rng, 20)} {rng.choice(passages)}")
        for doc_id in range(80)
    ]
    assert_rows_equal(
        find_repeats(table(rows, DOCS_SCHEMA).repartition(2)),
        brute_force_repeats(rows, 100),
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(table):
    passage = generate_text(random.Random(1), 30)
    other_text = generate_text(random.Random(2), 30)
    # In UTF-8, "ä" and "Ĥ" share their last byte, and "é" and "è" share their first byte.
    unchanged_rows = [
        (1, f"ä{passage}é", 1),
        (3, None, 3),
        (4, "", 4),
        (6, other_text, 6),
        (6, other_text, 6),
    ]
    rows = [
        *unchanged_rows,
        (2, f"<Ĥ{passage}è>", 2),
        (5, passage, 5),
        (None, f"{passage}!", 7),
        (2, f"?{passage}", 8),
    ]
    expected = [*unchanged_rows, (2, "<>", 2), (None, "!", 7), (2, "?", 8)]
    assert_rows_equal(
        remove_repeats(table(rows, f"{DOCS_SCHEMA}, spans int")), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_handles_empty_table_and_text_shorter_than_window(table, rows):
    assert_rows_equal(
        find_repeats(table(rows, DOCS_SCHEMA)), brute_force_repeats(rows, 100)
    )
