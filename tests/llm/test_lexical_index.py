"""Test ranked lexical search against brute-force BM25 scoring."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import jobs, jobs_sql
from tallyloom.llm.interval_search import PostingLists, RangeMaxIndex
from tallyloom.llm.lexical_index import Bm25, LexicalIndex, split_terms
from tests.llm.support import DOCS_SCHEMA, get_physical_plan, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, write_table

QUERIES_SCHEMA = "query_id bigint, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_MAP),
    )


def brute_force_bm25(docs, queries, k, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    length_norms = [
        100 - b + b * counts.total() * n_docs // total_terms
        for _, counts in doc_term_counts
    ]
    for query_id in {query_id for query_id, _ in queries}:
        query_terms = {
            term
            for qid, text in queries
            if qid == query_id
            for term in tokenize(text)
            if term in doc_freqs
        }
        scores = [
            (
                sum(
                    idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
                    for term in query_terms
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_term_counts, length_norms)
        ]
        top_k = sorted(
            scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
        )[:k]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )


def test_split_terms_matches_regex_tokenizer():
    texts = [
        "",
        "Ünï_CODE x2-Y\0z\x7f",
        " ",
        "İ😀 ß　　a",
        "".join(map(chr, range(300))),
        "end",
    ]
    tokenized = split_terms(pa.array([text.encode() for text in texts])).to_pylist()
    assert [[term.decode() for term in terms] for terms in tokenized] == [
        tokenize(text) for text in texts
    ]


def test_range_max_index_matches_brute_force_for_all_ranges():
    lengths = np.array([33, 16, 15, 4, 1, 1])
    values = np.random.default_rng(0).integers(100, size=lengths.sum())
    ends = np.cumsum(lengths)
    ranges = [
        (lo, hi)
        for end, n in zip(ends, lengths)
        for lo in range(end - n, end)
        for hi in range(lo + 1, end + 1)
    ]
    assert list(RangeMaxIndex(values, lengths)(*np.transpose(ranges))) == [
        values[lo:hi].max() for lo, hi in ranges
    ]


@pytest.mark.parametrize("highest_impact", [1, 10**6])
def test_score_bounds_prune_most_documents_even_with_ties(highest_impact):
    n_docs, rng = 20_000, np.random.default_rng(1)
    impacts = rng.integers(1, highest_impact + 1, (2, n_docs))
    postings = PostingLists(
        np.array([n_docs, n_docs]),
        np.tile(np.arange(n_docs), 2),
        impacts.ravel(),
        n_docs,
    )
    results = postings.search(
        np.array([2, 1]), np.array([0, 1, 1]), np.array([1, 1]), 5
    )
    for top_docs, scores in zip(results.documents, [impacts.sum(axis=0), impacts[1]]):
        assert list(top_docs) == list(np.argsort(-scores, kind="stable")[:5])
    assert results.n_scored < n_docs / 10


@pytest.mark.parametrize(
    "postings_per_segment, terms_per_batch", [(10**6, 10**6), (300, 100)]
)
def test_rankings_do_not_depend_on_segments_and_batches(
    table, postings_per_segment, terms_per_batch
):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 30)
    docs = [
        (
            doc_id,
            (
                duplicate_text
                if doc_id % 3 == 0
                else generate_text(rng, rng.randint(1, 90))
            ),
        )
        for doc_id in range(-50, 550)
    ]
    rng.shuffle(docs)
    queries = [
        (0, duplicate_text),
        *((query_id, generate_text(rng, query_id)) for query_id in range(1, 30)),
    ]
    index = LexicalIndex.build(
        table(docs, DOCS_SCHEMA), postings_per_segment=postings_per_segment
    )
    assert (index.n_segments > 50) == (postings_per_segment == 300)
    result_df = index.search(
        table(queries, QUERIES_SCHEMA), 7, Bm25(12, 75), terms_per_batch
    )
    assert_rows_equal(result_df, brute_force_bm25(docs, queries, 7, k1=12, b=75))
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result_df))


def test_handles_edge_case_rows_and_conflicting_column_names(table):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Red fox"),
        (4, "Red fox"),
        (None, "red FOX"),
        (2**63 - 1, "fox red"),
    ]
    docs += [(5, "filler " * 300_000 + "needle"), (6, "Ä"), (7, "x" * 100_000)]
    queries = [
        (1, "fox fox"),
        (1, "fox fox"),
        (2, "needle"),
        (2, "Ä"),
        (None, "RED"),
        (3, None),
        (4, ""),
        (5, "ä"),
    ]
    queries += [(6, "X" * 100_000)]
    conflicting_columns = ["*", "0 AS term", "0 AS score", "0 AS rank", "0 AS segment"]
    index = LexicalIndex.build(
        table(docs, DOCS_SCHEMA).selectExpr(*conflicting_columns)
    )
    results = index.search(
        table(queries, QUERIES_SCHEMA).selectExpr(*conflicting_columns, "0 AS doc_id"),
        10,
    ).collect()
    assert_rows_equal(results, brute_force_bm25(docs, queries, 10))
    assert {row.rank: row.doc_id for row in results if row.query_id == 1} == {
        1: 4,
        2: 4,
        3: 2**63 - 1,
        4: None,
    }


def test_zero_idf_term_returns_no_results(table):
    index = LexicalIndex.build(
        table([(doc_id, "same") for doc_id in range(600)], DOCS_SCHEMA)
    )
    assert index.search(table([(1, "same")], QUERIES_SCHEMA), 3).isEmpty()


def test_empty_tables(table):
    assert (
        LexicalIndex.build(table([], DOCS_SCHEMA))
        .search(table([(1, "a")], QUERIES_SCHEMA), 3)
        .isEmpty()
    )
    assert (
        LexicalIndex.build(table([(1, "a")], DOCS_SCHEMA))
        .search(table([], QUERIES_SCHEMA), 3)
        .isEmpty()
    )


def test_job_matches_sql_and_persists_searchable_index(spark, rough, tmp_path):
    result_df = jobs.benchmark_top_documents(spark, rough, f"{tmp_path}/index")
    assert_matches_sql(result_df, rough, jobs_sql.BENCHMARK_TOP_DOCUMENTS)
    docs = run_sql(rough, "SELECT doc_id, text FROM documents")[1]
    queries = run_sql(rough, "SELECT item_id, text FROM benchmark")[1]
    queries_path = (
        f"{write_table(tmp_path, 'queries', QUERIES_SCHEMA, queries)}/queries.parquet"
    )
    assert_rows_equal(
        jobs.search_corpus(spark, f"{tmp_path}/index", queries_path, 3),
        brute_force_bm25(docs, queries, 3),
    )


def test_incremental_index_matches_full_build(spark, table, tmp_path):
    rng = random.Random(3)
    docs = [
        (doc_id, generate_text(rng, rng.randint(1, 60)))
        for doc_id in [*range(80), None]
    ] + [(90, None)]
    queries = [(query_id, generate_text(rng, 8)) for query_id in range(10)]
    initial_index = LexicalIndex.build(
        table(docs[:30], DOCS_SCHEMA), f"{tmp_path}/index", postings_per_segment=300
    )
    batch_path = (
        f"{write_table(tmp_path, 'delivery', DOCS_SCHEMA, docs[20:])}/delivery.parquet"
    )
    assert_rows_equal(
        jobs.extend_corpus_index(spark, initial_index.folder, batch_path), [(51, 81)]
    )
    extended_index = initial_index.extended(
        spark.read.parquet(batch_path).selectExpr("*", "0 AS known_id")
    )
    assert (initial_index.n_documents, extended_index.n_documents) == (30, 81)
    assert_rows_equal(
        extended_index.search(table(queries, QUERIES_SCHEMA), 5),
        brute_force_bm25(docs, queries, 5),
    )
