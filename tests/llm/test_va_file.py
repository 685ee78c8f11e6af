"""Test vector-approximation file (VA-file) search against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tallyloom.llm.jobs import embedding_top_products
from tallyloom.llm.jobs_sql import EMBEDDING_TOP_PRODUCTS
from tallyloom.llm.va_file import Block, Search, VectorApproximationFile
from tests.support import assert_matches_sql, assert_rows_equal, get_input_data_dir


def search_all(vectors_df, k, **options):
    return VectorApproximationFile(vectors_df, **options).search(
        vectors_df.withColumnRenamed("vec_id", "query_id"), k
    )


def brute_force_knn(vectors, k):
    for query, scores in enumerate((vectors @ vectors.T).tolist()):
        top_k = sorted(
            (-score, neighbor)
            for neighbor, score in enumerate(scores)
            if neighbor != query
        )[:k]
        yield from (
            (query, rank, neighbor, -score)
            for rank, (score, neighbor) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    "kind, n_cells, block",
    [("bigint", 64, 1 << 18), ("bigint", 2, 150), ("double", 128, 600)],
)
def test_results_match_brute_force_with_ties_and_duplicates(
    table, kind, n_cells, block
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-4, 5, (500, 6))
        if kind == "bigint"
        else rng.integers(-999, 999, (500, 6)) / 64
    )
    vectors[::3], vectors[1] = vectors[0], 0
    vectors_df = table(
        enumerate(vectors.tolist()), f"vec_id bigint, vector array<{kind}>"
    )
    assert_rows_equal(
        search_all(vectors_df, 5, n_cells=n_cells, components_per_block=block),
        brute_force_knn(vectors, 5),
    )


def test_score_bounds_avoid_nearly_all_exact_vector_reads():
    vectors = np.random.default_rng(1).normal(0, 32, (4000, 64)).astype(np.int64)
    ids = np.arange(4000)
    search = Search(ids[:50], vectors[:50], 5)
    search.scan(Block.quantize(ids, vectors, 64))
    scores = np.where(ids[:50, None] == ids, -(10**9), vectors[:50] @ vectors.T)
    assert np.array_equal(
        search.found, np.argsort(-scores, axis=1, kind="stable")[:, :5]
    )
    assert search.n_read < 0.02 * scores.size


def test_prunes_most_blocks_using_only_quantized_vectors(table):
    vectors = np.random.default_rng(2).integers(-999, 999, (3000, 8)).tolist()
    vectors_df = table(enumerate(vectors), "vec_id bigint, vector array<bigint>")
    index = VectorApproximationFile(vectors_df, components_per_block=400)
    index.blocks = index.blocks.drop("exact")
    candidates = index.candidates(
        table([(0, vectors[0])], "query_id bigint, vector array<bigint>"), 3
    ).collect()
    assert (
        0
        < sum(len(candidate.blocks) for candidate in candidates)
        < index.blocks.count() / 4
    )


def test_skips_invalid_vectors_and_pads_short_vectors(table):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        [(*row, "clashes") for row in valid_rows + invalid_rows],
        "vec_id bigint, vector array<float>, block string",
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(search_all(vectors_df, 5), expected)


def test_empty_index_or_queries_return_no_results(table):
    single_row_df = table(
        [(1, 2, [1])], "vec_id bigint, query_id bigint, vector array<int>"
    )
    assert (
        VectorApproximationFile(single_row_df.limit(0))
        .search(single_row_df, 3)
        .isEmpty()
    )
    assert (
        VectorApproximationFile(single_row_df)
        .search(single_row_df.limit(0), 3)
        .isEmpty()
    )


def test_raises_on_int64_score_overflow(table):
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        search_all(
            table([(1, [2**40]), (2, [2**40])], "vec_id bigint, vector array<bigint>"),
            1,
        ).collect()


def test_ignores_score_overflow_outside_top_k(table):
    vectors_df = table(
        [(0, [2**40]), (1, [3]), (2, [-(2**40)]), (3, [1])],
        "vec_id bigint, vector array<bigint>",
    )
    expected = [
        (0, 1, 1, 3 * 2**40),
        (1, 1, 0, 3 * 2**40),
        (2, 1, 3, -(2**40)),
        (3, 1, 0, 2**40),
    ]
    assert_rows_equal(search_all(vectors_df, 1), expected)


def test_job_matches_brute_force(spark):
    embeddings_pdf = pd.read_parquet(
        f"{get_input_data_dir('sf0.001')}/embeddings.parquet"
    ).sort_values("vec_id")
    ids = embeddings_pdf.vec_id.tolist()
    vectors = np.floor(256 * np.stack(embeddings_pdf.embedding).astype(float)).astype(
        np.int64
    )
    ranked_rows = [
        (ids[query], rank, ids[neighbor], score)
        for query, rank, neighbor, score in brute_force_knn(vectors, 5)
    ]
    assert_rows_equal(
        embedding_top_products(spark, get_input_data_dir("sf0.001")),
        [row for row in ranked_rows if row[0] % 50 == 0],
    )


def test_job_matches_sql(spark, rough):
    assert_matches_sql(
        embedding_top_products(spark, rough), rough, EMBEDDING_TOP_PRODUCTS
    )
