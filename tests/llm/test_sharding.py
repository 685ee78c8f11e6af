"""Test Hilbert curve invariants and compare sharding with an in-memory sort-and-split reference."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import jobs
from tallyloom.llm.hilbert import hilbert_index
from tallyloom.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.support import get_physical_plan
from tests.support import assert_rows_equal, run_sql, write_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def compute_hilbert_curve(table, n_dims, bits):
    columns = [f"x{axis}" for axis in range(n_dims)]
    cells_df = table(
        product(range(1 << bits), repeat=n_dims),
        ", ".join(f"{name} int" for name in columns),
    ).repartition(2)
    return {
        tuple(row[1:]): row[0]
        for row in cells_df.select(
            hilbert_index([*map(F.col, columns)], bits), "*"
        ).collect()
    }


def assign_balanced_shards(weights, n_shards):
    cumulative_weights = np.cumsum(weights)
    return (
        (2 * cumulative_weights - weights) * n_shards // (2 * cumulative_weights[-1])
    ).tolist()


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 5), (3, 3), (4, 3), (6, 2)])
def test_hilbert_curve_visits_all_cells_in_unit_steps_with_contiguous_subcubes(
    table, n, bits
):
    index_by_cell = compute_hilbert_curve(table, n, bits)
    assert sorted(index_by_cell.values()) == list(range(1 << n * bits))
    ordered_cells = np.array(sorted(index_by_cell, key=index_by_cell.get))
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        assert not np.ptp(
            (ordered_cells >> level).reshape(-1, 1 << n * level, n), axis=1
        ).any()


@pytest.mark.parametrize("by_size", [True, False])
def test_shards_match_sort_and_split_reference(table, many_partitions, by_size):
    rng = random.Random(0)
    sources = [None, *["hot"] * 8, *"abcdéfg"]
    scores = [None, math.nan, -math.inf, *map(float, range(40))]
    rows = [
        (doc_id, rng.choice(sources), rng.choice(scores), rng.randint(1, 99))
        for doc_id in range(900)
    ]
    weights = {doc_id: size if by_size else 1 for doc_id, _, _, size in rows}

    def bucketize_axis(axis):
        values = {row[0]: row[axis] for row in rows}
        sort_keys = {
            doc_id: (0,) if value is None else (2,) if value != value else (1, value)
            for doc_id, value in values.items()
        }
        weight_by_key = {
            key: sum(
                weights[doc_id] for doc_id in sort_keys if sort_keys[doc_id] == key
            )
            for key in sorted(set(sort_keys.values()))
        }
        bucket_by_key = dict(
            zip(weight_by_key, assign_balanced_shards(list(weight_by_key.values()), 16))
        )
        return [bucket_by_key[key] for key in sort_keys.values()]

    index_by_cell = compute_hilbert_curve(table, 2, 4)
    ordered_docs = sorted(
        (index_by_cell[cell], doc_id)
        for doc_id, cell in enumerate(zip(bucketize_axis(1), bucketize_axis(2)))
    )
    shards = assign_balanced_shards([weights[doc_id] for _, doc_id in ordered_docs], 7)
    expected = [
        (*doc, shard, position - shards.index(shard))
        for position, (doc, shard) in enumerate(zip(ordered_docs, shards))
    ]
    docs_df = table(
        rows, "doc_id bigint, source string, score double, size int"
    ).repartition(5)
    sharded_df = assign_shards(
        docs_df, ["source", "score"], 7, "size" if by_size else None, bits=4
    )
    assert_rows_equal(sharded_df.select("curve", "doc_id", "shard", "slot"), expected)
    assert by_size or set(Counter(shards).values()) == {128, 129}
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(sharded_df),
    )


def test_balances_duplicate_rows_and_preserves_conflicting_columns(
    table, many_partitions
):
    docs_df = table(
        [(None, "a")] * 100 + [(1, None)] * 3, "doc_id bigint, source string"
    )
    docs_df = docs_df.selectExpr(
        "*",
        "1 AS load",
        "2 AS row",
        "3 AS slice",
        "4 AS Shard",
        "5 AS `a.b`",
        "map(1, 2) AS run",
    )
    rows = assign_shards(docs_df, ["source"], 4).collect()
    assert {row[2:-3][:4] for row in rows} == {(1, 2, 3, 5)}
    assert_rows_equal(
        [row[-2:] for row in rows],
        [
            (shard, slot)
            for shard, n_rows in enumerate([26, 25, 26, 26])
            for slot in range(n_rows)
        ],
    )


def test_filter_on_any_dimension_prunes_most_shards(spark, table, tmp_path):
    points = list(
        zip(range(4000), *np.random.default_rng(1).exponential(size=(2, 4000)).tolist())
    )
    sharded_df = assign_shards(
        table(points, "doc_id bigint, x double, y double"), ["x", "y"], 64
    )
    assert write_shards(sharded_df, f"{tmp_path}/out", ["x", "y"]).count() == 64
    for ranges, max_shards in [
        ({"x": (0.8, 0.9)}, 20),
        ({"y": (3, None)}, 20),
        ({"x": (None, 0.1), "y": (0.8, 0.9)}, 5),
    ]:
        result_df = read_shards(spark, f"{tmp_path}/out", ranges)
        bounds = [ranges.get(name, (None, None)) for name in "xy"]
        expected = [
            row
            for row in points
            if all(
                (lo or 0) <= value <= (hi or 99)
                for value, (lo, hi) in zip(row[1:], bounds)
            )
        ]
        assert_rows_equal(result_df.select("doc_id", "x", "y"), expected)
        assert (
            0
            < len({path.split("/")[-2] for path in result_df.inputFiles()})
            <= max_shards
        )
    assert read_shards(spark, f"{tmp_path}/out", {"x": (-2, -1)}).isEmpty()


def test_job_balances_shards_by_bytes_and_writes_matching_files(spark, rough, tmp_path):
    texts = dict(run_sql(rough, "SELECT doc_id, text FROM documents")[1])
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    rows = jobs.document_shards(spark, rough).collect()
    expected = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "bytes")
        for doc_id, text_bytes in encoded_texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(row.size for row in rows) / 8
        ) <= max(row.size for row in rows)
    assert (
        np.diff(
            [row.curve for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
        )
        >= 0
    ).all()

    jobs.shard_documents(spark, rough, f"{tmp_path}/out")
    written_df = read_shards(spark, f"{tmp_path}/out", {}).select(
        "doc_id", "text", "shard", "slot"
    )
    assert_rows_equal(
        written_df,
        [(row.doc_id, texts[row.doc_id], row.shard, row.slot) for row in rows],
    )


def test_null_empty_and_huge_texts(spark, tmp_path):
    docs = [(1, None, None, None), (2, "", None, None), (3, "é" * 500_000, "en", "a")]
    result_df = jobs.document_shards(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, docs)
    )
    expected = [(1, 1, 0, 0, None), (2, 1, 0, 1, None), (3, 1_000_001, 4, 0, None)]
    assert_rows_equal(
        result_df.select("doc_id", "size", "shard", "slot", "grown_shard"), expected
    )


def test_empty_table_produces_no_shards(spark, tmp_path):
    assert jobs.shard_documents(
        spark,
        write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, []),
        f"{tmp_path}/out",
    ).isEmpty()
    assert read_shards(spark, f"{tmp_path}/out", {}).isEmpty()
