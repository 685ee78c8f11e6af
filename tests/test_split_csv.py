"""Round-trip tests for reading multiline CSV across input splits. The malformed files are synthetic."""

import csv
import gzip
import io
import itertools
import random

import pyarrow as pa
import pytest

from tallyloom.sources import files
from tallyloom.sources.split_csv import _merge_quoted_lines, read_split_csv
from tests.support import assert_rows_equal

SCHEMA = "a string, n int, b string"
EDGE_CASE_STRINGS = ["", " ", '"', "\\", ",", "\t", "\n", "\r", "#", "é😀"]


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "23")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_merge_quoted_lines_is_independent_of_batch_size(ending):
    rng = random.Random(0)
    for _ in range(200):
        rows = [
            ["".join(rng.choices('a",\n', k=rng.randrange(5))) for _ in range(2)]
            for _ in range(6)
        ]
        csv.writer(buffer := io.StringIO(), lineterminator=ending).writerows(rows)
        lines, batch_size = buffer.getvalue().encode().split(b"\n"), rng.randint(1, 5)
        batches = [
            pa.array(lines[start : start + batch_size])
            for start in range(0, len(lines), batch_size)
        ]
        records = [
            record.decode()
            for batch, _ in _merge_quoted_lines(batches, False)
            for record in batch.to_pylist()
        ]
        assert [next(csv.reader([record])) for record in records] == rows
        assert not any(record.endswith("\r") for record in records)


@pytest.mark.parametrize("sep", [",", "\t"])
def test_single_file_is_read_losslessly_across_splits(
    spark, table, tmp_path, small_splits, sep
):
    texts = [
        None,
        *map("".join, itertools.product(EDGE_CASE_STRINGS, repeat=3)),
        'over "several"\n\nsplits,\n' * 200,
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)] + [
        ("twice", None, "\n")
    ] * 2
    files.write_csv(table(rows, SCHEMA).coalesce(1), f"{tmp_path}/csv", sep)
    result_df = read_split_csv(spark, f"{tmp_path}/csv", SCHEMA, sep)
    assert len(result_df.inputFiles()) > 10 and all(
        path.endswith(".parquet") for path in result_df.inputFiles()
    )
    assert_rows_equal(result_df, rows)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_matches_spark_csv_reader_on_external_files(spark, tmp_path, small_splits):
    contents = {
        "windows.csv": 'a,n,b\r\n"x,y",1,z\r\n\r\nshort,junk\r\n',
        "bare_quotes.csv": 'a,n,b\n5" pipe,2,x\nplain,3,y\n6" pipe,4,z\n',
        "cut_off.csv": 'a,n,b\nfine,5,x\nlast,6,"never\nclosed',
        "returns_only.csv": "a,n,b\rx,7,y\r",
        "noncharacter.csv": "a,n,b\nx\uffffy,8,z\n",
        "header_only.csv": "a,n,b\n",
        "long_header.csv": '"a' + "\nz" * 2000 + '",n,b\nx,9,y',
        "empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'a,n,b\n"two\nlines",10,""\n')
    )
    expected = files.read_csv(spark, str(tmp_path), SCHEMA, multiline=True).collect()
    assert {row.n for row in expected} == {None, *range(1, 11)}
    assert_rows_equal(read_split_csv(spark, str(tmp_path), SCHEMA), expected)


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    result_df = read_split_csv(spark, str(tmp_path), SCHEMA)
    assert result_df.columns == ["a", "n", "b"] and result_df.isEmpty()
