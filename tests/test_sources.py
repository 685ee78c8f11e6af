"""Tests for file formats, loaders and staged tables. The corrupt files are synthetic."""

import gzip
import itertools
import json
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.execution import get_checkpoint_root
from tallyloom.plans import activity, catalog, corpus, leaves, markets, rentals, transit
from tallyloom.sources import files
from tallyloom.sources.tables import StagedTable, query_tables, read_table
from tests.support import assert_rows_equal, get_input_data_dir, run_sql


@pytest.mark.parametrize("sep", [",", ";", "\t"])
def test_csv_round_trip_is_lossless(spark, table, tmp_path, sep):
    edge_cases = ["", " ", '"', "\\", ",", ";", "\t", "\n", "\r", "#", "é😀"]
    texts = [None, *map("".join, itertools.product(edge_cases, repeat=3))]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    files.write_csv(table(rows, "a string, n int, b string"), f"{tmp_path}/csv", sep)
    assert_rows_equal(
        files.read_csv(
            spark, f"{tmp_path}/csv", "a string, n int, b string", sep, multiline=True
        ),
        rows,
    )


def test_reads_whitespace_delimited_text(spark, tmp_path):
    (tmp_path / "data").write_text("  1.5    2\n\n3\tjunk  extra\n4\n")
    assert_rows_equal(
        files.read_aligned_text(spark, str(tmp_path), "a double, b int"),
        [(1.5, 2), (3.0, None), (4.0, None)],
    )


def test_reads_whole_text_and_labelled_files(spark, tmp_path):
    for name in ("plantA_1.jpg", "plantB 2+.jpeg", "plantC_3.png"):
        (tmp_path / name).write_text("two\nlines")
    labelled_df = files.read_labelled_files(
        spark, str(tmp_path), [".jpg", ".jpeg"], "plant(.)"
    )
    assert_rows_equal(
        labelled_df,
        [("plantA_1.jpg", "A", b"two\nlines"), ("plantB 2+.jpeg", "B", b"two\nlines")],
    )
    assert_rows_equal(
        files.read_whole_texts(spark, f"{tmp_path}/plantC_3.png"),
        [("plantC_3.png", "two\nlines")],
    )


def test_image_files_are_decoded_and_labelled(spark, tmp_path):
    (tmp_path / "plantA_1.ppm").write_bytes(
        b"P6\n# a comment\n2 1\n255\n" + bytes([10, 2, 3, 255, 255, 255])
    )
    (tmp_path / "plantB_2.ppm").write_bytes(b"no image")
    expected = [
        ("plantA_1.ppm", "A", 1, 2, [0x0A0203, 0xFFFFFF]),
        ("plantB_2.ppm", "B", None, None, None),
    ]
    assert_rows_equal(leaves.load_scans(spark, str(tmp_path)), expected)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    staged_table = StagedTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    with pytest.raises(PySparkException):
        staged_table.create(failing_df)
    assert not staged_table.exists()
    assert_rows_equal(staged_table.create(spark.range(1)), [(0,)])
    for write in (staged_table.replace, staged_table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_rows_equal(staged_table.create(spark.range(9)), [(0,)])


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    staged_table = StagedTable(spark, str(tmp_path), "id bigint")
    staged_table.append(spark.range(1, 3))
    staged_table.append(spark.range(3, 4))
    before_df = staged_table.read()
    assert_rows_equal(staged_table.replace(before_df.where("id > 1")), [(2,), (3,)])
    assert before_df.count() == 3


def test_query_resolves_staged_tables_without_modifying_session_catalog(
    spark, tmp_path
):
    StagedTable(spark, f"{tmp_path}/numbers").replace(spark.range(4))
    sql = "WITH odd AS (SELECT * FROM Numbers WHERE id % 2 = 1) SELECT id, '{x}' FROM odd ORDER BY id DESC;"
    assert query_tables(spark, str(tmp_path), sql).collect() == [(3, "{x}"), (1, "{x}")]
    assert not spark.catalog.tableExists("numbers")
    with pytest.raises(ValueError):
        query_tables(spark, str(tmp_path), "SELECT * FROM letters")


def test_file_names_resembling_percent_encoding_do_not_collide(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    names = ["goods%41_08.csv", "goodsA_08.csv", "100% é_08.csv"]
    for name in names:
        (tmp_path / "raw" / name).write_text("n,day,o,h,l,c,v\n1,2011-05-01,1,1,1,1,1")
    quotes_df = markets.load_quotes(spark, f"{tmp_path}/raw", f"{tmp_path}/table")
    assert_rows_equal(
        quotes_df.select("file_name", "series"),
        [(name, name.partition("_")[0]) for name in names],
    )


def test_text_file_encoding_round_trip_is_lossless(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    texts = {-1: "\ufeff b\r\n\n😀 ", 20: "ab\n"}
    for doc_id, text in texts.items():
        (tmp_path / "raw" / f"{doc_id}.txt").write_bytes(text.encode())
    corpus.encode_text_files(spark, f"{tmp_path}/raw", f"{tmp_path}/corpus")
    expected = [
        (-1, 8, [5, 2, 4, 1, 0, 0, 6, 2], texts[-1]),
        (20, 3, [3, 4, 0], texts[20]),
    ]
    assert_rows_equal(corpus.decode_text_files(spark, f"{tmp_path}/corpus"), expected)


def test_calendars_load_by_directory_and_suffix_and_overwrite_table(spark, tmp_path):
    csv_text = 'id,date,free,price,adjusted,min,max\n7,2022-01-31,t,"$1,200.005",n/a,2,-1\n8,2022-02-30,x,,,,\n'
    for name in ("07/a_calendar.csv.gz", "07/a_listings.csv.gz"):
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(gzip.compress(csv_text.encode()))
    for _ in range(2):
        df = rentals.load_calendars(spark, f"{tmp_path}/raw", f"{tmp_path}/table")
    assert_rows_equal(
        df,
        [
            ("07", 7, date(2022, 1, 31), True, Decimal("1200.01"), None, 2, None),
            ("07", 8, *[None] * 6),
        ],
    )


def test_load_quotes_keeps_last_duplicate_and_inverts_only_prices(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [
        "n,day,o,h,l,c,v",
        "1,2011-05-01 00:00:00+01:00,9,9,9,9,9",
        "2,2011-05-01,0,4,2,Inf,0",
        "3,junk,1,1,1,1,1",
    ]
    (tmp_path / "raw" / "abcusd_08.csv").write_text("\n".join(lines))
    quotes_df = markets.load_quotes(spark, f"{tmp_path}/raw", f"{tmp_path}/table")
    assert_rows_equal(
        quotes_df,
        [("abcusd_08.csv", date(2011, 5, 1), "abcusd", True, None, 0.5, 0.25, None, 0)],
    )


def test_reviews_are_staged_only_once(spark, tmp_path, caplog):
    dump_path = tmp_path / "dump.json.gz"
    for review_id in (1, 2):
        line = json.dumps(
            {"review_id": review_id, "date_added": "Wed Nov 30 22:42:17 -0800 2016"}
        )
        dump_path.write_bytes(gzip.compress(line.encode()))
        staged_df = activity.stage_reviews(spark, str(dump_path), f"{tmp_path}/table")
    assert_rows_equal(
        staged_df,
        [
            (
                1,
                *[None] * 4,
                datetime(2016, 12, 1, 1, 42, 17),
                date(2016, 12, 1),
                "Thursday",
            )
        ],
    )
    assert "exists already" in caplog.text


def test_prepare_catalog_reviews_is_idempotent(spark, tmp_path):
    data_dir = get_input_data_dir("sf0.001")
    for name in ("recipes", "reviews"):
        files.write_csv(read_table(spark, data_dir, name), f"{tmp_path}/{name}")
    for _ in range(2):
        joined_df = catalog.prepare_catalog_reviews(
            spark, f"{tmp_path}/recipes", f"{tmp_path}/reviews", f"{tmp_path}/out"
        )
    _, expected = run_sql(
        data_dir,
        f"SELECT {', '.join(joined_df.columns)} FROM recipes JOIN reviews USING (recipe_id)",
    )
    assert_rows_equal(joined_df, expected)


def test_duplicate_edge_keeps_last_attributes(spark, tmp_path):
    (tmp_path / "edges.csv").write_text(
        'g;n;from;to;line;color\n1;1;"a;x";b;4;red\n1;2;b;"a;x";;blue\n1;3;b;b;1;red\n'
    )
    assert_rows_equal(
        transit.load_edge_lists(spark, str(tmp_path)),
        [(1, "a;x", "b", None, "blue", 2)],
    )


def test_links_resolve_nodes_by_index(spark, tmp_path):
    nodes = [{"name": "b", "value": 2, "colour": "red"}, {"name": "a", "value": 5}]
    links = [
        {"source": 1, "target": 0, "value": 3},
        {"source": 0, "target": 9, "value": 1},
    ]
    (tmp_path / "12.json").write_text(
        json.dumps({"nodes": nodes, "links": links}, indent=2)
    )
    edges_df = transit.load_node_link_graphs(spark, str(tmp_path))
    assert_rows_equal(edges_df, [(12, "a", "b", 5, 2, 3), (12, "b", None, 2, None, 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
