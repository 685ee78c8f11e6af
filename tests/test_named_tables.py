"""Test the contents of catalog tables and the search index, and that writes and queries touch minimal data."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.operators.text.postings import lookup_postings
from tallyloom.plans import activity
from tallyloom.sources.named_tables import BucketLayout, NamedTable
from tallyloom.sources.tables import StagedTable, query_tables
from tests.support import assert_rows_equal, write_table

SALES_SCHEMA = "sale_id bigint, item_id bigint, month date"
JAN, FEB, MAR, APR = (date(2020, month, 1) for month in range(1, 5))
SALES_ROWS = [
    (sale_id, sale_id % 37, [JAN, FEB, MAR, None][sale_id % 4])
    for sale_id in [*range(200), 0]
]


@pytest.fixture
def sales(spark, table, tmp_path):
    named_table = NamedTable(spark, "sales")
    named_table.replace(
        table(SALES_ROWS, SALES_SCHEMA),
        BucketLayout("item_id", 4, "month"),
        f"{tmp_path}/my sales",
    )
    return named_table


@pytest.fixture
def items(spark, table, tmp_path):
    named_table = NamedTable(spark, "default.items")
    rows = [(item_id, -item_id) for item_id in range(30)]
    named_table.replace(
        table(rows, "item_id bigint, price bigint"),
        BucketLayout("item_id", 4),
        f"{tmp_path}/items",
    )
    return named_table


def get_files_by_month(named_table):
    return dict(
        named_table.read()
        .groupBy("month")
        .agg(F.sort_array(F.collect_set("_metadata.file_path")))
        .collect()
    )


def get_final_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_bucketed_tables_join_without_shuffle(sales, items, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (sales.layout(), items.layout()) == (
        BucketLayout("item_id", 4, "month"),
        BucketLayout("item_id", 4),
    )
    joined_df = sales.join(items)
    assert_rows_equal(
        joined_df,
        [
            (item_id, sale_id, month, -item_id)
            for sale_id, item_id, month in SALES_ROWS
            if item_id < 30
        ],
    )
    assert "SortMergeJoin" in get_final_plan(
        joined_df
    ) and "Exchange" not in get_final_plan(joined_df)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_hot_keys_bypass_bucketed_join(
    table, tmp_path, sales, items, configure, max_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = SALES_ROWS + [(-1, 7, JAN)] * 200 + [(-2, None, FEB)] * 200
    sales.replace(table(rows, SALES_SCHEMA), sales.layout(), str(tmp_path))
    joined_df = sales.join(items, "left", max_broadcast)
    assert_rows_equal(
        joined_df,
        [
            (item_id, sale_id, month, -item_id if item_id in range(30) else None)
            for sale_id, item_id, month in rows
        ],
    )
    assert ("Exchange hashpartitioning" in get_final_plan(joined_df)) == (
        max_broadcast == 0
    )


def test_partition_overwrite_replaces_only_months_in_batch(
    spark, table, tmp_path, sales
):
    files_before = get_files_by_month(sales)
    existing_paths = set(tmp_path.rglob("*.parquet"))
    batch_rows = [(1, 1, FEB), (1, 1, FEB), (900, 2, APR)]
    batch_path = f"{write_table(tmp_path, 'delivery', SALES_SCHEMA, [*batch_rows, (901, 3, None)])}/delivery.parquet"
    for _ in range(2):
        assert_rows_equal(
            activity.overwrite_month_partitions(spark, "sales", batch_path),
            [(FEB, 2), (APR, 1)],
        )
    assert sales.replace_partitions(table([], SALES_SCHEMA)) == []
    assert_rows_equal(
        spark.sql("SELECT * FROM sales"),
        [row for row in SALES_ROWS if row[2] != FEB] + batch_rows,
    )
    assert all(
        get_files_by_month(sales)[month] == files_before[month]
        for month in (JAN, MAR, None)
    )
    assert all(map(Path.exists, existing_paths))
    assert not [
        table_info.name
        for table_info in spark.catalog.listTables()
        if table_info.name.startswith("sales_")
    ]


def test_failed_write_leaves_table_unchanged(sales):
    with pytest.raises(Exception, match="made-up failure"):
        sales.replace_partitions(
            sales.read().withColumn("sale_id", F.raise_error(F.lit("made-up failure")))
        )
    assert_rows_equal(sales.read(), SALES_ROWS)


def test_upserts_and_deletes_rewrite_only_affected_partitions(table, sales):
    files_before = get_files_by_month(sales)
    sales.upsert(table([(0, 5, None), (3, 6, JAN)], SALES_SCHEMA), ["sale_id"])
    sales.delete((F.col("month") == FEB) | (F.col("sale_id") == 7))
    unchanged_rows = [
        row for row in SALES_ROWS if row[0] not in (0, 3, 7) and row[2] != FEB
    ]
    assert_rows_equal(sales.read(), [*unchanged_rows, (0, 5, None), (3, 6, JAN)])
    assert get_files_by_month(sales)[MAR] == files_before[MAR]


def test_create_preserves_existing_table_and_replace_rejects_managed_table(
    spark, table, tmp_path, sales
):
    sales.create(table([], SALES_SCHEMA), sales.layout(), str(tmp_path))
    assert sales.read().count() == len(SALES_ROWS)
    spark.sql(f"CREATE DATABASE others LOCATION '{tmp_path}/others'")
    table(SALES_ROWS, SALES_SCHEMA).write.saveAsTable("others.managed")
    with pytest.raises(ValueError):
        NamedTable(spark, "others.managed").replace(
            table([], SALES_SCHEMA), sales.layout(), str(tmp_path)
        )
    assert spark.table("others.managed").count() == len(SALES_ROWS)


@pytest.mark.parametrize("ending", ["; -- it's done;", " -- a;\n;/* b */ ;\n", ""])
def test_query_allows_trailing_semicolons_and_comments(spark, table, tmp_path, ending):
    StagedTable(spark, f"{tmp_path}/one").replace(table([(1,)], "n int"))
    assert_rows_equal(
        query_tables(spark, str(tmp_path), f"SELECT n, '; -- ' FROM one{ending}"),
        [(1, "; -- ")],
    )
