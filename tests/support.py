"""Shared test helpers for comparing results and writing small or dirty input tables."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.schemas import NUTRIENTS

# Table name -> (non-nullable columns, column to skew, whether to add duplicate rows).
# The skewed column's first truthy value is assigned to about a third of the rows.
DIRTY_DATA_CONFIG = {
    "trips": (
        ["trip_id", "driver_id", "pickup_loc_id", "dropoff_loc_id"],
        "driver_id",
        False,
    ),
    "trip_feed": (["feed_index"], "driver", False),
    "drivers": (["driver_id", "given_name", "last_name"], None, False),
    "locations": (["location_id", "loc_name"], None, False),
    "listing_calendar": (["listing_id", "state_code", "file_name"], "state_code", True),
    "quotes": (["file_name", "line_no"], None, False),
    "recipes": (["recipe_id"], "publisher", False),
    "reviews": (["review_id", "recipe_id"], "user_id", True),
    "venues": (["venue_id"], "city", False),
    "dramas": (["drama_id"], "cast_ids", False),
    "transit_links": (["network_id", "row_no"], "color", False),
    "leaf_images": (["image_id", "file_name"], None, False),
    "events": (["event_id"], "user_id", True),
    "documents": (["doc_id"], "text", False),
    "embeddings": (["vec_id"], "embedding", False),
    "pages": (["page_id"], None, False),
    "benchmark": (["item_id"], None, False),
}


def get_input_data_dir(scale_factor: str) -> str:
    """Return the input data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting nulls, NaNs, infinities, duplicates and key skew per ``DIRTY_DATA_CONFIG``."""
    rng = np.random.default_rng(0)
    for table_name, (
        non_nullable,
        skew_col,
        add_duplicates,
    ) in DIRTY_DATA_CONFIG.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        columns = table.to_pydict()
        if skew_col:
            hot_value = next(value for value in columns[skew_col] if value)
            columns[skew_col] = [
                hot_value if rng.random() < 1 / 3 else value
                for value in columns[skew_col]
            ]
        for field in table.schema:
            dirty_values = (
                [None, math.nan, math.inf] if field.type == pa.float64() else [None]
            )
            for i in np.flatnonzero(
                rng.random(len(table)) < (0 if field.name in non_nullable else 0.02)
            ):
                columns[field.name][i] = dirty_values[i % len(dirty_values)]
        table = pa.table(columns, table.schema)
        duplicate_idx = (
            rng.integers(len(table) // 20, size=len(table) // 10)
            if add_duplicates
            else np.arange(0)
        )
        pq.write_table(
            table.take(rng.permutation([*range(len(table)), *duplicate_idx])),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def write_table(
    data_dir: Path, table_name: str, schema: str, rows: Iterable[Sequence]
) -> str:
    """Write an input table as Parquet and return the data directory to pass to a job."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), data_dir / f"{table_name}.parquet"
    )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [*map(_sort_key, value)]
    if isinstance(value, float):
        return (
            (2, 0) if math.isnan(value) else (1, float(f"{value + math.pi * 1e-7:.7g}"))
        )
    return (0, 0) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a job's result is non-empty and has the same columns and rows as the reference query."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_rows_equal(result_df, expected_rows)


def load_recipes_with_finite_nutrients(data_dir: str) -> pd.DataFrame:
    """Load the category and nutrients of recipes whose nutrients are all finite, indexed by recipe ID."""
    recipes = pd.read_parquet(
        f"{data_dir}/recipes.parquet", columns=["recipe_id", "category", *NUTRIENTS]
    )
    return (
        recipes[np.isfinite(recipes[list(NUTRIENTS)]).all(axis=1)]
        .set_index("recipe_id")
        .sort_index()
    )


def assert_lasso_optimality(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, alpha: float
) -> None:
    """Assert the lasso KKT conditions: |cov(feature, residual)| <= alpha, with equality for non-zero weights."""
    residual = y - x @ weights
    subgradient = x.T @ (residual - residual.mean()) / len(y) / alpha
    assert np.abs(subgradient).max() <= 1 + 1e-5
    assert np.allclose(
        subgradient[weights != 0], np.sign(weights[weights != 0]), atol=1e-5
    )
