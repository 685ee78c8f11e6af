"""Deduplication, null filling, null profiling and JSON flattening."""

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from tallyloom.execution import as_table, session_setting
from tallyloom.functions.numbers import finite_or_null, is_finite


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_fn: Callable[..., Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(F.struct(*value_cols), order).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null, NaN or infinite."""
    for name in columns:
        df = df.where(is_finite(name))
    return df


def fill_nulls_across_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each null with the nearest non-null value to its right in ``columns``, falling back to its left."""
    return df.withColumns(
        {
            name: F.coalesce(*columns[i:], *reversed(columns[:i]))
            for i, name in enumerate(columns)
        }
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column in one pass, returning ``column_name, n_rows, n_columns, n_nulls``. NaN counts as null."""

    def count_nulls(name: str, data_type: str) -> Column:
        value = df[name]
        return F.count_if(
            value.isNull() | F.isnan(value)
            if data_type in ("float", "double")
            else value.isNull()
        )

    null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*[count_nulls(*column) for column in df.dtypes])
    )
    return (
        df.agg(F.count("*").alias("n_rows"), null_counts.alias("counts"))
        .select("n_rows", F.explode("counts").alias("column_name", "n_nulls"))
        .select(
            "column_name",
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            "n_nulls",
        )
    )


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def _cast_json_value(variant: Column, data_type: DataType) -> Column:
    """Cast a JSON value strictly, returning null on a type mismatch: "2" is not a number, and 2.5 is not an integer."""
    variant_type = F.schema_of_variant(variant)
    value = variant.try_cast(data_type)
    if isinstance(data_type, StringType | BooleanType):
        return F.when(variant_type == data_type.simpleString().upper(), value)
    number = finite_or_null(variant.try_cast("double"))
    is_valid = (
        number == F.rint(number)
        if isinstance(data_type, IntegralType)
        else number.isNotNull()
    )
    return F.when(~variant_type.isin("STRING", "BOOLEAN") & is_valid, value)


def flatten_json(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Replace a JSON string column with ``is_parsed`` and one column per leaf field of ``schema``.

    Columns are named by their path, joined with underscores. Input that is not exactly one JSON object
    yields null for every field. For duplicate keys the last value is used; Spark only supports this through a
    session config, so the result is materialized while that config is enabled.
    """
    # The parser ignores trailing content, so detect it by checking that a sentinel parses right after the value.
    sentinel = uuid.uuid5(uuid.NAMESPACE_OID, schema).hex
    parsed = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{sentinel}"]')))
    is_object = F.col(json_col).rlike(r"\A\s*\{") & (
        F.try_variant_get("_json", "$[1]", "string") == sentinel
    )
    leaf_fields = {
        "_".join(path): (path, data_type)
        for path, data_type in _iter_leaf_fields(StructType.fromDDL(schema))
    }

    def extract_field(path: tuple[str, ...]) -> Column:
        json_path = "".join(f"['{key}']" for key in path)
        return F.when(
            F.col("is_parsed"),
            F.try_variant_get("_json", f"$[0]{json_path}", "variant"),
        )

    with session_setting(
        df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return as_table(
            df.withColumn("_json", parsed)
            .withColumn("is_parsed", F.coalesce(is_object, F.lit(False)))
            .withColumns(
                {name: extract_field(path) for name, (path, _) in leaf_fields.items()}
            )
            .withColumns(
                {
                    name: _cast_json_value(F.col(name), data_type)
                    for name, (_, data_type) in leaf_fields.items()
                }
            )
            .drop(json_col, "_json")
        )
