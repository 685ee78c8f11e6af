"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated once per row, regardless of later filters.

    Predicate pushdown inlines a projected expression into each filter, including the null checks that Spark
    infers from joins. A filter on a generator's output cannot be pushed below the generator.
    """
    return F.explode(F.array(expr))


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal. The entries are sent as one JSON string, which avoids a JVM call per entry."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))
