"""Numeric parsing and cleaning. Malformed input yields null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column

DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a decimal string such as ``-12.50``. Returns null if it contains an exponent, spaces or words."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def money(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a currency string such as ``$1,234.00``."""
    return parse_decimal(F.replace(F.replace(text, F.lit("$")), F.lit(",")), data_type)


def whole_number(text: ColumnLike) -> Column:
    """Parse an unsigned integer of 1 to 18 digits, which always fits in a ``bigint``."""
    text = as_column(text)
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def zero_below(value: ColumnLike, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0."""
    value = as_column(value)
    return F.when(value < threshold, 0.0).otherwise(value)


def round_for_determinism(value: ColumnLike, decimals: int = 10) -> Column:
    """Round off floating-point noise that depends on the order in which partial sums are merged."""
    return F.round(value, decimals)
