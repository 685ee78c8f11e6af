"""Reusable DuckDB SQL fragments shared by the job queries."""


def parse_decimal_sql(expr: str, data_type: str = "DOUBLE") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({expr} AS {data_type}) END"


def money(expr: str, data_type: str = "DOUBLE") -> str:
    return parse_decimal_sql(f"translate({expr}, '$,', '')", data_type)


def iso_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_ride_time_sql(expr: str) -> str:
    pattern = r"\d\d?:\d\d?:\d\d?,\d\d?-\d\d?-\d{4}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%H:%M:%S,%d-%m-%Y') END"


def added_at(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}[5:], '[A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}')
        THEN make_timestamp(epoch_us(try_strptime({expr}[5:], '%b %d %H:%M:%S %z %Y'))) - INTERVAL 5 HOUR END"""


def histogram_sql(subquery: str, keys: str, value_col: str, n_bins: int) -> str:
    return f"""WITH ranges AS (
        SELECT {keys}, list({value_col}) AS xs, min({value_col}) AS low, (max({value_col}) - low) / {n_bins} AS width,
               unnest(range({n_bins}))::INT AS bin
        FROM ({subquery}) GROUP BY {keys} HAVING width > 0)
    SELECT {keys}, bin, low + bin * width AS lower_edge,
           len([x FOR x IN xs IF x >= low + bin * width AND (x < low + (bin + 1) * width OR bin = {n_bins - 1})]) AS n,
           n / (len(xs) * width) AS density
    FROM ranges"""
