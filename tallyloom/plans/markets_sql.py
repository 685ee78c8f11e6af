"""The market series jobs in DuckDB SQL."""

from tallyloom.plans.sql_fragments import histogram_sql, iso_date

_DATED_QUOTES_CTE = f"""dated AS (
    SELECT *, {iso_date("quote_date[:10]")} AS quote_day FROM quotes
    WHERE quote_day IS NOT NULL AND isfinite(close_price))"""

QUOTES_SERIES_CHANGES = f"""WITH {_DATED_QUOTES_CTE},
series AS (
    SELECT file_name, quote_day, arg_max(close_price, line_no) AS close_price
    FROM dated WHERE close_price > 0 AND file_name NOT LIKE 'rate%' GROUP BY 1, 2)
SELECT *, close_price - lag(close_price) OVER days AS diff1,
       close_price - lag(close_price) OVER days - (lag(close_price) OVER days - lag(close_price, 2) OVER days) AS diff2,
       close_price / lag(close_price) OVER days - 1 AS simple_return,
       ln(close_price / lag(close_price) OVER days) AS log_return,
       avg(close_price) OVER days AS running_mean
FROM series WINDOW days AS (PARTITION BY file_name ORDER BY quote_day)"""

_RETURNS_SQL = f"""
SELECT file_name, CASE WHEN quote_day < '2020-01-01' THEN 'before' ELSE 'after' END AS period, log_return
FROM ({QUOTES_SERIES_CHANGES}) WHERE quote_day BETWEEN '2018-02-03' AND '2022-10-01' AND log_return IS NOT NULL"""

QUOTES_RETURN_HISTOGRAM = histogram_sql(
    _RETURNS_SQL, "file_name, period", "log_return", 100
)

QUOTES_CARRY_RETURN = f"""WITH {_DATED_QUOTES_CTE},
months AS (SELECT unnest(generate_series(DATE '2008-01-01', DATE '2022-10-01', INTERVAL 1 MONTH))::DATE AS month),
rates AS (
    SELECT file_name, month, arg_max(close_price, (quote_day, line_no)) AS rate
    FROM dated JOIN months ON date_trunc('month', quote_day) <= month
    WHERE file_name LIKE 'rate%' AND quote_day BETWEEN '2008-01-01' AND '2022-10-01' GROUP BY ALL)
SELECT y.file_name, month, y.rate AS yield_rate, f.rate AS funding_rate,
       CASE WHEN y.rate > -100 AND f.rate <> -100 THEN ln(1 + y.rate / 100) / (1 + f.rate / 100) END AS carry
FROM rates y JOIN rates f USING (month) WHERE f.file_name = 'ratehome_08_to_22.csv' AND y.file_name <> f.file_name"""
