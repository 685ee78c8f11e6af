"""The rental calendar jobs in DuckDB SQL."""

from tallyloom.plans.sql_fragments import iso_date, money, parse_decimal_sql

_NIGHTS_CTE = f"""nights AS (
    SELECT state_code, {iso_date("calendar_date")} AS stay_date, {money("price")} AS price FROM listing_calendar)"""

CALENDAR_DAILY_PRICE = f"""WITH {_NIGHTS_CTE},
filled AS (SELECT *, coalesce(price, avg(price) OVER (PARTITION BY state_code)) AS filled_price FROM nights)
SELECT state_code, stay_date, count(*) AS n_rows, count(*) - count(price) AS n_imputed, avg(filled_price) AS avg_price
FROM filled WHERE stay_date IS NOT NULL GROUP BY ALL"""

PRICE_AUTOCORRELATION = f"""WITH {_NIGHTS_CTE},
daily AS (
    SELECT row_number() OVER (ORDER BY stay_date) AS position, avg(price) AS price
    FROM nights WHERE stay_date IS NOT NULL GROUP BY stay_date HAVING avg(price) <> 0),
pairs AS (
    SELECT b.position - a.position AS lag_n, a.price AS earlier, b.price AS later
    FROM daily a JOIN daily b ON b.position - a.position BETWEEN 1 AND 25)
SELECT lag_n::INT AS lag_n, count(later) AS n_pairs,
       CASE WHEN min(earlier) < max(earlier) AND min(later) < max(later) THEN corr(earlier, later) END AS correlation
FROM range(1, 26) lags(lag_n) LEFT JOIN pairs USING (lag_n) GROUP BY 1"""

CALENDAR_DESCRIBE = f"""WITH measures AS (
    SELECT state_code, unnest(['price', 'minimum_nights', 'maximum_nights']) AS measure,
           unnest([{money("price")}, {parse_decimal_sql("minimum_nights")}, {parse_decimal_sql("maximum_nights")}]) AS x
    FROM listing_calendar)
SELECT state_code, measure, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM measures GROUP BY ALL"""
