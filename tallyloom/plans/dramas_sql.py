"""The drama preparation jobs in DuckDB SQL."""

from tallyloom.plans.sql_fragments import finite_or_null_sql

CAST_SALARY_TIERS = """WITH persons AS (
    SELECT person_id, max(popularity) AS popularity FROM (SELECT unnest(people, recursive := true) FROM dramas)
    WHERE person_id IS NOT NULL AND isfinite(popularity) GROUP BY 1),
cuts AS (SELECT *, median(popularity) OVER () AS p50, quantile_cont(popularity, 0.75) OVER () AS p75 FROM persons)
SELECT person_id, popularity,
       CASE WHEN popularity > 0 AND popularity <= p50 THEN 'Low'
            WHEN popularity > p50 AND popularity <= p75 THEN 'Medium'
            WHEN popularity > p75 AND popularity <= 100 THEN 'High' END AS tier,
       popularity * CASE tier WHEN 'Low' THEN 30e6 WHEN 'Medium' THEN 100e6 ELSE 150e6 END AS salary
FROM cuts"""


def _forward_backward_fill_sql(value: str) -> str:
    return f"""coalesce(
        last_value({finite_or_null_sql(value)} IGNORE NULLS) OVER (ORDER BY drama_id),
        last_value({finite_or_null_sql(value)} IGNORE NULLS) OVER (ORDER BY drama_id DESC))"""


DRAMA_PREPARE = f"""WITH payrolls AS (
    SELECT drama_id, coalesce(sum(salary), 0) AS payroll
    FROM (SELECT drama_id, trim(unnest(string_split(cast_ids, ',')), ' ') AS entry FROM dramas)
    LEFT JOIN ({CAST_SALARY_TIERS}) ON entry = person_id::VARCHAR GROUP BY 1),
filled AS (
    SELECT drama_id, {_forward_backward_fill_sql("payroll * number_of_episodes")} AS production_cost,
           {_forward_backward_fill_sql("popularity")} AS popularity, if({_forward_backward_fill_sql("average_rating")} > 7.7, 1, 0) AS target
    FROM dramas LEFT JOIN payrolls USING (drama_id) WHERE keywords IS NOT NULL)
SELECT *, CASE [production_cost >= avg(production_cost) OVER (), popularity >= avg(popularity) OVER ()]
              WHEN [true, true] THEN 1 WHEN [false, true] THEN 2 WHEN [false, false] THEN 3 ELSE 4 END AS quadrant
FROM filled"""

DRAMA_KEYWORD_INDICATORS = """
SELECT DISTINCT drama_id, keyword, (dense_rank() OVER (ORDER BY keyword) - 1)::INT AS keyword_no
FROM (SELECT drama_id, trim(unnest(string_split(keywords, ',')), ' ') AS keyword FROM dramas)
WHERE keyword NOT IN ('', 'miniseries', 'home country', 'remake')"""
