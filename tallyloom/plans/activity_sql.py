"""DuckDB SQL equivalents of the activity jobs."""

from tallyloom.plans.sql_fragments import added_at
from tallyloom.plans.venues_sql import CHECKINS_CTE

_RECENT_CTE = f"""recent AS (
    SELECT *, ({added_at("date_added")})::DATE AS day, date_trunc('month', day)::DATE AS month
    FROM reviews WHERE day >= '2014-01-01')"""


def _gap_filled_counts_sql(table: str, unit: str) -> str:
    return f"""(
        SELECT {unit}, coalesce(n, 0) AS n
        FROM (SELECT unnest(generate_series(min({unit}), max({unit}), INTERVAL 1 {unit}))::DATE AS {unit} FROM {table})
        LEFT JOIN (SELECT {unit}, count(*) AS n FROM {table} GROUP BY 1) USING ({unit}))"""


ACTIVITY_SEASONAL_PROFILE = f"""WITH {_RECENT_CTE}, made AS (FROM recent WHERE is_made = 1)
SELECT 'month' AS cycle, month(month)::INT AS slot, count(*) AS n_periods, avg(n) AS mean_count
FROM {_gap_filled_counts_sql("made", "month")} GROUP BY 2
UNION ALL SELECT 'weekday', isodow(day)::INT, count(*), avg(n) FROM {_gap_filled_counts_sql("made", "day")} GROUP BY 2"""

ACTIVITY_PEAK_DAYS = f"""WITH {_RECENT_CTE},
peaks AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, day)::INT AS rank, day, count(*) AS n_made
    FROM recent WHERE is_made = 1 GROUP BY day QUALIFY rank <= 10)
SELECT *, rank = min(rank) OVER (PARTITION BY year(day)) AS is_year_peak FROM peaks"""

ACTIVITY_MONTHLY_GAPS = f"""WITH {_RECENT_CTE}
SELECT month, count(*) FILTER (has_video = 'true') AS n_video, count(*) FILTER (has_video = 'false') AS n_no_video,
       n_no_video - n_video AS video_gap, count(*) FILTER (is_made = 1) AS n_made,
       count(*) FILTER (is_made = 0) AS n_not_made, n_not_made - n_made AS made_gap
FROM recent LEFT JOIN recipes USING (recipe_id) GROUP BY month"""

ACTIVITY_PER_USER = f"""WITH {_RECENT_CTE},
users AS (SELECT count(*) AS n_made FROM recent WHERE is_made = 1 AND user_id IS NOT NULL GROUP BY user_id)
SELECT n_made, count(*) AS n_users, (SELECT avg(n_made) FROM users) AS mean_per_user FROM users GROUP BY n_made"""

POPULAR_TITLES_BY_YEAR = f"""WITH {_RECENT_CTE}
SELECT title, count(*) FILTER (year(day) = 2014) AS n_2014, count(*) FILTER (year(day) = 2015) AS n_2015,
       count(*) FILTER (year(day) = 2016) AS n_2016, count(*) FILTER (year(day) = 2017) AS n_2017, count(*) AS total,
       row_number() OVER (ORDER BY count(*) DESC, title) <= 5 AS is_top5
FROM recent JOIN recipes USING (recipe_id) WHERE title IS NOT NULL GROUP BY title"""

KEYWORD_TREND_ALIGNMENT = f"""WITH {_RECENT_CTE}, {CHECKINS_CTE},
made AS (FROM recent WHERE is_made = 1),
romantic AS (FROM recent WHERE review_text ILIKE '%romantic%'),
visits AS (SELECT date_trunc('month', moment)::DATE AS month FROM checkins WHERE moment > '2014-01-01')
SELECT month, a.n AS n_made, b.n AS n_romantic, c.n AS n_checkins
FROM {_gap_filled_counts_sql("made", "month")} a
FULL JOIN {_gap_filled_counts_sql("romantic", "month")} b USING (month)
FULL JOIN {_gap_filled_counts_sql("visits", "month")} c USING (month)"""

STAGED_TABLES_REPORT = f"""WITH dated AS (
    SELECT coalesce(publisher, '') AS publisher, {added_at("date_added")} AS added_at,
           date_trunc('month', added_at)::DATE AS month, is_made, rating
    FROM reviews LEFT JOIN recipes USING (recipe_id) WHERE year(added_at) >= 2014),
months AS (
    SELECT publisher, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY 1)
SELECT publisher, month, count(added_at) AS n_rows, count(DISTINCT added_at) FILTER (is_made = 1) AS n_made_moments,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM months LEFT JOIN dated USING (publisher, month) GROUP BY 1, 2"""

STAGED_MONTHS_REPLACE = f"""WITH staged AS (
    SELECT review_id, user_id, recipe_id, rating, is_made, {added_at("date_added")} AS added_at,
           date_trunc('month', added_at)::DATE AS added_month
    FROM reviews),
delivery AS (SELECT DISTINCT * FROM staged WHERE year(added_at) = 2017 AND rating BETWEEN 1 AND 5),
corrected AS (FROM staged ANTI JOIN delivery USING (added_month) UNION ALL FROM delivery)
SELECT corrected.*, title, publisher FROM corrected LEFT JOIN recipes USING (recipe_id)"""

STAGED_ROWS_UPSERT = f"""WITH staged AS (
    SELECT review_id, user_id, recipe_id, rating, is_made, {added_at("date_added")} AS added_at,
           date_trunc('month', added_at)::DATE AS added_month
    FROM reviews),
repeated AS (SELECT review_id FROM staged WHERE year(added_at) = 2017 GROUP BY 1 HAVING count(*) > 1),
settled AS (
    FROM staged SEMI JOIN repeated USING (review_id)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY added_at DESC, rating DESC, is_made DESC, user_id DESC, recipe_id DESC) = 1)
FROM (FROM staged ANTI JOIN repeated USING (review_id) UNION ALL FROM settled)
WHERE user_id IS NOT NULL OR year(added_at) IS DISTINCT FROM 2017"""
