"""The event log jobs in DuckDB SQL."""

_SEQUENCED_EVENTS_CTE = """placed AS (
    SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS position
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)"""

EVENT_NTH_OCCURRENCE = f"""WITH {_SEQUENCED_EVENTS_CTE},
counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, event_type ORDER BY position)::INT AS occurrence FROM placed),
means AS (
    SELECT event_type, occurrence, count(*) AS n_users, avg(position) AS mean_position,
           mean_position - lag(mean_position) OVER (PARTITION BY event_type ORDER BY occurrence) AS gap
    FROM counted WHERE occurrence <= 7 GROUP BY 1, 2)
SELECT * EXCLUDE (gap), avg(gap) OVER (PARTITION BY event_type) AS mean_gap FROM means"""

EVENT_WAITING_TIME = f"""WITH {_SEQUENCED_EVENTS_CTE},
hits AS (
    SELECT position - lag(position, 1, 0) OVER (PARTITION BY user_id ORDER BY position) AS wait
    FROM placed WHERE event_type = 'purchase')
SELECT wait, count(*) AS n_hits, n_hits / sum(n_hits) OVER () AS share,
       sum(n_hits) OVER (ORDER BY wait) / sum(n_hits) OVER () AS cumulative_share
FROM hits GROUP BY wait"""

EVENT_VALUE_BANDS = """
SELECT event_id, value,
       list_position([value BETWEEN centre - 3 AND centre + 3 FOR centre IN
           [12.5, 17.25, 21.5, 26.75, 31.5, 36.25, 41, 50.5, 45.75, 55.25, 60, 64.75, 69.5]], true) AS band_no,
       'AGFEDCBGAFEDC'[band_no] AS label
FROM events"""
