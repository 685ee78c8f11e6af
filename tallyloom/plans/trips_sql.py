"""The trip jobs in DuckDB SQL."""

from tallyloom.plans.sql_fragments import parse_ride_time_sql


def _strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _capitalize_sql(expr: str) -> str:
    return f"(upper({expr}[1]) || lower({expr}[2:]))"


def _title_case_sql(expr: str) -> str:
    return rf"array_to_string([{_capitalize_sql('run')} FOR run IN regexp_extract_all({expr}, '\pL+|\PL+')], '')"


_PARSED_TIME_COLUMNS = f"{parse_ride_time_sql('pickup_datetime')} AS pickup_time, {parse_ride_time_sql('dropoff_datetime')} AS dropoff_time"
_TIMED_TRIPS_CTE = f"timed AS (SELECT *, {_PARSED_TIME_COLUMNS} FROM trips)"
_RIDE_COLUMNS = "pickup_time, dropoff_time, passenger_count, pickup_loc_id, dropoff_loc_id, trip_distance, fare_amount"

RESOLVED_FEED_CTE = f"""{_TIMED_TRIPS_CTE},
places AS (SELECT lower({_strip_sql("loc_name")}) AS name, min(location_id) AS id FROM locations GROUP BY 1),
people AS (
    SELECT lower({_strip_sql("last_name || ', ' || given_name")}) AS name, min(driver_id) AS id FROM drivers GROUP BY 1),
parsed AS (SELECT *, {_PARSED_TIME_COLUMNS}, {_strip_sql("driver")} AS full_name FROM trip_feed),
valid AS (
    SELECT parsed.*, a.id AS pickup_loc_id, b.id AS dropoff_loc_id, people.id AS driver_id
    FROM parsed
    JOIN places a ON a.name = lower({_strip_sql("pickup_loc_name")})
    JOIN places b ON b.name = lower({_strip_sql("dropoff_loc_name")})
    LEFT JOIN people ON people.name = lower(full_name)
    WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND passenger_count IS NOT NULL
      AND isfinite(trip_distance) AND isfinite(fare_amount)
      AND len(string_split(full_name, ', ')) = 2 AND NOT list_contains(string_split(full_name, ', '), '')),
added AS (
    SELECT feed_index, lower(full_name) AS driver, {_RIDE_COLUMNS}
    FROM valid ANTI JOIN timed USING (driver_id, {_RIDE_COLUMNS})
    QUALIFY row_number() OVER (PARTITION BY lower(full_name), {_RIDE_COLUMNS} ORDER BY feed_index) = 1)"""

TRIPS_INGEST = f"""WITH {RESOLVED_FEED_CTE},
numbered AS (
    SELECT feed_index, (SELECT coalesce(max(trip_id), 0) FROM trips) + rank() OVER (ORDER BY feed_index) AS trip_id
    FROM added)
SELECT feed_index,
       CASE WHEN trip_id IS NOT NULL THEN 'added'
            WHEN feed_index IN (SELECT feed_index FROM valid) THEN 'duplicate' ELSE 'invalid' END AS status,
       trip_id
FROM trip_feed LEFT JOIN numbered USING (feed_index)"""

DRIVERS_UPSERT = f"""WITH {RESOLVED_FEED_CTE},
unseen AS (
    SELECT min(feed_index) AS first_seen, string_split(arg_min(full_name, feed_index), ', ') AS parts
    FROM valid WHERE driver_id IS NULL GROUP BY lower(full_name))
SELECT *, false AS is_new FROM drivers
UNION ALL
SELECT (SELECT coalesce(max(driver_id), 0) FROM drivers) + rank() OVER (ORDER BY first_seen),
       {_title_case_sql("parts[2]")}, {_title_case_sql("parts[1]")}, true
FROM unseen"""

TRIPS_DELETE = "SELECT * FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM trips WHERE fare_amount <= 0)"

TRIPS_SEARCH = f"""WITH {_TIMED_TRIPS_CTE}, shown AS (SELECT trip_id, driver_id, {_RIDE_COLUMNS} FROM timed)
SELECT 'driver' AS search_name, rank() OVER (ORDER BY trip_id) AS position, *
FROM shown WHERE driver_id = (SELECT min(driver_id) FROM trips)
UNION ALL
SELECT 'fare', rank() OVER (ORDER BY fare_amount, trip_id), * FROM shown WHERE fare_amount BETWEEN 100 AND 250
UNION ALL
SELECT 'long_shared', rank() OVER (ORDER BY passenger_count, trip_distance, trip_id), *
FROM shown WHERE passenger_count BETWEEN 2 AND 4 AND trip_distance >= 10000 AND NOT isnan(trip_distance)
UNION ALL
SELECT 'new_year', rank() OVER (ORDER BY pickup_time, dropoff_time, trip_id), *
FROM shown WHERE pickup_time >= '2022-12-30 18:00:00' AND dropoff_time <= '2023-01-02 06:00:00'"""

TRIPS_EXPORT = f"""
SELECT trip_id, {_capitalize_sql("last_name")} AS driver_lastname, {_capitalize_sql("given_name")} AS driver_givenname,
       pickup_datetime, dropoff_datetime, passenger_count, a.loc_name AS pickup_loc_name,
       b.loc_name AS dropoff_loc_name, trip_distance, fare_amount
FROM trips
LEFT JOIN drivers USING (driver_id)
LEFT JOIN locations a ON a.location_id = pickup_loc_id
LEFT JOIN locations b ON b.location_id = dropoff_loc_id"""

TRIPS_WEEKDAY_STATS = f"""WITH {_TIMED_TRIPS_CTE},
labelled AS (
    SELECT 'trip' AS stat, 'all' AS group_key, pickup_time, fare_amount FROM timed
    UNION ALL SELECT 'passenger', passenger_count::VARCHAR, pickup_time, fare_amount FROM timed
    UNION ALL SELECT 'driver', {_capitalize_sql("last_name")} || ', ' || {_capitalize_sql("given_name")},
                     pickup_time, fare_amount
              FROM timed JOIN drivers USING (driver_id)),
daily AS (
    SELECT stat, group_key, pickup_time::DATE AS day, count(fare_amount) AS n
    FROM labelled WHERE pickup_time IS NOT NULL AND group_key IS NOT NULL GROUP BY ALL)
SELECT stat, group_key, dayname(day) AS weekday, count(*) AS n_dates, avg(n) AS avg_trips FROM daily GROUP BY ALL"""

TRIPS_TOP_DRIVERS = f"""
SELECT weekday, row_number() OVER (PARTITION BY weekday ORDER BY avg_trips DESC, group_key)::INT AS rank,
       group_key AS driver, avg_trips
FROM ({TRIPS_WEEKDAY_STATS}) WHERE stat = 'driver' QUALIFY rank <= 5"""

TRIPS_OD_MATRIX = f"""WITH {_TIMED_TRIPS_CTE},
periods AS (
    SELECT 'all' AS period, * FROM timed WHERE pickup_time IS NOT NULL
    UNION ALL SELECT 'december', * FROM timed
              WHERE pickup_time >= '2022-12-01' AND dropoff_time <= '2022-12-31 23:59:59'
    UNION ALL SELECT 'from_2023', * FROM timed WHERE pickup_time >= '2023-01-01')
SELECT period, b.loc_name AS dropoff_loc_name, a.loc_name AS pickup_loc_name, count(*) AS n_trips,
       count(*) / count(DISTINCT pickup_time::DATE) AS avg_daily_trips
FROM periods JOIN locations a ON a.location_id = pickup_loc_id JOIN locations b ON b.location_id = dropoff_loc_id
GROUP BY ALL"""
