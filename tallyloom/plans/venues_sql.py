"""DuckDB SQL implementations of the venue jobs."""

CHECKINS_CTE = r"""checkins AS (
    SELECT venue_id, coalesce(city, '') AS city, try_strptime(trim(entry, ' '), '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT venue_id, city, unnest(string_split(checkins, ',')) AS entry FROM venues)
    WHERE regexp_full_match(entry, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *'))"""

CHECKINS_DAILY = f"""WITH {CHECKINS_CTE},
counted AS (SELECT city, moment::DATE AS day, count(*) AS n FROM checkins WHERE moment > '2014-01-01' GROUP BY ALL),
days AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted GROUP BY city)
SELECT city, day, coalesce(n, 0) AS n_checkins FROM days LEFT JOIN counted USING (city, day)"""

VENUE_ANNUALIZED_RATE = f"""WITH {CHECKINS_CTE},
rates AS (
    SELECT city, count(*) / ((DATE '2023-03-01' - min(moment)::DATE) / 365) AS rate
    FROM checkins WHERE moment < '2023-03-01' GROUP BY venue_id, city)
SELECT city, count(*) AS n_venues, median(rate) AS median_rate, median(rate) / (SELECT median(rate) FROM rates) AS ratio
FROM rates GROUP BY city"""

VENUES_IN_AREAS = """WITH rings AS (SELECT location_id, unnest(boundary) AS ring FROM locations),
sound AS (
    SELECT location_id FROM rings GROUP BY 1
    HAVING bool_and(coalesce(
        ring[1] = ring[-1] AND len([p FOR p IN ring IF isfinite(p.x) AND isfinite(p.y)]) = len(ring), false))),
edges AS (SELECT location_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings JOIN sound USING (location_id)),
inside AS (
    SELECT venue_id, location_id
    FROM venues v JOIN edges ON v.y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    WHERE isfinite(v.x) GROUP BY ALL
    HAVING count(*) FILTER ((a.y > v.y) <> (b.y > v.y) AND v.x < a.x + (v.y - a.y) * (b.x - a.x) / (b.y - a.y)) % 2 = 1
       AND NOT bool_or((b.x - a.x) * (v.y - a.y) = (b.y - a.y) * (v.x - a.x)
                       AND v.x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)))
SELECT venue_id, location_id, loc_name, province FROM inside JOIN locations USING (location_id)"""

CHAIN_OUTLETS_PER_CAPITA = f"""WITH counted AS (
    SELECT location_id, count(*) FILTER (regexp_matches(venue_name, '(?s)^[Pp]el.*ibun')) AS n_pellibun,
           count(*) FILTER (regexp_matches(venue_name, '(?s)^[Oo]r.*avel')) AS n_orkavel
    FROM ({VENUES_IN_AREAS}) JOIN venues USING (venue_id) WHERE province = 'Capital District' GROUP BY 1)
SELECT location_id, loc_name, n_pellibun, n_orkavel,
       CASE WHEN population > 0 THEN (n_pellibun + n_orkavel) / population END AS per_capita,
       row_number() OVER (ORDER BY per_capita NULLS LAST, location_id)::INT AS rank
FROM counted JOIN locations USING (location_id) WHERE n_pellibun + n_orkavel > 0"""

VENUES_STAGE_FLAT = """WITH parsed AS (SELECT *, TRY_CAST(details AS JSON) AS d FROM venues)
SELECT venue_id, venue_name, city, coalesce(json_type(d) = 'OBJECT', false) AS is_parsed,
       TRY_CAST(d->>'$.stars' AS DOUBLE) AS stars, TRY_CAST(d->>'$.is_open' AS INT) AS is_open,
       d->>'$.attributes.wifi' AS attributes_wifi,
       TRY_CAST(d->>'$.attributes.price_range' AS INT) AS attributes_price_range,
       d->>'$.attributes.note' AS attributes_note,
       TRY_CAST(d->>'$.attributes.parking.lot' AS BOOLEAN) AS attributes_parking_lot,
       TRY_CAST(d->>'$.attributes.parking.street' AS BOOLEAN) AS attributes_parking_street,
       d->>'$.hours.monday' AS hours_monday, d->>'$.hours.tuesday' AS hours_tuesday,
       d->>'$.hours.wednesday' AS hours_wednesday, d->>'$.hours.thursday' AS hours_thursday,
       d->>'$.hours.friday' AS hours_friday, d->>'$.hours.saturday' AS hours_saturday,
       d->>'$.hours.sunday' AS hours_sunday
FROM parsed"""
