"""The transit ego network, line projection and directed reachability jobs in DuckDB SQL."""

TRANSIT_EGO = """WITH edges AS (
    SELECT DISTINCT network_id, least(start_station, stop_station) AS a, greatest(start_station, stop_station) AS b
    FROM transit_links WHERE start_station <> stop_station),
circles AS (SELECT DISTINCT network_id, unnest([a, a, b, b]) AS center, unnest([a, b, a, b]) AS member FROM edges)
SELECT e.network_id, x.center, a AS station_a, b AS station_b
FROM edges e
JOIN circles x ON x.network_id = e.network_id AND x.member = a
JOIN circles y ON y.network_id = e.network_id AND y.member = b AND y.center = x.center"""

TRANSIT_LINE_PROJECTION = """WITH served AS (
    SELECT DISTINCT network_id, color, unnest([start_station, stop_station]) AS station, unnest([true, false]) AS starts
    FROM transit_links)
SELECT network_id, a.color AS color_a, b.color AS color_b, count(DISTINCT station) AS n_shared,
       count(DISTINCT station) FILTER (a.starts AND b.starts) AS n_shared_starts
FROM served a JOIN served b USING (network_id, station) WHERE a.color < b.color GROUP BY ALL"""

TRANSIT_DIRECTED_REACH = """WITH RECURSIVE arcs AS (
    SELECT DISTINCT network_id, start_station AS a, stop_station AS b FROM transit_links WHERE a <> b),
paths(network_id, origin, goal) AS (
    SELECT DISTINCT network_id, unnest([a, b]), unnest([a, b]) FROM arcs
    UNION SELECT network_id, origin, b FROM paths JOIN arcs USING (network_id) WHERE goal = a),
relations AS (
    SELECT network_id, station, other, bool_or(is_down) AS is_down, bool_or(NOT is_down) AS is_up
    FROM (SELECT network_id, unnest([origin, goal]) AS station, unnest([goal, origin]) AS other,
                 unnest([true, false]) AS is_down FROM paths)
    GROUP BY 1, 2, 3)
SELECT network_id, station,
       (SELECT count(*)::INT FROM arcs WHERE arcs.network_id = relations.network_id AND b = station) AS in_degree,
       (SELECT count(*)::INT FROM arcs WHERE arcs.network_id = relations.network_id AND a = station) AS out_degree,
       count(*) FILTER (is_down) - 1 AS n_downstream, count(*) FILTER (is_up) - 1 AS n_upstream,
       min(other) FILTER (is_down AND is_up) AS strong_component
FROM relations GROUP BY network_id, station"""
