"""DuckDB reference queries for ``plans.mobility``."""

from tripmill.plans.shared_sql import STORED_CTES, metres, statement

_ORIGIN_DISTANCE = metres("a.origin", "b.origin")
_DESTINATION_DISTANCE = metres("a.destination", "b.destination")

# Label each node with the smallest node in its connected component. The edge list links(a, b) must be symmetric.
_COMPONENT_ROOTS_CTE = """
reached(node, root) AS (SELECT a, a FROM links UNION SELECT b, root FROM reached JOIN links ON a = node WHERE root < b),
roots AS (SELECT node, min(root) AS root FROM reached GROUP BY node)"""

CELL_FLOW_HEATMAP = statement(
    """
    SELECT cell_length, cell, time_bucket, count(*) FILTER (cell = a) AS departures,
        count(*) FILTER (cell = b) AS arrivals,
        count(*) FILTER (a = b) AS internal_trips, arrivals - departures AS net_inflow
    FROM (SELECT *, unnest(list_distinct([a, b])) AS cell FROM layers) GROUP BY 1, 2, 3""",
    STORED_CTES,
    """layers AS (
        SELECT cell_length, time_bucket, left(origin_geohash, cell_length) AS a,
            left(destination_geohash, cell_length) AS b
        FROM placed, (VALUES (4), (5), (6)) v(cell_length))""",
)

COMMUTE_PAIRS = statement(
    """
    SELECT region, home_cell, work_cell, sum(there)::BIGINT AS outbound_trips, sum(back)::BIGINT AS return_trips,
        (sum(least(there, back)) FILTER (there + back > 0))::BIGINT AS matched_trips,
        count(there + back) AS matched_days
    FROM outbound FULL JOIN returns USING (region, home_cell, work_cell, day_date)
    WHERE home_cell != work_cell GROUP BY ALL HAVING matched_days > 0""",
    STORED_CTES,
    """outbound AS (
        SELECT region, origin_geohash AS home_cell, destination_geohash AS work_cell, day_date, count(*) AS there
        FROM placed WHERE time_bucket = 'morning' GROUP BY ALL)""",
    """returns AS (
        SELECT region, destination_geohash AS home_cell, origin_geohash AS work_cell, day_date, count(*) AS back
        FROM placed WHERE time_bucket IN ('afternoon', 'evening') GROUP BY ALL)""",
)

HOTSPOT_AREAS = statement(
    """
    SELECT cell, end_count, root AS area_id, count(*) OVER (PARTITION BY root) AS area_cells,
        (sum(end_count) OVER (PARTITION BY root))::BIGINT AS area_ends
    FROM busy JOIN roots ON node = cell""",
    STORED_CTES,
    """busy AS MATERIALIZED (
        SELECT cell, count(*) AS end_count,
            least(floor(min(lon) * 4096 / 45), 16383) AS x, least(floor(min(lat) * 8192 / 45), 16383) AS y
        FROM (SELECT origin_geohash AS cell, origin_lon AS lon, origin_lat AS lat FROM placed
              UNION ALL SELECT destination_geohash, destination_lon, destination_lat FROM placed)
        GROUP BY cell QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ())""",
    """links AS MATERIALIZED (
        SELECT p.cell AS a, q.cell AS b FROM busy p, busy q
        WHERE abs(p.y - q.y) <= 1 AND abs(p.x - q.x) IN (0, 1, 32767))""",
    _COMPONENT_ROOTS_CTE,
)

MISLABELLED_REGIONS = statement(
    """
    SELECT trip_id, region, a.owner AS suggested_region, a.share AS owner_share
    FROM placed JOIN owners a ON a.area = origin_geohash[:4] JOIN owners b ON b.area = destination_geohash[:4]
    WHERE a.owner = b.owner AND region != a.owner""",
    STORED_CTES,
    """owners AS (
        SELECT area, owner, n / sum(n) OVER (PARTITION BY area) AS share
        FROM (SELECT origin_geohash[:4] AS area, region AS owner, count(*) AS n FROM placed GROUP BY ALL)
        QUALIFY share > 0.5)""",
)

PEAK_HOUR_BY_REGION = statement(
    """
    SELECT region, week_start, first(trip_ts ORDER BY n DESC, trip_ts) AS peak_start, max(n) AS peak_trips,
        count(*) AS trip_count
    FROM (SELECT *, count(*) OVER (PARTITION BY region ORDER BY trip_ts
              RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS n FROM stored)
    GROUP BY region, week_start""",
    STORED_CTES,
)

CROSS_SOURCE_DUPLICATES = statement(
    f"""
    SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, abs(date_diff('second', a.trip_ts, b.trip_ts)) AS seconds_apart,
        {_ORIGIN_DISTANCE} AS origin_metres, {_DESTINATION_DISTANCE} AS destination_metres
    FROM placed a JOIN placed b ON a.region = b.region AND a.trip_id < b.trip_id AND a.datasource != b.datasource
        AND b.trip_ts BETWEEN a.trip_ts - INTERVAL 60 SECONDS AND a.trip_ts + INTERVAL 60 SECONDS
    WHERE origin_metres <= 100 AND destination_metres <= 100""",
    STORED_CTES,
)

SIMILAR_TRIP_CLUSTERS = statement(
    "SELECT node AS trip_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size FROM roots",
    STORED_CTES,
    f"""links AS MATERIALIZED (
        SELECT a.trip_id AS a, b.trip_id AS b
        FROM placed a JOIN placed b ON a.region = b.region AND a.trip_id != b.trip_id
            AND b.trip_ts BETWEEN a.trip_ts - INTERVAL 900 SECONDS AND a.trip_ts + INTERVAL 900 SECONDS
        WHERE {_ORIGIN_DISTANCE} <= 500 AND {_DESTINATION_DISTANCE} <= 500)""",
    _COMPONENT_ROOTS_CTE,
)

NEAREST_SIMILAR_TRIP = statement(
    f"""
    SELECT a.trip_id, b.trip_id AS match_trip_id, {_ORIGIN_DISTANCE} + {_DESTINATION_DISTANCE} AS gap_metres
    FROM placed a JOIN placed b USING (region, day_date, time_bucket)
    WHERE a.trip_id != b.trip_id AND gap_metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.trip_id ORDER BY gap_metres, b.trip_id) = 1""",
    STORED_CTES,
)
