"""DuckDB reference queries for ``plans.steps``."""

from tripmill.plans.shared_sql import (
    COORDINATE_COLUMNS_SQL,
    BBOX_PREDICATE,
    RAW_TRIPS_CTES,
    STORED_CTES,
    statement,
)

STRIPPED_FIELDS = statement(
    """
    SELECT job_id, row_no, r AS region, o_text AS origin_coord, d_text AS destination_coord, t_text AS datetime,
        s AS datasource
    FROM judged""",
    RAW_TRIPS_CTES,
)

PARSED_POINTS = statement(
    f"SELECT job_id, row_no, {COORDINATE_COLUMNS_SQL} FROM judged", RAW_TRIPS_CTES
)

PARSED_TIMES = statement("SELECT job_id, row_no, trip_ts FROM judged", RAW_TRIPS_CTES)

ROW_VERDICTS = statement(
    "SELECT job_id, row_no, is_valid, COLUMNS('_fault$') FROM judged", RAW_TRIPS_CTES
)

CANONICAL_POINTS = statement(
    "SELECT job_id, row_no, origin_wkt, destination_wkt FROM valid", RAW_TRIPS_CTES
)

ROW_FINGERPRINTS = statement(
    "SELECT job_id, row_no, row_hash FROM valid", RAW_TRIPS_CTES
)

FIRST_ROWS = statement(
    "SELECT row_hash, received_at, job_id, row_no FROM firsts", RAW_TRIPS_CTES
)

UNSEEN_ROWS = statement(
    "SELECT row_hash, received_at, job_id, row_no FROM fresh", RAW_TRIPS_CTES
)

EXPECTED_COUNTERS = statement(
    """
    SELECT job_id, count(*) AS rows_total, (SELECT count(*) FROM fresh f WHERE f.job_id = j.job_id) AS rows_processed,
        count(*) FILTER (NOT is_valid) AS rows_failed
    FROM judged j GROUP BY job_id""",
    RAW_TRIPS_CTES,
)

TRIP_CELLS = statement(
    "SELECT trip_id, origin_geohash, destination_geohash FROM stored", STORED_CTES
)

TRIP_CALENDAR = statement(
    "SELECT trip_id, time_bucket, week_start, day_date FROM stored", STORED_CTES
)

_TRIP_SELECT = "SELECT trip_id, region, trip_ts, datasource"

TRIPS_OF_REGION = f"{_TRIP_SELECT} FROM trips WHERE region = 'Veldmarrow'"

TRIPS_FROM_DATASOURCE = f"{_TRIP_SELECT} FROM trips WHERE datasource = 'kerb_hop'"

TRIPS_AT_TIME_OF_DAY = f"{_TRIP_SELECT} FROM trips WHERE hour(trip_ts) BETWEEN 6 AND 11"

TRIPS_BETWEEN_DATES = f"{_TRIP_SELECT} FROM trips WHERE trip_ts >= '2025-01-01' AND trip_ts < '2025-03-21'"

TRIPS_IN_BOX = statement(
    f"{_TRIP_SELECT} FROM placed, box WHERE {BBOX_PREDICATE}",
    STORED_CTES,
    "box(min_lon, min_lat, max_lon, max_lat) AS (SELECT 21.26e0, 47.87e0, 21.32e0, 47.92e0)",
)
