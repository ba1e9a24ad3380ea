"""DuckDB reference queries for the exact results that ``plans.estimates`` approximates."""

from tripmill.plans.shared_sql import (
    AVERAGE_REQUESTS_CTES,
    GROUP,
    BBOX_PREDICATE,
    DATE_RANGE_PREDICATE,
    RAW_TRIPS_CTES,
    STORED_CTES,
    metres,
    statement,
)

DISTINCT_ROUTES = statement(
    """
    SELECT region, week_start, count(*) AS trip_count, count(DISTINCT (origin_geohash, destination_geohash)) AS routes
    FROM placed GROUP BY ROLLUP (region, week_start) HAVING count(*) > 0""",
    STORED_CTES,
)

TRIP_LENGTHS = statement(
    f"SELECT region, time_bucket, list({metres('origin', 'destination')}) AS metres FROM placed GROUP BY ALL",
    STORED_CTES,
)

APPROX_HEAVY_GROUPS = statement(
    f"""
    SELECT {GROUP}, count(*) AS trip_estimate
    FROM placed GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM placed)""",
    STORED_CTES,
)


def _trips_in_resized_boxes(buffer_cells: int) -> str:
    return statement(
        f"""
        SELECT request_id, count(trip_id) AS trip_count
        FROM resized LEFT JOIN placed ON {BBOX_PREDICATE} AND {DATE_RANGE_PREDICATE} GROUP BY request_id""",
        STORED_CTES,
        AVERAGE_REQUESTS_CTES,
        f"""resized AS (
            SELECT * REPLACE (min_lon - 0.011 * {buffer_cells} AS min_lon, max_lon + 0.011 * {buffer_cells} AS max_lon,
                min_lat - 0.0055 * {buffer_cells} AS min_lat, max_lat + 0.0055 * {buffer_cells} AS max_lat)
            FROM asked WHERE filter_type = 'bounding_box')""",
    )


TRIPS_IN_SHRUNK_BOXES = _trips_in_resized_boxes(-1)

TRIPS_IN_GROWN_BOXES = _trips_in_resized_boxes(1)

STORED_FINGERPRINTS = statement(
    "SELECT row_hash, count(*) AS row_count, row_hash IN (SELECT row_hash FROM trips) AS stored FROM valid GROUP BY 1",
    RAW_TRIPS_CTES,
)
