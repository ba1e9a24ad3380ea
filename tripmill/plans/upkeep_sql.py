"""DuckDB queries that compute the results of ``plans.upkeep``."""

from tripmill.plans.shared_sql import (
    CANONICAL_POINTS,
    COORDINATE_COLUMNS_SQL,
    EVENTS_CTES,
    FINGERPRINT,
    GROUP,
    RAW_TRIPS_CTES,
    STORED_CTES,
    statement,
)

BACKFILL_DERIVED_COLUMNS = statement(
    f"""
    SELECT row_hash, {COORDINATE_COLUMNS_SQL}, origin_geohash, destination_geohash, time_bucket, week_start, day_date
    FROM stored""",
    STORED_CTES,
)

CANONICALIZE_STORED_TRIPS = statement(
    """
    SELECT trip_id, if(trip_id = kept_trip_id, 'rehashed', 'dropped') AS action, new_hash, kept_trip_id
    FROM (SELECT *, first(trip_id) OVER (PARTITION BY new_hash ORDER BY created_at, trip_id) AS kept_trip_id
          FROM hashed)
    WHERE trip_id != kept_trip_id OR new_hash != row_hash""",
    STORED_CTES,
    f"hashed AS (SELECT *, {CANONICAL_POINTS}, coalesce({FINGERPRINT}, row_hash) AS new_hash FROM stored_points)",
)

INCREMENTAL_DAILY_GROUPS = statement(
    f"""
    SELECT {GROUP}, week_start, day_date, count(*) FILTER (old) AS count_before, count(*) AS trip_count
    FROM (SELECT {GROUP}, week_start, day_date, true AS old FROM placed
          UNION ALL SELECT {GROUP}, week_start, day_date, false FROM fresh)
    GROUP BY ALL HAVING trip_count != count_before""",
    STORED_CTES,
    RAW_TRIPS_CTES,
)

DELETE_FAILED_JOBS = statement(
    """
    SELECT week_start, count(*) AS trips_before, count(job_id) AS trips_removed, count(DISTINCT job_id) AS jobs_removed,
        trips_before - trips_removed AS trips_after
    FROM stored LEFT JOIN (SELECT job_id FROM snapshots WHERE status = 'failed') ON job_id = ingestion_job_id
    GROUP BY week_start""",
    STORED_CTES,
    EVENTS_CTES,
)

# Expected contents of a compacted store. File counts are omitted because they can vary.
WEEK_CONTENTS = """
    SELECT date_trunc('week', trip_ts)::DATE AS week_start, count(*) AS trip_count,
        count(DISTINCT ingestion_job_id) AS job_count, min(row_hash) AS least_hash, max(row_hash) AS greatest_hash
    FROM trips GROUP BY 1"""
