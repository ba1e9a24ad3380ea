"""DuckDB batch queries that compute the final results of ``plans.streams``."""

from tripmill.plans.shared_sql import (
    AVERAGE_REQUESTS_CTES,
    EVENTS_CTES,
    GROUP,
    BBOX_PREDICATE,
    DATE_RANGE_PREDICATE,
    MESSAGES_CTES,
    RAW_TRIPS_CTES,
    JOB_STATE_COLUMNS_SQL,
    STORED_CTES,
    UPLOADS_CTES,
    statement,
)

MESSAGE_STREAM_INGEST = statement(
    "SELECT row_hash, region, origin_wkt, destination_wkt, trip_ts, datasource, week_start FROM fresh",
    MESSAGES_CTES,
)

STREAM_DAILY_GROUPS = statement(
    f"SELECT {GROUP}, week_start, day_date, count(*) AS trip_count FROM firsts GROUP BY ALL",
    MESSAGES_CTES,
)

STREAM_BOX_WEEKLY_COUNTS = statement(
    f"""
    SELECT request_id, week_start, count(*) AS trip_count
    FROM asked, firsts WHERE filter_type = 'bounding_box' AND {BBOX_PREDICATE} AND {DATE_RANGE_PREDICATE} GROUP BY ALL""",
    MESSAGES_CTES,
    AVERAGE_REQUESTS_CTES,
)

STREAM_FAILURE_RATE_WINDOWS = statement(
    """
    SELECT time_bucket(INTERVAL 15 MINUTES, received_at) - quarters * INTERVAL 15 MINUTES AS window_start,
        count(*) AS message_count, count(*) FILTER (NOT is_valid) AS failed_count,
        failed_count / message_count AS failure_rate, failed_count >= 3 AND 5 * failed_count > message_count AS alert
    FROM judged, range(4) v(quarters) GROUP BY 1""",
    MESSAGES_CTES,
)

STREAM_REGION_BOARD = statement(
    """
    SELECT region, row_number() OVER (ORDER BY count(*) DESC, region) AS region_rank, count(*) AS trip_count,
        count(*) / count(DISTINCT week_start) AS average_trips_per_week, max(trip_ts) AS latest_trip_ts,
        first(datasource ORDER BY trip_ts DESC, datasource) AS latest_datasource
    FROM (SELECT region, week_start, trip_ts, datasource FROM stored
          UNION ALL SELECT region, week_start, trip_ts, datasource FROM fresh)
    GROUP BY region""",
    STORED_CTES,
    MESSAGES_CTES,
)

STREAM_EVENT_ARCHIVE = statement(
    f"""
    SELECT event_no, job_id IS NOT NULL AS readable, job_id, event, {JOB_STATE_COLUMNS_SQL}, event_ts
    FROM decoded LEFT JOIN reports USING (event_no)""",
    EVENTS_CTES,
)

STREAM_JOB_TABLE_UPSERT = statement(
    f"SELECT job_id, event_no, {JOB_STATE_COLUMNS_SQL}, event_ts AS updated_at FROM latest",
    EVENTS_CTES,
)

JOB_STATUS_FEED = statement(
    f"""
    SELECT s.job_id, 0::BIGINT AS seq, 'snapshot' AS event, coalesce(status, 'queued') AS status,
        coalesce(rows_total, 0) AS rows_total, coalesce(rows_processed, 0) AS rows_processed,
        coalesce(rows_failed, 0) AS rows_failed, error_message
    FROM seen s LEFT JOIN history ON event_no = seen_no
    UNION ALL
    SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY event_no), event, {JOB_STATE_COLUMNS_SQL}
    FROM history JOIN seen USING (job_id) WHERE seen_no IS NULL OR event_no > seen_no""",
    EVENTS_CTES,
    """seen AS (
        SELECT job_id, max(event_no) FILTER (event_ts <= created_at + INTERVAL 3 SECONDS) AS seen_no
        FROM ingestion_jobs LEFT JOIN history USING (job_id) GROUP BY job_id)""",
)

STREAM_SILENT_JOBS = statement(
    """
    SELECT job_id, event_no, event_ts AS silent_from,
        (epoch_us(coalesce(next_ts, newest)) - epoch_us(event_ts)) / 1e6 AS silent_seconds,
        next_ts IS NULL AS still_open
    FROM (SELECT *, lead(event_ts) OVER (PARTITION BY job_id ORDER BY event_no) AS next_ts FROM history),
        (SELECT max(event_ts) AS newest FROM reports)
    WHERE status = 'processing' AND silent_seconds > 15""",
    EVENTS_CTES,
)

INVALID_MESSAGES = statement(
    "SELECT row_no AS message_id FROM judged WHERE NOT is_valid", MESSAGES_CTES
)

# Arrival order decides which job a duplicate trip is attributed to, so these queries cover only the deterministic part.

NEW_TRIPS_IN_FILES = statement(
    """
    SELECT row_hash, region, datasource, trip_ts, week_start, list(job_id) AS holders
    FROM valid ANTI JOIN trips USING (row_hash) GROUP BY ALL""",
    UPLOADS_CTES,
)

ANNOUNCED_JOBS_AND_TOTAL = statement(
    """
    SELECT job_id, count(*) AS rows_total, count(*) FILTER (NOT is_valid) AS rows_failed,
        count(DISTINCT row_hash) AS unseen_trips
    FROM judged LEFT JOIN (FROM valid ANTI JOIN trips USING (row_hash)) USING (job_id, row_no)
    WHERE job_id IN (SELECT job_id FROM reports WHERE status = 'queued')
    GROUP BY ROLLUP (job_id) ORDER BY job_id NULLS LAST""",
    RAW_TRIPS_CTES,
    EVENTS_CTES,
)
