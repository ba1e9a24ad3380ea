"""DuckDB reference queries for ``plans.loads``."""

from tripmill.plans.shared_sql import (
    COORDINATE_COLUMNS_SQL,
    EVENTS_CTES,
    RAW_TRIPS_CTES,
    STORED_CTES,
    statement,
)

BULK_LOAD_TRIPS = statement(
    """
    SELECT row_hash, region, origin_wkt, destination_wkt, trip_ts, datasource, job_id AS ingestion_job_id,
        origin_geohash, destination_geohash, time_bucket, week_start, day_date
    FROM fresh""",
    RAW_TRIPS_CTES,
)

RESUME_INTERRUPTED_LOADS = statement(
    """
    SELECT job_id, status AS previous_status, count(*) AS rows_total, count(*) FILTER (NOT is_valid) AS rows_failed,
        any_value(kept) AS rows_kept, coalesce(any_value(added), 0) AS rows_added,
        rows_kept + rows_added AS rows_processed
    FROM judged JOIN interrupted USING (job_id) LEFT JOIN additions USING (job_id)
    GROUP BY job_id, status""",
    RAW_TRIPS_CTES,
    EVENTS_CTES,
    """interrupted AS (
        SELECT job_id, status, (SELECT count(*) FROM trips WHERE ingestion_job_id = job_id) AS kept
        FROM latest WHERE status IN ('processing', 'failed'))""",
    """additions AS (
        SELECT job_id, count(*) AS added FROM (
            SELECT first(job_id ORDER BY received_at, job_id) AS job_id
            FROM valid SEMI JOIN interrupted USING (job_id) ANTI JOIN trips USING (row_hash) GROUP BY row_hash)
        GROUP BY job_id)""",
)

INGEST_PROGRESS_EVENTS = statement(
    """
    SELECT DISTINCT job_id, 0::BIGINT AS seq, 'queued' AS event, 'queued' AS status,
        0::BIGINT AS rows_total, 0::BIGINT AS rows_processed, 0::BIGINT AS rows_failed FROM running
    UNION ALL SELECT DISTINCT job_id, 1, 'processing', 'processing', 0, 0, 0 FROM running
    UNION ALL SELECT job_id, 1 + good // 500, 'progress', 'processing', seen, added, seen - good
        FROM running WHERE is_valid AND good % 500 = 0
    UNION ALL SELECT job_id, 2 + max(good) // 500, 'completed', 'completed', max(seen), max(added), max(seen - good)
        FROM running GROUP BY job_id""",
    RAW_TRIPS_CTES,
    """running AS (
        SELECT job_id, is_valid, count(*) OVER w AS seen, count(*) FILTER (is_valid) OVER w AS good,
            count(row_hash) OVER w AS added
        FROM judged LEFT JOIN fresh USING (job_id, row_no) WINDOW w AS (PARTITION BY job_id ORDER BY row_no))""",
)

STAGED_DATABASE_MERGE = statement(
    """
    SELECT week_start, count(*) FILTER (kind = 'before') AS rows_before,
        count(*) FILTER (kind = 'staged') AS rows_staged,
        count(*) FILTER (kind = 'inserted') AS rows_inserted, rows_before + rows_inserted AS rows_after
    FROM (SELECT week_start, 'before' AS kind FROM stored
          UNION ALL SELECT week_start, 'staged' FROM valid
          UNION ALL SELECT week_start, 'inserted' FROM fresh)
    GROUP BY week_start""",
    STORED_CTES,
    RAW_TRIPS_CTES,
)

QUARANTINE_FAILED_ROWS = statement(
    """
    SELECT job_id, row_no, ['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource'][i] AS failed_field,
        faults[i] AS reason, [region, origin_coord, destination_coord, datetime, datasource][i] AS raw_value,
        list_count(faults) AS failed_field_count
    FROM (SELECT *, list_position([f IS NOT NULL FOR f IN faults], true) AS i FROM judged WHERE NOT is_valid)""",
    RAW_TRIPS_CTES,
)

NORMALIZE_TRIP_ROWS = statement(
    f"""
    SELECT job_id, row_no, region, {COORDINATE_COLUMNS_SQL}, origin_wkt, destination_wkt, trip_ts, datasource, row_hash
    FROM valid""",
    RAW_TRIPS_CTES,
)

DUPLICATE_BREAKDOWN = statement(
    """
    SELECT job_id, count(*) AS rows_total, count(*) FILTER (class IS NULL) AS rows_failed,
        count(*) FILTER (class = 'stored') AS already_stored, count(*) FILTER (class = 'in job') AS repeated_in_job,
        count(*) FILTER (class = 'across') AS repeated_across_jobs, count(*) FILTER (class = 'new') AS rows_new
    FROM incoming LEFT JOIN classes USING (job_id, row_no) GROUP BY job_id""",
    RAW_TRIPS_CTES,
    """classes AS (
        SELECT job_id, row_no, CASE
            WHEN row_hash IN (SELECT row_hash FROM trips) THEN 'stored'
            WHEN row_number() OVER (PARTITION BY row_hash, job_id ORDER BY received_at, row_no) > 1 THEN 'in job'
            WHEN row_number() OVER (PARTITION BY row_hash ORDER BY received_at, job_id, row_no) > 1 THEN 'across'
            ELSE 'new' END AS class
        FROM valid)""",
)

DATASOURCE_QUALITY_REPORT = statement(
    """
    SELECT CASE WHEN datasource_fault IS NULL THEN s END AS datasource, count(*) AS rows_total,
        count(*) FILTER (NOT is_valid) AS rows_failed, count(region_fault) AS bad_region,
        count(origin_coord_fault) AS bad_origin, count(destination_coord_fault) AS bad_destination,
        count(datetime_fault) AS bad_datetime, rows_failed / rows_total AS failure_rate,
        count(DISTINCT job_id) FILTER (NOT is_valid) AS jobs_affected
    FROM judged GROUP BY 1""",
    RAW_TRIPS_CTES,
)

OVERLAPPING_LOADS = statement(
    """
    SELECT a.job_id AS job_a, b.job_id AS job_b, a.size AS trips_a, b.size AS trips_b, count(*) AS shared_trips,
        count(*) / least(a.size, b.size) AS containment
    FROM held a JOIN held b ON a.row_hash = b.row_hash AND a.job_id < b.job_id GROUP BY 1, 2, 3, 4""",
    RAW_TRIPS_CTES,
    """held AS (
        SELECT *, count(*) OVER (PARTITION BY job_id) AS size FROM (SELECT DISTINCT job_id, row_hash FROM valid))""",
)
