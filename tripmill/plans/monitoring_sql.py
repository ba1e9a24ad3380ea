"""DuckDB reference queries for ``plans.monitoring``."""

from tripmill.plans.shared_sql import (
    EVENTS_CTES,
    JOB_STATE_COLUMNS_SQL,
    STORED_CTES,
    percentile,
    statement,
)

JOB_SNAPSHOTS = statement(
    f"""
    SELECT job_id, source_name, execution_mode, {JOB_STATE_COLUMNS_SQL}, created_at, started_at, finished_at, updated_at
    FROM snapshots""",
    EVENTS_CTES,
)

JOB_COUNTER_RECONCILIATION = statement(
    """
    SELECT *, rows_stored - rows_processed AS difference,
        CASE WHEN job_id NOT IN (SELECT job_id FROM ingestion_jobs) THEN 'unregistered'
             WHEN status IN ('queued', 'processing') THEN 'unfinished'
             WHEN rows_stored != rows_processed THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM (SELECT job_id, coalesce(status, 'queued') AS status, coalesce(rows_processed, 0) AS rows_processed,
              (SELECT count(*) FROM trips WHERE ingestion_job_id = ids.job_id) AS rows_stored
          FROM ids LEFT JOIN latest USING (job_id))""",
    EVENTS_CTES,
    """ids AS (
        SELECT job_id FROM ingestion_jobs UNION SELECT job_id FROM reports UNION SELECT ingestion_job_id FROM trips)""",
)

LOAD_THROUGHPUT_DAILY = statement(
    """
    SELECT created_at::DATE AS load_date, execution_mode, count(*) AS job_count, count(seconds) AS jobs_completed,
        count(*) FILTER (status = 'failed') AS jobs_failed, sum(s.rows_total)::BIGINT AS rows_total,
        sum(s.rows_processed)::BIGINT AS rows_processed, sum(s.rows_failed)::BIGINT AS rows_failed,
        avg(seconds) AS mean_seconds,
        sum(s.rows_processed) FILTER (status = 'completed') / nullif(sum(seconds) / 60, 0) AS rows_per_minute
    FROM (SELECT *, if(status = 'completed', greatest(epoch_us(finished_at) - epoch_us(created_at), 0) / 1e6, NULL)
              AS seconds FROM snapshots) s
    GROUP BY 1, 2""",
    EVENTS_CTES,
)

REPEATED_FILE_REPORT = statement(
    """
    SELECT file_hash, arg_min(job_id, place) AS first_job_id, count(*) AS upload_count,
        count(DISTINCT original_filename) AS name_count, max(created_at) AS last_uploaded_at,
        (sum(rows_total) FILTER (place > 1))::BIGINT AS rows_reread,
        (sum(rows_processed) FILTER (place > 1))::BIGINT AS rows_gained
    FROM (SELECT *, row_number() OVER (PARTITION BY file_hash ORDER BY created_at, job_id) AS place FROM snapshots)
    GROUP BY file_hash HAVING count(*) > 1""",
    EVENTS_CTES,
)

BATCH_LATENCY_PERCENTILES = statement(
    f"""
    SELECT event_ts::DATE AS batch_date, count(*) AS batch_count, {percentile("micros", 50)} AS p50_micros,
        {percentile("micros", 95)} AS p95_micros, {percentile("micros", 99)} AS p99_micros, max(micros) AS max_micros
    FROM (SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY job_id ORDER BY event_no) AS micros
          FROM history)
    WHERE event = 'progress' AND micros >= 0 GROUP BY 1""",
    EVENTS_CTES,
)

JOB_EVENT_SEQUENCE_AUDIT = statement(
    "SELECT * FROM (SELECT job_id, event_no, unnest(broken) AS violation FROM rules) WHERE violation IS NOT NULL",
    EVENTS_CTES,
    """rules AS (
        SELECT job_id, event_no, [
            if(row_number() OVER w = 1 AND status != 'queued', 'no_queued', NULL),
            if(event_no NOT IN (SELECT event_no FROM history), 'after_final', NULL),
            if(status = 'completed' AND lag(status) OVER w = 'queued', 'skipped_processing', NULL),
            if(rows_total < lag(rows_total) OVER w OR rows_processed < lag(rows_processed) OVER w
                OR rows_failed < lag(rows_failed) OVER w, 'counter_fell', NULL),
            if(event_ts < lag(event_ts) OVER w, 'time_went_back', NULL)] AS broken
        FROM reports WINDOW w AS (PARTITION BY job_id ORDER BY event_no))""",
)

STORE_GROWTH_DAILY = statement(
    """
    SELECT load_date, count(*) AS trips_added, count(DISTINCT ingestion_job_id) AS job_count,
        (sum(count(*)) OVER (ORDER BY load_date))::BIGINT AS trips_total, count(DISTINCT week_start) AS weeks_touched,
        count(DISTINCT week_start) FILTER (opened < load_date) AS weeks_reopened
    FROM (SELECT *, created_at::DATE AS load_date, min(created_at::DATE) OVER (PARTITION BY week_start) AS opened
          FROM stored)
    GROUP BY load_date""",
    STORED_CTES,
)

LATE_ARRIVAL_PROFILE = statement(
    f"""
    SELECT datasource, count(*) AS trip_count,
        {percentile("delay", 50)} AS p50_lag, {percentile("delay", 90)} AS p90_lag,
        {percentile("delay", 99)} AS p99_lag, count(*) FILTER (created_at >= week_start + 7) AS after_week_end
    FROM (SELECT *, (epoch_us(created_at) - epoch_us(trip_ts)) / 1e6 AS delay FROM stored) GROUP BY datasource""",
    STORED_CTES,
)

DATASOURCE_OUTAGES = statement(
    """
    SELECT datasource, day_date + 1 AS first_silent_day, lead(day_date) OVER w - 1 AS last_silent_day,
        lead(day_date) OVER w - day_date - 1 AS silent_days,
        count(*) AS trips_before, lead(count(*)) OVER w AS trips_after
    FROM stored GROUP BY datasource, day_date WINDOW w AS (PARTITION BY datasource ORDER BY day_date)
    QUALIFY silent_days > 0""",
    STORED_CTES,
)

DAILY_VOLUME_ANOMALIES = statement(
    """
    SELECT *, CASE WHEN trip_count > 2 * baseline + 5 THEN 'spike'
        WHEN baseline > 2 * trip_count + 5 THEN 'drop' END AS kind
    FROM (SELECT region, day_date, coalesce(n, 0) AS trip_count, baseline
          FROM baselines LEFT JOIN daily USING (region, day_date))
    WHERE kind IS NOT NULL""",
    STORED_CTES,
    "daily AS (SELECT region, day_date, count(*) AS n FROM stored GROUP BY ALL)",
    """baselines AS (
        SELECT region, d.day_date, median(n) AS baseline
        FROM (SELECT DISTINCT day_date FROM daily) d JOIN daily e ON d.day_date - e.day_date IN (7, 14, 21, 28)
        GROUP BY ALL HAVING count(*) = 4)""",
)
