"""DuckDB reference queries for ``plans.files``."""

from tripmill.plans.shared_sql import (
    REQUIRED_COLUMNS,
    STORED_CTES,
    UPLOADS_CTES,
    statement,
)

REGISTER_UPLOADS = statement(
    """
    SELECT job_id, refusal, split_part(filename, '/', -1) AS original_filename,
        coalesce(nullif(source_name, ''), left(original_filename, -4)) AS source_name, mode AS execution_mode,
        sha256(csv_text) AS file_hash, 'queued' AS status
    FROM screened WHERE refusal IS NULL
    UNION ALL BY NAME SELECT job_id, refusal FROM screened WHERE refusal IS NOT NULL""",
    UPLOADS_CTES,
)

FILE_MANIFEST = statement(
    "SELECT job_id, sha256(csv_text) AS file_hash FROM screened WHERE refusal IS NULL",
    UPLOADS_CTES,
)

CSV_HEADER_REPORT = statement(
    f"""
    SELECT job_id, header_ok,
        coalesce(array_to_string([r FOR r IN {REQUIRED_COLUMNS} IF NOT list_contains(names, r)], ','), '')
            AS missing_names,
        len([n FOR n IN names IF NOT list_contains({REQUIRED_COLUMNS}, n)]) AS unexpected_count,
        len([r FOR r IN {REQUIRED_COLUMNS} IF len([n FOR n IN names IF n = r]) > 1]) AS repeated_count,
        greatest(len(lines) - 1, 0) AS data_rows
    FROM files""",
    UPLOADS_CTES,
)

CSV_SCAN_BY_HEADER = statement(
    "SELECT * EXCLUDE (row_no, received_at) FROM incoming", UPLOADS_CTES
)

INGEST_CSV_UPLOADS = statement(
    f"""
    SELECT job_id, if(header_ok, 'completed', 'failed') AS status,
        (SELECT count(*) FROM judged r WHERE r.job_id = f.job_id) AS rows_total,
        (SELECT count(*) FROM fresh r WHERE r.job_id = f.job_id) AS rows_processed,
        (SELECT count(*) FROM judged r WHERE r.job_id = f.job_id AND NOT is_valid) AS rows_failed,
        if(header_ok, NULL, $$CSV header must be exactly: {REQUIRED_COLUMNS}$$) AS error_message
    FROM files f""",
    UPLOADS_CTES,
)

UPLOADS_TO_WEEKLY_AVERAGES = statement(
    """
    SELECT region, count(*) FILTER (added) AS trips_added, count(*) AS trip_count,
        count(DISTINCT week_start) AS week_count,
        (trip_count - trips_added) / greatest(count(DISTINCT week_start) FILTER (NOT added), 1) AS average_before,
        trip_count / week_count AS average_after
    FROM (SELECT region, week_start, false AS added FROM stored UNION ALL SELECT region, week_start, true FROM fresh)
    GROUP BY region""",
    STORED_CTES,
    UPLOADS_CTES,
)


def _plain_point_sql(point: str) -> str:
    plain_decimal_sql = r"""CASE WHEN regexp_full_match(n, '-?\d(\.\d+)?e-\d+')
        THEN if(n[1] = '-', '-', '') || '0.' || repeat('0', split_part(n, 'e-', 2)::INT - 1)
            || translate(split_part(n, 'e', 1), '-.', '')
        ELSE n END"""
    coordinates_sql = f"array_to_string([{plain_decimal_sql} FOR n IN string_split({point}[8:-2], ' ')], ' ')"
    return f"CASE WHEN {point} LIKE 'POINT (%)' THEN 'POINT (' || {coordinates_sql} || ')' ELSE {point} END"


EXPORT_TRIPS_CSV = f"""
    SELECT region, {_plain_point_sql("origin_wkt")} AS origin_coord, {_plain_point_sql("destination_wkt")} AS destination_coord,
        trip_ts::VARCHAR AS datetime, datasource
    FROM trips"""
