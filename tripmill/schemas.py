"""Schemas of the tables that the library reads and writes. Schemas are declared explicitly, never inferred."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Raw trip fields, in the column order used by messages and exported files.
RAW_FIELDS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")
TRIP_ENDPOINTS = ("origin", "destination")
COORDINATE_COLUMNS = ("origin_lon", "origin_lat", "destination_lon", "destination_lat")

# Trips with the same values in these columns are grouped as similar.
GROUP_KEYS = ("region", "origin_geohash", "destination_geohash", "time_bucket")

COUNTER_COLUMNS = ("rows_total", "rows_processed", "rows_failed")
FINAL_STATUSES = ("completed", "failed")
STATUSES = ("queued", "processing", *FINAL_STATUSES)

TRIPS = {
    "trip_id": "bigint",
    "region": "string",
    "origin_wkt": "string",
    "destination_wkt": "string",
    "trip_ts": "timestamp_ntz",
    "datasource": "string",
    "ingestion_job_id": "string",
    "row_hash": "string",
    "created_at": "timestamp_ntz",
}
RAW_TRIPS = {
    "job_id": "string",
    "row_no": "bigint",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(RAW_FIELDS, "string"),
}
UPLOADS = {
    "job_id": "string",
    "received_at": "timestamp_ntz",
    "filename": "string",
    "source_name": "string",
    "execution_mode": "string",
    "csv_text": "string",
}
TRIP_MESSAGES = {
    "message_id": "bigint",
    "published_at": "timestamp_ntz",
    "csv_line": "string",
}
INGESTION_JOBS = {
    "job_id": "string",
    "source_name": "string",
    "original_filename": "string",
    "storage_path": "string",
    "execution_mode": "string",
    "file_hash": "string",
    "created_at": "timestamp_ntz",
}
JOB_EVENTS = {"event_no": "bigint", "payload": "string"}
AVERAGE_REQUESTS = {
    "request_id": "bigint",
    "region": "string",
    **dict.fromkeys(("min_lon", "min_lat", "max_lon", "max_lat"), "double"),
    "start_date": "date",
    "end_date": "date",
}
GROUP_REQUESTS = {
    "request_id": "bigint",
    "region": "string",
    "start_date": "date",
    "end_date": "date",
    "time_bucket": "string",
    "row_limit": "int",
}

INPUT_TABLES = {
    "trips": TRIPS,
    "raw_trips": RAW_TRIPS,
    "uploads": UPLOADS,
    "trip_messages": TRIP_MESSAGES,
    "ingestion_jobs": INGESTION_JOBS,
    "job_events": JOB_EVENTS,
    "average_requests": AVERAGE_REQUESTS,
    "group_requests": GROUP_REQUESTS,
}

STORED_TRIPS = {
    **TRIPS,
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "origin_geohash": "string",
    "destination_geohash": "string",
    "time_bucket": "string",
    "day_date": "date",
    "week_start": "date",
}
DAILY_GROUPS = {
    **dict.fromkeys(GROUP_KEYS, "string"),
    "week_start": "date",
    "day_date": "date",
    "trip_count": "bigint",
}
JOB_STATE = {
    "status": "string",
    **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
    "error_message": "string",
}
JOB_TIMESTAMPS = dict.fromkeys(
    ("started_at", "finished_at", "updated_at"), "timestamp_ntz"
)
JOB_RECORDS = {**INGESTION_JOBS, **JOB_STATE, **JOB_TIMESTAMPS}
TYPED_EVENTS = {
    "event_no": "bigint",
    "job_id": "string",
    "event": "string",
    **JOB_STATE,
    "event_ts": "timestamp_ntz",
}
FAILURE_DETAILS = {
    "failed_field": "string",
    "reason": "string",
    "raw_value": "string",
    "failed_field_count": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
