"""Builders for single rows and small tables. All values are synthetic test data."""

import hashlib
import json
from datetime import datetime, timedelta

import pyarrow as pa

from tripmill import schemas
from tripmill.operators.enrich import with_derived_columns
from tripmill.operators.events import parse_events

NOON = datetime(2025, 3, 4, 12)
HEADER = ",".join(schemas.RAW_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_dataframe(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schemas.to_ddl(schema))


def point(coords):
    return (
        coords
        if isinstance(coords, str)
        else f"POINT ({float(coords[0])} {float(coords[1])})"
    )


def make_trip(
    trip_id, origin=(21.3, 47.9), destination=(21.4, 47.8), at=NOON, **others
):
    row = {
        "trip_id": trip_id,
        "region": "Veldmarrow",
        "origin_wkt": point(origin),
        "destination_wkt": point(destination),
        "trip_ts": at,
        "datasource": "amber_cab",
        "ingestion_job_id": "job-0",
        "created_at": NOON,
    } | others
    hash_input = "|".join(
        str(row[name])
        for name in ("region", "origin_wkt", "destination_wkt", "trip_ts", "datasource")
    )
    return row | {"row_hash": hashlib.sha256(hash_input.encode()).hexdigest()}


def trips(spark, rows):
    return with_derived_columns(create_dataframe(spark, rows, schemas.TRIPS))


def fields(minute=0, **changes):
    """Return the five fields of a valid raw trip, with `changes` applied. Vary `minute` to get distinct trips."""
    return {
        "region": "Veldmarrow",
        "origin_coord": "POINT (21.3 47.9)",
        "destination_coord": "POINT (21.4 47.8)",
        "datetime": str(NOON + timedelta(minutes=minute)),
        "datasource": "amber_cab",
    } | changes


def line(minute=0, **changes):
    return ",".join(fields(minute, **changes).values())


def make_job_rows(job_id, rows, received_at=NOON):
    return [
        {"job_id": job_id, "row_no": row_no, "received_at": received_at} | row
        for row_no, row in enumerate(rows, 1)
    ]


def raw(spark, **jobs):
    """Build a raw trips DataFrame from each job's records, with `received_at` increasing in argument order."""
    rows = []
    for i, (job_id, records) in enumerate(jobs.items()):
        rows += make_job_rows(job_id, records, NOON + timedelta(seconds=i))
    return create_dataframe(spark, rows, schemas.RAW_TRIPS)


def make_upload(job_id, csv_text, **others):
    return {
        "job_id": job_id,
        "received_at": NOON,
        "filename": "trips.csv",
        "csv_text": csv_text,
    } | others


def make_message(message_id, csv_line, published_at=NOON):
    return {
        "message_id": message_id,
        "published_at": published_at,
        "csv_line": csv_line,
    }


def job(job_id, **others):
    file_metadata = {
        "source_name": "feed",
        "original_filename": "trips.csv",
        "storage_path": f"landing/{job_id}.csv",
    }
    return {
        "job_id": job_id,
        **file_metadata,
        "execution_mode": "local",
        "file_hash": job_id,
        "created_at": NOON,
    } | others


def event(event_no, job_id, status, offset_seconds=0, **others):
    timestamp = f"{(NOON + timedelta(seconds=offset_seconds)).isoformat()}+00:00"
    payload = {
        "event": status,
        "job_id": job_id,
        "status": status,
        "timestamp": timestamp,
    } | others
    return {"event_no": event_no, "payload": json.dumps(payload)}


def events(spark, rows):
    return parse_events(create_dataframe(spark, rows, schemas.JOB_EVENTS))
