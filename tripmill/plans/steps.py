"""Individual ingestion steps and query filters, exposed as plans so each can be inspected in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.cleaning import clean_trips, validate_fields, strip_fields
from tripmill.operators.dedupe import deduplicate_trips, get_new_trips
from tripmill.operators.filters import BoundingBox, TripFilter
from tripmill.operators.load_reports import summarize_duplicates
from tripmill.schemas import COORDINATE_COLUMNS, RAW_FIELDS
from tripmill.sources.tables import (
    read_trips_with_calendar,
    read_raw_rows,
    read_table,
    read_trips,
)

_ROW = ("job_id", "row_no")
_TRIP = ("trip_id", "region", "trip_ts", "datasource")


def stripped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the five fields of each raw row."""
    stripped_df = strip_fields(read_raw_rows(spark, data_dir))
    return stripped_df.selectExpr(
        *_ROW, *(f"{field}_stripped as {field}" for field in RAW_FIELDS)
    )


def parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of each raw row, returning null for malformed points."""
    return validate_fields(read_raw_rows(spark, data_dir)).select(
        *_ROW, *COORDINATE_COLUMNS
    )


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wall-clock timestamp of each raw row, returning null if it is missing or invalid."""
    return validate_fields(read_raw_rows(spark, data_dir)).select(*_ROW, "trip_ts")


def row_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag and per-field validation errors for each raw row."""
    validated_df = validate_fields(read_raw_rows(spark, data_dir))
    return validated_df.select(
        *_ROW, "is_valid", *(f"{field}_fault" for field in RAW_FIELDS)
    )


def canonical_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination of each valid raw row as canonical WKT."""
    return clean_trips(read_raw_rows(spark, data_dir)).select(
        *_ROW, "origin_wkt", "destination_wkt"
    )


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication hash of each valid raw row."""
    return clean_trips(read_raw_rows(spark, data_dir)).select(*_ROW, "row_hash")


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid raw rows, keeping the first occurrence of each trip."""
    return deduplicate_trips(
        clean_trips(read_raw_rows(spark, data_dir)).select(
            "row_hash", "received_at", *_ROW
        )
    )


def unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid raw row for each trip that is not yet stored."""
    trips_df = clean_trips(read_raw_rows(spark, data_dir)).select(
        "row_hash", "received_at", *_ROW
    )
    return get_new_trips(trips_df, read_table(spark, data_dir, "trips"))


def expected_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected final counters for each pending job: rows read, trips inserted and invalid rows."""
    summary_df = summarize_duplicates(
        read_raw_rows(spark, data_dir), read_table(spark, data_dir, "trips")
    )
    return summary_df.selectExpr(
        "job_id", "rows_total", "rows_new as rows_processed", "rows_failed"
    )


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination geohashes of each stored trip."""
    return read_trips(spark, data_dir).select(
        "trip_id", "origin_geohash", "destination_geohash"
    )


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time bucket, week start and date of each stored trip."""
    return read_trips_with_calendar(spark, data_dir).select(
        "trip_id", "time_bucket", "week_start", "day_date"
    )


def trips_of_region(
    spark: SparkSession, data_dir: str, region: str = "Veldmarrow"
) -> DataFrame:
    """Filter stored trips by exact region match."""
    return (
        TripFilter(region=region)
        .apply(read_trips_with_calendar(spark, data_dir))
        .select(*_TRIP)
    )


def trips_from_datasource(
    spark: SparkSession, data_dir: str, datasource: str = "kerb_hop"
) -> DataFrame:
    """Filter stored trips by exact datasource match."""
    return (
        TripFilter(datasource=datasource)
        .apply(read_trips_with_calendar(spark, data_dir))
        .select(*_TRIP)
    )


def trips_at_time_of_day(
    spark: SparkSession, data_dir: str, time_bucket: str = "morning"
) -> DataFrame:
    """Filter stored trips by time bucket."""
    return (
        TripFilter(time_bucket=time_bucket)
        .apply(read_trips_with_calendar(spark, data_dir))
        .select(*_TRIP)
    )


def trips_between_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 3, 20),
) -> DataFrame:
    """Filter stored trips to an inclusive date range."""
    return (
        TripFilter(start_date=start_date, end_date=end_date)
        .apply(read_trips_with_calendar(spark, data_dir))
        .select(*_TRIP)
    )


def trips_in_box(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox = BoundingBox(21.26, 47.87, 21.32, 47.92),
) -> DataFrame:
    """Return the stored trips that start or end in a bounding box."""
    return TripFilter(box=box).apply(read_trips(spark, data_dir)).select(*_TRIP)
