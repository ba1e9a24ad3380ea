"""CSV ingestion and export: register, validate and load the ``uploads``, and write trips to files."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs.loading import load_files
from tripmill.operators.averages import average_change
from tripmill.operators.uploads import validate_uploads
from tripmill.plans.outputs import open_warehouse, output_path, open_seeded_warehouse
from tripmill.schemas import JOB_STATE, RAW_FIELDS
from tripmill.session import run_concurrently
from tripmill.sources import csv_files
from tripmill.sources.landing import build_jobs_from_files, land_uploads, list_csv_files
from tripmill.sources.synthetic import generate_synthetic_trips
from tripmill.sources.tables import read_trips_with_calendar, read_table, read_uploads
from tripmill.sources.warehouse import Warehouse


def register_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land valid uploads, register them as queued jobs and reject the rest. File contents are not validated yet."""
    job_log = open_warehouse(spark, output).log
    job_log.queue(_land(spark, data_dir, output)[0])
    validation_results = validate_uploads(
        read_table(spark, data_dir, "uploads")
    ).select("job_id", "refusal")
    columns = (
        "job_id",
        "original_filename",
        "source_name",
        "execution_mode",
        "file_hash",
        "status",
    )
    return validation_results.join(job_log.records().select(*columns), "job_id", "left")


def file_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the uploads, then list each landed file's job ID and the SHA-256 of its stored bytes."""
    _, folder = _land(spark, data_dir, output)
    return build_jobs_from_files(list_csv_files(spark, folder)).select(
        "job_id", "file_hash"
    )


def csv_header_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report any header errors and the data row count for each landed file."""
    jobs, folder = _land(spark, data_dir, output)
    return csv_files.build_header_report(csv_files.inspect_headers(jobs), folder)


def csv_scan_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all landed files with a valid header, mapping fields by each file's own column order."""
    jobs, folder = _land(spark, data_dir, output)
    return csv_files.scan_trips(csv_files.inspect_headers(jobs), folder).select(
        "job_id", *RAW_FIELDS
    )


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploads into a store seeded from ``trips``, and return each job's outcome from the job table."""
    return (
        _load_uploads(spark, data_dir, output)
        .log.records()
        .select("job_id", *JOB_STATE)
    )


def uploads_to_weekly_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploads and compare each region's average stored trips per week before and after the load."""
    return average_change(
        read_trips_with_calendar(spark, data_dir),
        _load_uploads(spark, data_dir, output).trips.read(),
    )


def export_trips_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored trips as CSV files in the ingestion format, then read them back."""
    trips = csv_files.to_raw_trips(read_table(spark, data_dir, "trips"))
    return _write_and_read(trips, output_path(spark, output, "export"))


def load_test_files(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write as many synthetic raw trips as there are stored trips to CSV files, then read them back."""
    trips = generate_synthetic_trips(
        spark, read_table(spark, data_dir, "trips").count(), seed
    )
    return _write_and_read(trips, output_path(spark, output, "load_test"))


def _land(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str]:
    folder = output_path(spark, output, "landing")
    return land_uploads(read_uploads(spark, data_dir), folder), folder


def _load_uploads(spark: SparkSession, data_dir: str, output: str | None) -> Warehouse:
    warehouse, (jobs, folder) = run_concurrently(
        spark,
        lambda: open_seeded_warehouse(spark, data_dir, output),
        lambda: _land(spark, data_dir, output),
    )
    load_files(warehouse, jobs, folder)
    return warehouse


def _write_and_read(raw_trips: DataFrame, folder: str) -> DataFrame:
    csv_files.write_trips_csv(raw_trips, folder)
    return csv_files.read_written_csv(raw_trips.sparkSession, folder)
