"""Ingestion monitoring reports: job status and throughput, and gaps and anomalies in incoming data."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import audit, timelines
from tripmill.operators.events import build_job_records
from tripmill.schemas import JOB_STATE, JOB_TIMESTAMPS
from tripmill.sources.tables import read_trips_with_calendar, read_events, read_table


def job_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status, counters and timestamps of each registered job."""
    records = build_job_records(*_read_jobs_and_events(spark, data_dir))
    return records.select(
        "job_id",
        "source_name",
        "execution_mode",
        *JOB_STATE,
        "created_at",
        *JOB_TIMESTAMPS
    )


def look_up_job(spark: SparkSession, data_dir: str, job_id: str) -> dict:
    """Return the snapshot for one job. Raises ``JobNotFoundError`` for an unknown ID."""
    return audit.find_job(job_snapshots(spark, data_dir), job_id)


def job_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each job's reported row count with its actual row count in ``trips``."""
    return audit.reconcile_counters(
        *_read_jobs_and_events(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def load_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job counts, failures, rows per minute and end-to-end latency per day and execution mode."""
    return audit.daily_throughput(*_read_jobs_and_events(spark, data_dir))


def repeated_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate file uploads and the redundant processing they caused."""
    return audit.find_duplicate_uploads(*_read_jobs_and_events(spark, data_dir))


def batch_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of batch commit latency."""
    return audit.batch_latencies(read_events(spark, data_dir))


def job_event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job lifecycle violations: missing steps, restarts, decreasing counters and events after a terminal state."""
    return audit.find_life_cycle_violations(read_events(spark, data_dir))


def store_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store growth and how many previously loaded weeks received new trips each day."""
    return timelines.daily_growth(read_trips_with_calendar(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per datasource, to determine when a week's data can be considered complete."""
    return timelines.arrival_lags(read_trips_with_calendar(spark, data_dir))


def datasource_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a datasource reported no trips, so that a backfill can be requested."""
    return timelines.find_outages(read_trips_with_calendar(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a region's trip count spiked or dropped relative to the same weekday in recent weeks."""
    return timelines.find_volume_anomalies(read_trips_with_calendar(spark, data_dir))


def _read_jobs_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ingestion_jobs"), read_events(spark, data_dir)
