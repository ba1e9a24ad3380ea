"""A deployment's output tables: trips, daily trip groups, quarantined rows and the load job log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, utc_now
from tripmill.operators.events import is_final, with_payload
from tripmill.operators.frames import first_per_key
from tripmill.schemas import (
    COUNTER_COLUMNS,
    DAILY_GROUPS,
    FAILURE_DETAILS,
    INGESTION_JOBS,
    JOB_RECORDS,
    RAW_TRIPS,
    STORED_TRIPS,
    TYPED_EVENTS,
)
from tripmill.session import materialize
from tripmill.sources.versioned import BatchId, VersionedTable

# Sort within each week so that region and bounding box filters can skip row groups using Parquet statistics.
_CLUSTERING_COLUMNS = ("region", "origin_geohash")

# Number each commit's events in this many interleaved sequences to avoid a single-partition window.
_NUMBER_SERIES = 64


class Warehouse:
    """The tables under one root path. Each is created on its first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.trips = VersionedTable(
            spark, f"{path}/trips", STORED_TRIPS, "week_start", _CLUSTERING_COLUMNS
        )
        self.daily_groups = VersionedTable(
            spark,
            f"{path}/daily_groups",
            DAILY_GROUPS,
            "week_start",
            _CLUSTERING_COLUMNS,
        )
        quarantine_schema = {**RAW_TRIPS, **FAILURE_DETAILS, "received_day": "date"}
        self.failed_rows = VersionedTable(
            spark, f"{path}/quarantine", quarantine_schema, "received_day"
        )
        self.log = JobLog(spark, path)

    def tables(self) -> list[VersionedTable]:
        """Return all four warehouse tables."""
        return [self.trips, self.daily_groups, self.failed_rows, self.log.states]

    def loaded_trips(self) -> DataFrame:
        """Return the trips added by load jobs, excluding seeded trips, which have a ``trip_id``."""
        return self.trips.read().filter("trip_id is null")


class JobLog:
    """The state history of every load job. Each state is also an event, so one commit records and publishes it.

    Input jobs use the ``schemas.INGESTION_JOBS`` columns, of which only ``job_id`` and ``created_at`` are
    required. No events are published for a job after it completes.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            **JOB_RECORDS,
            "event_no": "bigint",
            "event": "string",
            "event_day": "date",
        }
        self.states = VersionedTable(
            spark, f"{path}/job_states", schema, "event_day", ["job_id"]
        )

    def records(self, jobs: DataFrame | None = None) -> DataFrame:
        """Return each job's latest registration, status, counters and timestamps, optionally filtered to ``jobs``."""
        states = (
            self.states.read()
            if jobs is None
            else self.states.read().join(jobs, "job_id", "left_semi")
        )
        return first_per_key(states, ["job_id"], [-F.col("event_no")]).select(
            *JOB_RECORDS
        )

    def events(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return published events with their unique numbers and JSON payloads, optionally filtered to ``days``."""
        published = (
            self.states.read(days)
            .filter("event is not null")
            .withColumnRenamed("updated_at", "event_ts")
        )
        return with_payload(published.select(*TYPED_EVENTS))

    def adopt(self, records: DataFrame) -> None:
        """Overwrite the log with existing job records without publishing events."""
        event_defaults = {
            "event_no": F.lit(0),
            "event": F.lit(None),
            "event_day": day_of(utc_now()),
        }
        self.states.overwrite(records.withColumns(event_defaults))

    def queue(self, jobs: DataFrame) -> None:
        """Register new jobs as queued, skipping those already in the log."""
        self._record(
            _init_job_records(
                self._as_registered(jobs).filter("known is null"), "queued"
            ),
            "array(status)",
        )

    def new_attempt(self, jobs: DataFrame) -> DataFrame:
        """Build the ``attempt`` used by the methods below: jobs starting now, with any prior record in ``known``."""
        return materialize(
            _init_job_records(self._as_registered(jobs), "processing").withColumn(
                "started_at", utc_now()
            )
        )

    def start(self, attempt: DataFrame, batch_id: BatchId | None = None) -> None:
        """Mark jobs as processing, first publishing a queued event for any that are unregistered."""
        pending = attempt.filter(
            "known is null or known.status in ('queued', 'failed')"
        )
        self._record(
            pending,
            "if(known is null, array('queued', status), array(status))",
            _get_step_batch_id(batch_id, "start"),
        )

    def report_progress(
        self, attempt: DataFrame, counters: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Publish a progress event with the current ``counters`` for each running job."""
        progress = (
            _filter_incomplete_jobs(attempt)
            .drop(*COUNTER_COLUMNS)
            .join(counters, "job_id")
        )
        self._record(
            progress, "array('progress')", _get_step_batch_id(batch_id, "progress")
        )

    def finish(
        self, attempt: DataFrame, counters: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Record final ``counters`` (zero by default) and mark jobs as completed, or failed if they have an error.

        An already completed job is updated only if its row count increased, and no event is published for it.
        """
        records = (
            attempt.drop(*COUNTER_COLUMNS)
            .join(counters, "job_id", "left")
            .fillna(0, COUNTER_COLUMNS)
        )
        changed = records.filter(
            "known.status is distinct from 'completed' or rows_total > known.rows_total"
        )
        status = F.when(F.isnull("error_message"), "completed").otherwise("failed")
        self._record(
            changed.withColumn("status", status),
            "array(if(known.status = 'completed', null, status))",
            batch_id,
        )

    def fail(self, attempt: DataFrame, error: BaseException) -> None:
        """Mark incomplete jobs as failed after their run raised ``error``."""
        failure_columns = {
            "status": F.lit("failed"),
            "error_message": F.lit(f"{type(error).__name__}: {error}"),
        }
        self._record(
            _filter_incomplete_jobs(attempt).withColumns(failure_columns),
            "array(status)",
        )

    def _as_registered(self, jobs: DataFrame) -> DataFrame:
        """Join each job's existing record as ``known``, preferring its registered names, file and creation time."""
        jobs = _with_null_columns(jobs, INGESTION_JOBS.keys() - set(jobs.columns))
        records = (
            self.records(jobs) if self.states.exists() else self.records().limit(0)
        )
        joined = jobs.join(
            records.select("job_id", F.struct("*").alias("known")), "job_id", "left"
        )
        return joined.withColumns(
            {name: F.coalesce(f"known.{name}", name) for name in INGESTION_JOBS}
        )

    def _record(
        self, records: DataFrame, events_expr: str, batch_id: BatchId | None = None
    ) -> None:
        """Append one state row per job for each event name in the SQL array expression ``events_expr``."""
        now = utc_now()
        bucket = F.pmod(F.hash("job_id"), F.lit(_NUMBER_SERIES))
        row_number = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy("job_id", "step"))
            .cast("long")
        )
        states = records.select(
            "*", F.posexplode(F.expr(events_expr)).alias("step", "event")
        )
        states = states.withColumn(
            "status", F.expr("if(event = 'queued', event, status)")
        ).withColumns(
            {
                "event_no": (self.states.version().number << 32)
                + row_number * _NUMBER_SERIES
                + bucket,
                "updated_at": now,
                "finished_at": F.when(is_final(), now),
                "event_day": day_of(now),
            }
        )
        self.states.append(states, batch_id, keep_layout=True)


def _get_step_batch_id(batch_id: BatchId | None, step_name: str) -> BatchId | None:
    return batch_id and BatchId(f"{batch_id.writer}/{step_name}", batch_id.number)


def _filter_incomplete_jobs(attempt: DataFrame) -> DataFrame:
    return attempt.filter("known.status is distinct from 'completed'")


def _init_job_records(jobs: DataFrame, status: str) -> DataFrame:
    """Expand job registrations into full records with the given status and zeroed counters."""
    records = _with_null_columns(jobs, JOB_RECORDS.keys() - INGESTION_JOBS.keys())
    return records.withColumns(
        {"status": F.lit(status), **dict.fromkeys(COUNTER_COLUMNS, F.expr("0L"))}
    )


def _with_null_columns(jobs: DataFrame, column_names: Iterable[str]) -> DataFrame:
    return jobs.withColumns(
        {
            name: F.expr(f"cast(null as {JOB_RECORDS[name]})")
            for name in sorted(column_names)
        }
    )
