"""Audit reports on load jobs, built from job registrations and typed status events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, micros_between
from tripmill.operators.events import (
    EVENTS_PER_BLOCK,
    get_current_events,
    build_job_histories,
    sequence_events,
    build_job_records,
    state_or_queued,
)
from tripmill.operators.load_reports import count_trips_per_job
from tripmill.operators.ordered import exact_percentiles, with_running_totals
from tripmill.schemas import COUNTER_COLUMNS, JOB_STATE
from tripmill.session import materialize

HEARTBEAT_SECONDS = 15

_LIFE_CYCLE_RULES = {
    "no_queued": "previous is null and status != 'queued'",
    "after_final": "after_final",
    "skipped_processing": "status = 'completed' and previous.status = 'queued'",
    "counter_fell": " or ".join(
        f"{counter} < previous.{counter}" for counter in COUNTER_COLUMNS
    ),
    "time_went_back": "event_ts < previous.event_ts",
}


class JobNotFoundError(LookupError):
    """Raised when the requested job id does not exist."""


def find_job(records: DataFrame, job_id: str) -> dict:
    """Return the record for ``job_id``, or raise ``JobNotFoundError`` if there is none."""
    record = records.filter(F.col("job_id") == job_id).first()
    if record is None:
        raise JobNotFoundError(f"Job {job_id} not found.")
    return record.asDict()


def reconcile_counters(
    jobs: DataFrame, events: DataFrame, trips: DataFrame
) -> DataFrame:
    """Reconcile each job's reported row count with its stored trips and assign a ``verdict``."""
    verdict = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.col("status").isin("queued", "processing"), "unfinished")
        .when(F.col("difference") != 0, "mismatch")
        .otherwise("ok")
    )
    # Union the three tables and aggregate once to avoid the second shuffle that two full outer joins would need.
    job_counts = (
        jobs.selectExpr("job_id", "true as registered")
        .unionByName(
            get_current_events(
                events.select("job_id", "event_no", "status", "rows_processed")
            ),
            True,
        )
        .unionByName(count_trips_per_job(trips, "rows_stored"), True)
        .groupBy("job_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("registered", "status", "rows_processed", "rows_stored")
            )
        )
        .fillna({"status": "queued", "rows_processed": 0, "rows_stored": 0})
        .withColumn("difference", F.expr("rows_stored - rows_processed"))
    )
    return job_counts.select(
        "job_id",
        "status",
        "rows_processed",
        "rows_stored",
        "difference",
        verdict.alias("verdict"),
    )


def daily_throughput(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate job, failure and row counts per day and execution mode.

    End-to-end duration and throughput cover completed jobs only.
    """
    is_completed = F.col("status") == "completed"
    rows_stored = F.when(is_completed, F.col("rows_processed"))
    seconds = F.when(
        is_completed,
        F.greatest(micros_between(F.col("created_at"), F.col("finished_at")), F.lit(0))
        / 1e6,
    )
    return (
        build_job_records(jobs, events)
        .groupBy(day_of(F.col("created_at")).alias("load_date"), "execution_mode")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if(is_completed).alias("jobs_completed"),
            F.count_if(F.col("status") == "failed").alias("jobs_failed"),
            *(F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS),
            F.avg(seconds).alias("mean_seconds"),
            F.try_divide(F.sum(rows_stored), F.sum(seconds) / 60).alias(
                "rows_per_minute"
            ),
        )
    )


def batch_latencies(events: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency, in microseconds, between a progress event and its predecessor."""
    batches = (
        build_job_histories(events)
        .filter("event = 'progress' and event_ts >= previous.event_ts")
        .select(
            day_of(F.col("event_ts")).alias("batch_date"),
            micros_between(F.col("previous.event_ts"), F.col("event_ts")).alias(
                "micros"
            ),
        )
    )
    daily_stats = exact_percentiles(
        materialize(batches), ["batch_date"], "micros", (50, 95, 99, 100)
    )
    percentiles = (f"p{percent} as p{percent}_micros" for percent in (50, 95, 99))
    return daily_stats.selectExpr(
        "batch_date", "row_count as batch_count", *percentiles, "p100 as max_micros"
    )


def find_life_cycle_violations(events: DataFrame) -> DataFrame:
    """Return one row per event and job life cycle rule that it violates."""
    checks_sql = ", ".join(
        f"if({rule}, '{name}', null)" for name, rule in _LIFE_CYCLE_RULES.items()
    )
    checked = sequence_events(events).selectExpr(
        "job_id", "event_no", f"explode(array({checks_sql})) as violation"
    )
    return checked.filter("violation is not null")


def find_duplicate_uploads(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return files uploaded more than once, with the number of rows re-read and trips added by the re-uploads."""
    file_stats = (
        build_job_records(jobs, events)
        .groupBy("file_hash")
        .agg(
            F.min(
                F.struct("created_at", "job_id", "rows_total", "rows_processed")
            ).alias("original"),
            F.count("*").alias("upload_count"),
            F.count_distinct("original_filename").alias("name_count"),
            F.max("created_at").alias("last_uploaded_at"),
            F.sum("rows_total").alias("rows_read"),
            F.sum("rows_processed").alias("rows_added"),
        )
    )
    return file_stats.filter("upload_count > 1").selectExpr(
        "file_hash",
        "original.job_id as first_job_id",
        "upload_count",
        "name_count",
        "last_uploaded_at",
        "rows_read - original.rows_total as rows_reread",
        "rows_added - original.rows_processed as rows_gained",
    )


def status_feeds(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Build each subscriber's feed: a snapshot as of ``attached_at``, followed by the job's subsequent events.

    The snapshot and updates are derived from the same events, so none are missed between them. ``subscriptions`` must
    have one row per ``job_id``; any extra columns are passed through.
    """
    subscription_columns = subscriptions.columns
    history = materialize(
        build_job_histories(events).drop("previous").join(subscriptions, "job_id")
    )
    prior_events = history.filter("event_ts <= attached_at").groupBy("job_id")
    snapshots = subscriptions.join(
        prior_events.agg(F.max(F.struct("event_no", *JOB_STATE)).alias("seen")),
        "job_id",
        "left",
    )
    snapshots = materialize(
        snapshots.select(
            *subscription_columns,
            F.col("seen.event_no").alias("seen_no"),
            *state_or_queued("seen"),
        )
    )
    updates = (
        history.join(snapshots.select("job_id", "seen_no"), "job_id")
        .filter("seen_no is null or event_no > seen_no")
        .withColumn("block", F.expr(f"event_no div {EVENTS_PER_BLOCK}"))
    )
    feed = with_running_totals(
        updates, ["job_id"], "block", ["event_no"], {"seq": F.lit(1)}
    )
    snapshot_events = snapshots.selectExpr(
        *subscription_columns, "0L as seq", "'snapshot' as event", *JOB_STATE
    )
    return snapshot_events.union(feed.select(*snapshot_events.columns))


def ended_silences(
    events: DataFrame, timeout_seconds: float = HEARTBEAT_SECONDS
) -> DataFrame:
    """Return gaps longer than ``timeout_seconds`` between a processing job's event and its next event."""
    pairs = build_job_histories(events).filter("previous.status = 'processing'")
    gaps = pairs.selectExpr(
        "job_id",
        "previous.event_no",
        "previous.event_ts as silent_from",
        "event_ts as ended_at",
    )
    return _find_heartbeat_gaps(
        gaps, F.col("ended_at"), timeout_seconds, still_open=False
    )


def running_jobs(events: DataFrame) -> DataFrame:
    """Return jobs that are still processing, with their latest event's number and timestamp (``silent_from``)."""
    latest_events = get_current_events(
        events.select("job_id", "event_no", "status", "event_ts")
    )
    return latest_events.filter("status = 'processing'").selectExpr(
        "job_id", "event_no", "event_ts as silent_from"
    )


def find_stalled_jobs(
    active_jobs: DataFrame, now: Column, timeout_seconds: float = HEARTBEAT_SECONDS
) -> DataFrame:
    """Return the ``running_jobs`` whose latest event is more than ``timeout_seconds`` old as of ``now``."""
    return _find_heartbeat_gaps(active_jobs, now, timeout_seconds, still_open=True)


def _find_heartbeat_gaps(
    gaps: DataFrame, end_ts: Column, timeout_seconds: float, still_open: bool
) -> DataFrame:
    seconds = (micros_between(F.col("silent_from"), end_ts) / 1e6).alias(
        "silent_seconds"
    )
    durations = gaps.select(
        "job_id",
        "event_no",
        "silent_from",
        seconds,
        F.lit(still_open).alias("still_open"),
    )
    return durations.filter(F.col("silent_seconds") > timeout_seconds)
