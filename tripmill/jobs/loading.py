"""Loading raw rows and CSV files into the trip store.

Loads are idempotent: a stored trip is never inserted again. Invalid rows are quarantined and never fail a load.
Job counters are computed from the tables after writing, so they stay correct across retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, week_of
from tripmill.operators.cleaning import validate_rows, failed_rows, filter_valid_trips
from tripmill.operators.dedupe import LOAD_ORDER, get_new_trips
from tripmill.operators.enrich import with_grouping_columns, with_lineage
from tripmill.operators.load_reports import count_rows_per_job, count_trips_per_job
from tripmill.session import cached, materialize, run_concurrently, short_lived_steps
from tripmill.sources.csv_files import (
    Location,
    file_rejection_reason,
    inspect_headers,
    scan_trips,
)
from tripmill.sources.versioned import BatchId, VersionedTable
from tripmill.sources.warehouse import Warehouse


def append_new_trips(
    store: VersionedTable,
    trips: DataFrame,
    order_by: Sequence[str] = LOAD_ORDER,
    batch: BatchId | None = None,
) -> list[str]:
    """Deduplicate cleaned trips, append those not yet stored, and return the week partitions that ``trips`` covers.

    The first occurrence by ``order_by`` is kept. The fingerprint includes the trip timestamp, so only those
    partitions can contain duplicates, and all others are pruned.
    ``trips`` is read more than once, so cache it.
    """
    # Safe to collect: the result has only one row per week.
    counts_by_week = dict(
        trips.groupBy(week_of(F.col("trip_ts")).cast("string")).count().collect()
    )
    new_trips = get_new_trips(
        trips,
        store.read(counts_by_week),
        order_by,
        row_count=sum(counts_by_week.values()),
    )
    store.append(with_grouping_columns(with_lineage(new_trips)), batch)
    return sorted(counts_by_week)


def quarantine(
    warehouse: Warehouse, validated: DataFrame, batch: BatchId | None = None
) -> list[str] | None:
    """Quarantine the invalid rows from ``validate_rows``, skipping any written by an earlier attempt.

    Reads only the partitions for the days the rows were received, and returns those days, or None if the table had
    no data yet. Rows with a null ``row_no`` are quarantined once per job.
    """
    table = warehouse.failed_rows
    rows = validated.withColumn("received_day", day_of(F.col("received_at")))
    rejects = failed_rows(rows)
    days = table.partitions_of(rows) if table.exists() else None
    if days:
        join_key = F.struct("job_id", "row_no").alias("place")
        rejects = rejects.select("*", join_key).join(
            table.read(days).select(join_key).distinct(), "place", "left_anti"
        )
    table.append(rejects, batch)
    return days


def load_rows(
    warehouse: Warehouse, raw: DataFrame, batch: BatchId | None = None
) -> None:
    """Load rows matching ``schemas.RAW_TRIPS``, and record each of their jobs in the job log.

    A job may arrive in parts, each either continuing from the previous rows or resending them all.
    Streaming callers pass ``batch`` so that the load is applied exactly once across replays.
    """
    validated = validate_rows(raw)
    with short_lived_steps(warehouse.spark), cached(validated):
        attempt = warehouse.log.new_attempt(extract_jobs(raw))
        warehouse.log.finish(
            attempt,
            _write_trips_and_rejects(warehouse, attempt, validated, batch),
            batch,
        )


def load_files(
    warehouse: Warehouse,
    jobs: DataFrame,
    location: Location,
    batch: BatchId | None = None,
    multi_line: bool = False,
) -> None:
    """Load each job's CSV file from ``location``, which is a directory, a list of files, or None.

    A file with an invalid header, or a name that Spark's readers ignore, fails only its own job, and the failure is
    recorded once. A trip duplicated across files is attributed to the earliest job. Source files are left in place.
    """
    rejection_reason = file_rejection_reason()
    with short_lived_steps(warehouse.spark):
        files = warehouse.log.new_attempt(inspect_headers(jobs))
        attempt = files.filter(
            rejection_reason.isNull()
            | ~rejection_reason.eqNullSafe(F.col("known.error_message"))
        )
        with cached(
            validate_rows(scan_trips(files, location, multi_line))
        ) as validated:
            counters = _write_trips_and_rejects(warehouse, attempt, validated, batch)
            warehouse.log.finish(
                attempt.withColumn("error_message", rejection_reason), counters, batch
            )


def resume_loads(
    warehouse: Warehouse, raw: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Retry the jobs in ``raw`` whose ``status`` in ``statuses`` is processing or failed, and return their counters.

    Trips already stored are kept, and only missing ones are appended. ``rows_processed`` counts all of a job's trips
    in the store, including any that the store was seeded with.
    """
    unfinished = statuses.filter(F.col("status").isin("processing", "failed"))
    jobs = materialize(
        extract_jobs(raw).join(
            unfinished.selectExpr("job_id", "status as previous_status"), "job_id"
        )
    )
    with short_lived_steps(warehouse.spark) as persist, cached(
        validate_rows(raw.join(jobs, "job_id", "semi"))
    ) as validated:
        attempt = warehouse.log.new_attempt(jobs)
        attempt_counters = _write_trips_and_rejects(warehouse, attempt, validated).drop(
            "rows_processed"
        )
        stored_counts = count_trips_per_job(warehouse.trips.read(), "rows_processed")
        counters = persist(
            attempt_counters.join(stored_counts, "job_id", "left").fillna(0)
        )
        warehouse.log.finish(attempt, counters)
    return counters.join(jobs.select("job_id", "previous_status"), "job_id")


def _write_trips_and_rejects(
    warehouse: Warehouse,
    attempt: DataFrame,
    validated: DataFrame,
    batch: BatchId | None = None,
) -> DataFrame:
    """Write the new trips and invalid rows of the cached DataFrame ``validated``, and return per-job counters.

    Jobs are marked as processing before any write, and report progress once their rows are validated.
    A write error marks them as failed, except in streaming, where the batch is retried instead.
    """
    log = warehouse.log
    log.start(attempt, batch)
    try:
        weeks, days, _ = run_concurrently(
            warehouse.spark,
            lambda: append_new_trips(
                warehouse.trips, filter_valid_trips(validated), batch=batch
            ),
            lambda: quarantine(warehouse, validated, batch),
            lambda: log.report_progress(
                attempt,
                count_rows_per_job(validated).withColumn("rows_processed", F.lit(0)),
                batch,
            ),
        )
    except Exception as error:
        if batch is None:
            log.fail(attempt, error)
        raise
    return _compute_job_counters(
        attempt,
        validated,
        warehouse.trips.read(weeks),
        warehouse.failed_rows.read(days),
    )


def _compute_job_counters(
    attempt: DataFrame, validated: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    tagged_rows = (
        validated.selectExpr("job_id", "'read' as kind", "row_no as number")
        .union(
            stored.filter("trip_id is null").selectExpr(
                "ingestion_job_id", "'stored'", "null"
            )
        )
        .union(quarantined.selectExpr("job_id", "'failed'", "null"))
        .union(
            attempt.selectExpr(
                "job_id",
                "'completed'",
                "if(known.status = 'completed', known.rows_total, 0)",
            )
        )
    )
    rows_read = "count_if(kind = 'read')"
    first_row_no = "min(number) filter (where kind = 'read')"
    previous_total = "max(number) filter (where kind = 'completed')"
    counters = tagged_rows.groupBy("job_id").agg(
        F.expr(
            f"{rows_read} + if({first_row_no} = {previous_total} + 1, {previous_total}, 0) as rows_total"
        ),
        F.expr("count_if(kind = 'stored') as rows_processed"),
        F.expr("count_if(kind = 'failed') as rows_failed"),
    )
    return counters.filter("rows_total > 0")


def extract_jobs(raw: DataFrame) -> DataFrame:
    """Return one row per job in ``raw``, with ``created_at`` set to its earliest ``received_at``."""
    return raw.groupBy("job_id").agg(
        F.min("received_at").alias("created_at"), F.lit("spark").alias("execution_mode")
    )
