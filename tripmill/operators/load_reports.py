"""Ingestion reports: row counts, progress events, duplicate breakdowns and data quality per datasource."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.cleaning import validate_rows, clean_trips, validate_fields
from tripmill.operators.dedupe import LOAD_ORDER, get_new_trips, exclude_stored_trips
from tripmill.operators.frames import first_per_key, spread
from tripmill.operators.ordered import with_running_totals
from tripmill.schemas import COUNTER_COLUMNS
from tripmill.session import materialize

PROGRESS_EVERY = 500
ROWS_PER_BLOCK = 1 << 16
JOBS_PER_STRIPE = 32


def count_rows_per_job(validated_rows: DataFrame) -> DataFrame:
    """Count the total and invalid rows of each job."""
    return validated_rows.groupBy("job_id").agg(
        F.count("*").alias("rows_total"),
        F.count_if(F.isnull("row_hash")).alias("rows_failed"),
    )


def count_trips_per_job(trips: DataFrame, output_col: str) -> DataFrame:
    """Count the stored trips loaded by each ``job_id``, as ``output_col``."""
    return trips.groupBy(F.col("ingestion_job_id").alias("job_id")).agg(
        F.count("*").alias(output_col)
    )


def summarize_duplicates(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run a load, counting each job's rows as invalid, already stored, duplicated within or across jobs, or new."""
    by_trip_and_job = validate_rows(raw).groupBy("row_hash", "job_id")
    hash_counts = materialize(
        by_trip_and_job.agg(
            F.count("*").alias("copies"), F.min("received_at").alias("at")
        )
    )
    job_totals = hash_counts.groupBy("job_id").agg(
        F.sum("copies").alias("rows_total"),
        F.expr("sum(if(row_hash is null, copies, 0)) as rows_failed"),
    )
    unstored = exclude_stored_trips(hash_counts.filter("row_hash is not null"), stored)
    unstored_counts = unstored.groupBy("job_id").agg(
        F.sum("copies").alias("unseen_rows"), F.count("*").alias("unseen_trips")
    )
    new_counts = (
        first_per_key(unstored, ["row_hash"], ["at", "job_id"])
        .groupBy("job_id")
        .agg(F.count("*").alias("rows_new"))
    )
    return (
        job_totals.join(unstored_counts, "job_id", "left")
        .join(new_counts, "job_id", "left")
        .fillna(0)
        .selectExpr(
            "job_id",
            "rows_total",
            "rows_failed",
            "rows_total - rows_failed - unseen_rows as already_stored",
            "unseen_rows - unseen_trips as repeated_in_job",
            "unseen_trips - rows_new as repeated_across_jobs",
            "rows_new",
        )
    )


def progress_events(
    raw: DataFrame,
    stored: DataFrame,
    every: int = PROGRESS_EVERY,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Build each job's status log: queued, processing, one progress event per ``every`` valid rows, and completed.

    ``seq`` starts at 0 within each job, and the counters are cumulative as of each event.
    """
    rows = materialize(validate_rows(raw).select(*LOAD_ORDER, "row_hash"))
    new_rows = get_new_trips(rows.filter("row_hash is not null"), stored).selectExpr(
        "job_id", "row_no", "1 as is_new"
    )
    flagged_rows = rows.join(new_rows, ["job_id", "row_no"], "left").selectExpr(
        "job_id",
        "row_no",
        f"row_no div {block_size} as block",
        "zeroifnull(is_new) as is_new",
        "int(row_hash is null) as is_failed",
    )
    flagged_rows = materialize(flagged_rows)
    increments = {
        "rows_total": F.lit(1),
        "rows_processed": F.col("is_new"),
        "rows_failed": F.col("is_failed"),
    }
    totals = flagged_rows.groupBy("job_id").agg(
        *(F.sum(increment).alias(name) for name, increment in increments.items())
    )

    batch_count_sql = f"(rows_total - rows_failed) div {every}"
    lifecycle_events = totals.selectExpr(
        "job_id",
        f"""stack(3,
            0L, 'queued', 'queued', 0L, 0L, 0L,
            1L, 'processing', 'processing', 0L, 0L, 0L,
            2 + {batch_count_sql}, 'completed', 'completed', rows_total, rows_processed, rows_failed
        ) as (seq, event, status, rows_total, rows_processed, rows_failed)""",
    )
    progress = (
        with_running_totals(flagged_rows, ["job_id"], "block", ["row_no"], increments)
        .filter(
            f"is_failed = 0 and {batch_count_sql} * {every} = rows_total - rows_failed"
        )
        .selectExpr(
            "job_id",
            f"1 + {batch_count_sql} as seq",
            "'progress' as event",
            "'processing' as status",
            *COUNTER_COLUMNS,
        )
    )
    return lifecycle_events.unionByName(progress)


def datasource_quality(raw: DataFrame) -> DataFrame:
    """Count validation failures per datasource and field. Rows with an invalid datasource are grouped under null."""
    fields = {
        "region": "region",
        "origin": "origin_coord",
        "destination": "destination_coord",
        "datetime": "datetime",
    }
    failed_count = F.count_if(~F.col("is_valid"))
    return (
        validate_fields(raw)
        .groupBy(
            F.when(F.isnull("datasource_fault"), F.col("datasource_stripped")).alias(
                "datasource"
            )
        )
        .agg(
            F.count("*").alias("rows_total"),
            failed_count.alias("rows_failed"),
            *(
                F.count(f"{field}_fault").alias(f"bad_{name}")
                for name, field in fields.items()
            ),
            (failed_count / F.count("*")).alias("failure_rate"),
            F.count_distinct(F.when(~F.col("is_valid"), F.col("job_id"))).alias(
                "jobs_affected"
            ),
        )
    )


def job_overlaps(raw: DataFrame, stripe_size: int = JOBS_PER_STRIPE) -> DataFrame:
    """Find pairs of jobs that share trips, with the fraction of the smaller job contained in the other.

    To keep the self-join small, trips that appear in exactly the same jobs (such as those of a resent file) are
    collapsed into one weighted row. Large job sets are salted into stripes so that no single task emits all their pairs.
    """
    job_trips = materialize(clean_trips(raw).select("row_hash", "job_id").distinct())
    job_sizes = job_trips.groupBy("job_id").count()

    # Two independent 64-bit checksums identify a set of jobs without collecting its members.
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "job_id")).alias(f"checksum_{seed}")
        for seed in (0, 1)
    ]
    job_sets = materialize(
        job_trips.groupBy("row_hash")
        .agg(F.count("*").alias("jobs"), *checksums)
        .filter("jobs > 1")
        .groupBy("jobs", "checksum_0", "checksum_1")
        .agg(F.min("row_hash").alias("row_hash"), F.count("*").alias("trips"))
        .selectExpr("row_hash", "trips", f"ceil(jobs / {stripe_size}) as stripes")
    )
    members = job_trips.join(job_sets, "row_hash")
    left = members.selectExpr(
        "row_hash",
        "pmod(xxhash64(job_id), stripes) as stripe",
        "job_id as job_a",
        "trips",
    )
    right = members.selectExpr(
        "row_hash", "explode(sequence(0L, stripes - 1)) as stripe", "job_id as job_b"
    )
    overlaps = (
        spread(left, "row_hash", "stripe")
        .join(spread(right, "row_hash", "stripe"), ["row_hash", "stripe"])
        .filter("job_a < job_b")
        .groupBy("job_a", "job_b")
        .agg(F.sum("trips").alias("shared_trips"))
    )
    return (
        overlaps.join(job_sizes.toDF("job_a", "trips_a"), "job_a")
        .join(job_sizes.toDF("job_b", "trips_b"), "job_b")
        .select("job_a", "job_b", "trips_a", "trips_b", "shared_trips")
        .withColumn("containment", F.expr("shared_trips / least(trips_a, trips_b)"))
    )
