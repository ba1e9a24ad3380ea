"""Warehouse maintenance jobs. Each is safe to interrupt and rerun, and leaves unaffected week partitions unchanged."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.dedupe import deduplicate_trips, rehashed, get_repair_actions
from tripmill.operators.enrich import with_grouping_columns
from tripmill.operators.groups import daily_groups
from tripmill.schemas import COORDINATE_COLUMNS, TRIPS
from tripmill.session import cached, materialize
from tripmill.sources.versioned import BatchId, VersionedTable
from tripmill.sources.warehouse import Warehouse

# About 75 MB of trips.
ROWS_PER_FILE = 500_000

_GROUP_REFRESH_KEY = "trip-store-version"


def refresh_daily_groups(warehouse: Warehouse) -> list[str]:
    """Recompute the daily groups for the weeks that changed in the trip store, and return those weeks.

    The group table records the last store version it processed, so no load or deletion is missed or counted twice.
    """
    last_version = warehouse.daily_groups.last_batch(_GROUP_REFRESH_KEY) or 0
    current_version = warehouse.trips.version().number
    weeks = warehouse.trips.changed_partitions(last_version, current_version)
    if weeks:
        groups = daily_groups(warehouse.trips.read(weeks, current_version))
        warehouse.daily_groups.replace(
            weeks, groups, BatchId(_GROUP_REFRESH_KEY, current_version)
        )
    return weeks


def canonicalize(store: VersionedTable, trips: DataFrame) -> DataFrame:
    """Overwrite the store with ``trips``, canonicalized and deduplicated by fingerprint.

    ``trips`` must include the coordinate columns. Among duplicates, the row loaded first is kept. Returns a row for
    each trip that was ``dropped`` or ``rehashed``. To repair a store in place, pass its own contents.
    """
    load_order = ["created_at", "trip_id", "old_hash"]
    with cached(rehashed(trips.select(*TRIPS, *COORDINATE_COLUMNS))) as rehashed_trips:
        store.overwrite(
            with_grouping_columns(deduplicate_trips(rehashed_trips, load_order))
        )
        return materialize(get_repair_actions(rehashed_trips, load_order))


def delete_failed_jobs(warehouse: Warehouse) -> DataFrame:
    """Delete failed jobs and their trips. Returns the number of trips and jobs removed per week."""
    return delete_jobs(warehouse, warehouse.log.records().filter("status = 'failed'"))


def delete_jobs(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Delete jobs and their trips by ``job_id``. Returns the number of trips and jobs removed per week.

    Trips are deleted first, so an interrupted run can still find the jobs when it is restarted.
    """
    job_ids = materialize(jobs.select("job_id"))
    ingestion_job_ids = job_ids.toDF("ingestion_job_id")
    store = warehouse.trips
    job_table = warehouse.log.states
    removed_counts = materialize(
        store.read()
        .join(ingestion_job_ids, "ingestion_job_id", "left_semi")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("trips_removed"),
            F.count_distinct("ingestion_job_id").alias("jobs_removed"),
        )
    )
    if partitions := store.partitions_of(removed_counts):
        store.replace(
            partitions,
            store.read(partitions).join(
                ingestion_job_ids, "ingestion_job_id", "left_anti"
            ),
        )
    if partitions := job_table.partitions_of(
        job_table.read().join(job_ids, "job_id", "left_semi")
    ):
        job_table.replace(
            partitions, job_table.read(partitions).join(job_ids, "job_id", "left_anti")
        )
    return removed_counts


def partition_sizes(
    table: VersionedTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Count the current rows, bytes, files and small files (under half of ``rows_per_file``) in each partition."""
    return (
        table.files()
        .groupBy(table.partition_by)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.count("*").alias("files"),
            F.count_if(F.col("rows") * 2 < rows_per_file).alias("small_files"),
        )
    )


def compact(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact partitions with multiple small files into files of about ``rows_per_file``, and return those partitions.

    Each output file has its own task, so a task reads at most about twice ``rows_per_file``, regardless of table size.
    """
    partition_col = table.partition_by
    fragmented = partition_sizes(table, rows_per_file).filter("small_files > 1")
    file_counts = dict(
        fragmented.selectExpr(
            f"string({partition_col})", f"greatest(rows div {rows_per_file}, 1)"
        ).collect()
    )
    if file_counts:
        # Assign task ids explicitly: hash partitioning would send files from several dates to the same task.
        index = (
            F.array_position(
                F.lit(list(file_counts)), F.col(partition_col).cast("string")
            )
            - 1
        )
        first_task_id = F.lit([0, *accumulate(file_counts.values())])[index]
        num_tasks = F.lit(list(file_counts.values()))[index]
        task_id = (first_task_id + F.pmod(F.xxhash64(*table.schema), num_tasks)).cast(
            "int"
        )
        table.replace(
            file_counts,
            table.read(file_counts).repartitionById(sum(file_counts.values()), task_id),
            keep_layout=True,
        )
    return sorted(file_counts)
