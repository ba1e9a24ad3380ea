"""Trip store maintenance: migration, repair, cleanup and incremental refresh of the daily groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.jobs import maintenance
from tripmill.jobs.loading import append_new_trips
from tripmill.operators.averages import weekly_counts
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.enrich import with_derived_columns
from tripmill.operators.events import build_job_records
from tripmill.operators.groups import daily_groups
from tripmill.plans.outputs import open_warehouse, open_seeded_warehouse
from tripmill.schemas import COORDINATE_COLUMNS, GROUP_KEYS
from tripmill.session import cached, materialize, run_concurrently
from tripmill.sources.replay import split_by_arrival
from tripmill.sources.tables import read_events, read_raw_rows, read_table, read_trips
from tripmill.sources.versioned import BatchId


def backfill_derived_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate ``trips`` into a store partitioned by week, and return the derived columns as written."""
    written = open_warehouse(spark, output).trips.overwrite(read_trips(spark, data_dir))
    return written.select(
        "row_hash", *COORDINATE_COLUMNS, *GROUP_KEYS[1:], "week_start", "day_date"
    )


def canonicalize_stored_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a canonicalized, deduplicated trip store, and return the trips that were rehashed or dropped."""
    trips = read_trips(spark, data_dir)
    return maintenance.canonicalize(open_warehouse(spark, output).trips, trips).drop(
        "old_hash"
    )


def incremental_daily_groups(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Load raw rows in arrival order, refresh the daily groups after each load, and return the groups that changed."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    maintenance.refresh_daily_groups(warehouse)
    for batch in split_by_arrival(read_raw_rows(spark, data_dir), "received_at", loads):
        with cached(clean_trips(batch)) as trips:
            append_new_trips(warehouse.trips, trips)
        maintenance.refresh_daily_groups(warehouse)

    join_keys = [*GROUP_KEYS, "week_start", "day_date"]
    weeks = warehouse.trips.partitions_of(warehouse.loaded_trips())
    seeded_trips = warehouse.trips.read(weeks).filter("trip_id is not null")
    before = daily_groups(seeded_trips).withColumnRenamed("trip_count", "count_before")
    comparison = (
        warehouse.daily_groups.read(weeks).join(before, join_keys, "left").fillna(0)
    )
    return comparison.filter("trip_count != count_before").select(
        *join_keys, "count_before", "trip_count"
    )


def delete_failed_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back failed loads by deleting their jobs and trips, and return weekly trip counts before and after."""
    warehouse = open_warehouse(spark, output)
    if not warehouse.log.states.exists() or not warehouse.trips.exists():
        job_records = build_job_records(
            read_table(spark, data_dir, "ingestion_jobs"), read_events(spark, data_dir)
        )
        trips = read_trips(spark, data_dir)
        run_concurrently(
            spark,
            lambda: warehouse.trips.overwrite(trips),
            lambda: warehouse.log.adopt(job_records),
        )
    before = materialize(
        weekly_counts(warehouse.trips.read()).withColumnRenamed(
            "trip_count", "trips_before"
        )
    )
    removed = maintenance.delete_failed_jobs(warehouse)
    for table in warehouse.tables():
        table.expire()
    after = weekly_counts(warehouse.trips.read()).withColumnRenamed(
        "trip_count", "trips_after"
    )
    return (
        before.join(removed, "week_start", "left")
        .join(after, "week_start", "left")
        .fillna(0)
    )


def compact_trip_store(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 4
) -> DataFrame:
    """Append ``trips`` to a store in load order, compact it, and return per-week statistics and file counts."""
    store = open_warehouse(spark, output).trips
    for batch_no, trips in enumerate(
        split_by_arrival(read_table(spark, data_dir, "trips"), "created_at", loads)
    ):
        store.append(with_derived_columns(trips), BatchId("history", batch_no))
    before = materialize(
        maintenance.partition_sizes(store).selectExpr(
            "week_start", "files as files_before"
        )
    )
    maintenance.compact(store)
    store.expire()
    after = maintenance.partition_sizes(store).selectExpr(
        "week_start", "files as files_after"
    )
    aggregations = [
        F.count("*").alias("trip_count"),
        F.count_distinct("ingestion_job_id").alias("job_count"),
        F.min("row_hash").alias("least_hash"),
        F.max("row_hash").alias("greatest_hash"),
    ]
    weekly_stats = store.read().groupBy("week_start").agg(*aggregations)
    return weekly_stats.join(before, "week_start").join(after, "week_start")
