"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.cleaning import require_raw_fields
from tripmill.operators.enrich import with_calendar, with_derived_columns
from tripmill.operators.events import parse_events
from tripmill.schemas import INPUT_TABLES, to_ddl
from tripmill.sources.folders import get_parquet_stats

# Below these row counts, task startup overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = {
    "trips": 10_000,
    "raw_trips": 4000,
    "job_events": 4000,
    "uploads": 500,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_trips_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips and add time of day, day and week. Non-spatial queries never scan the point columns."""
    return with_calendar(read_table(spark, data_dir, "trips"))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips and add every derived column, matching the trip store's format."""
    return with_derived_columns(
        _read_and_repartition(spark, data_dir, "trips", "trip_id")
    )


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows pending ingestion."""
    return _read_and_repartition(spark, data_dir, "raw_trips", "job_id", "row_no")


def read_raw_rows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows, raising if any of the five fields is missing (a declared schema would read it as null)."""
    require_raw_fields(spark.read.parquet(f"{data_dir}/raw_trips.parquet"))
    return read_raw_rows(spark, data_dir)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files with their full content and form fields."""
    return _read_and_repartition(spark, data_dir, "uploads")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parseable messages from the job status channel as typed rows."""
    return parse_events(_read_and_repartition(spark, data_dir, "job_events"))


def _read_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str, *key_columns: str
) -> DataFrame:
    """Read a table, repartitioning it if too few row groups limit parallelism. Large tables are read as is.

    Each row group is read by a single task, and parsing a row's text is far more expensive than shuffling it.
    If ``key_columns`` form a unique key, partitioning is deterministic across task retries without a sort.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if stats := get_parquet_stats(
        spark.sparkContext, f"{data_dir}/{table_name}.parquet", max_files=parallelism
    ):
        num_rows, num_row_groups = stats
        if (
            num_tasks := min(parallelism, num_rows // _MIN_ROWS_PER_TASK[table_name])
        ) >= 2 * max(num_row_groups, 1):
            return df.repartition(num_tasks, *key_columns)
    return df
