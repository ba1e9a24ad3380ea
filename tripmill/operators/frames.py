"""Generic DataFrame helpers shared by the trip operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows to broadcast, assuming a few small columns.
MAX_BROADCAST_ROWS = 200_000


def with_computed(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression exactly once per row.

    Spark inlines a projected expression into every filter that references it, which repeats expensive parsing.
    Generator output is never inlined, and filters on other columns are still pushed down to the scan.
    """
    return frame.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    value_columns = [name for name in frame.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by))
    return frame.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def broadcast_if_small(frame: DataFrame, row_count_upper_bound: int) -> DataFrame:
    """Add a broadcast hint if ``frame`` has few enough rows; otherwise leave it unchanged for a shuffle join."""
    return F.broadcast(frame) if row_count_upper_bound <= MAX_BROADCAST_ROWS else frame


def prefix_columns(
    frame: DataFrame, prefix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Prefix all columns except those in ``keep``, to disambiguate the two sides of a self-join."""
    return frame.toDF(
        *(name if name in keep else prefix + name for name in frame.columns)
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all task slots before a compute-heavy step on a small input.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by byte size.
    """
    spark = frame.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )
