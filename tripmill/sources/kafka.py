"""Kafka source for trip messages. The connector is not bundled with Spark and must be on the classpath."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import in_utc

_OFFSET_BITS = 48


def to_trip_messages(records: DataFrame) -> DataFrame:
    """Convert ``format("kafka")`` records from a single topic to the schema that the message streams expect."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        in_utc(F.col("timestamp")).alias("published_at"),
        F.col("value").cast("string").alias("csv_line"),
    )
