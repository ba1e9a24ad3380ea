"""Base class for streaming jobs: checkpointing, state store configuration and exactly-once micro-batch writes."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.session import (
    cached,
    configured,
    is_local_mode,
    rebind_to_session,
    short_lived_steps,
)
from tripmill.sources.folders import Folder
from tripmill.sources.versioned import BatchId, VersionedTable

# A table version written by a stream expires after this many further commits, so readers must finish by then.
RETAINED_VERSIONS = 8

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and any tables it owns under ``path``.

    Subclasses define the streaming transformations in ``transform`` and write each micro-batch in ``apply``.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark.sparkContext, path).uri
        self._writing = threading.Lock()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the transformed stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one cached micro-batch. Pass ``batch_id`` to every write to make replays idempotent."""

    def tables(self) -> list[VersionedTable]:
        """Return the job's output tables, for compaction and version expiry."""
        return [
            value for value in vars(self).values() if isinstance(value, VersionedTable)
        ]

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up unless ``every`` sets a trigger interval, e.g. "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with configured(self.spark, self._settings()):
            return (
                writer.option("checkpointLocation", f"{self.path}/_checkpoint")
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _settings(self) -> dict[str, str]:
        settings = dict(STATE_STORE_SETTINGS)
        if is_local_mode(self.spark):
            # Each shuffle partition opens its own state store, so more partitions than local cores only adds overhead.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return (
            settings | _LOCAL_DISK_SETTINGS
            if self.path.startswith("file:")
            else settings
        )

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # A stateful stream's session disables adaptive query execution, which the writes need to handle skew.
        with short_lived_steps(self.spark), cached(
            rebind_to_session(self.spark, batch_df)
        ) as cached_df:
            # Force a full read: the state store commits only after all rows are consumed, and a replay may skip its writes.
            if cached_df.count():
                with self._writing:
                    self.apply(cached_df, BatchId(query_id, batch_number))
                    for table in self.tables():
                        table.merge_small_writes()
                        table.expire(RETAINED_VERSIONS)
