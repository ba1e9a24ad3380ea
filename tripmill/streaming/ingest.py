"""Streaming ingestion into the trip store from files, trip messages and job load requests.

Trips are deduplicated against the store itself, so the check covers the full history, including batch loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, in_utc
from tripmill.jobs.loading import append_new_trips, load_files, load_rows
from tripmill.operators.cleaning import (
    validate_rows,
    failed_rows,
    split_messages,
    filter_valid_trips,
)
from tripmill.operators.events import parse_events
from tripmill.operators.frames import broadcast_if_small
from tripmill.schemas import FAILURE_DETAILS, RAW_TRIPS, TRIP_MESSAGES
from tripmill.session import (
    get_file_listing_settings,
    rebind_to_session,
    run_concurrently,
    clone_session,
)
from tripmill.sources.csv_files import CSV_NAMES, SPLIT_SETTINGS
from tripmill.sources.folders import without_wildcards
from tripmill.sources.landing import build_jobs_from_files, list_csv_files
from tripmill.sources.versioned import BatchId, VersionedTable
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.base import StreamJob
from tripmill.streaming.dedupe import deduplicate_stream

# Target bucket size for raw rows staged until their job's queued event arrives.
ROWS_PER_BUCKET = 20_000
MAX_BUCKETS = 4096


class _WarehouseStream(StreamJob):
    """A streaming job that writes to a warehouse and stores its checkpoint there."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.spark, f"{warehouse.path}/streams/{name}")
        self.warehouse = warehouse

    def tables(self) -> list[VersionedTable]:
        return [*super().tables(), *self.warehouse.tables()]


class FileIngest(_WarehouseStream):
    """Ingests each CSV file that arrives in a landing directory and records its outcome once in the job log."""

    def __init__(self, warehouse: Warehouse, folder: str, name: str = "files"):
        super().__init__(warehouse, name)
        self.folder = str(folder)

    def arrivals(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the files in the landing directory, deferring any beyond ``max_files_per_trigger`` to later batches.

        Every batch scans the trip store and the job log, so by default all pending files go in a single batch.
        """
        # By default Spark skips files modified more than a week before the newest file.
        options = {"pathGlobFilter": CSV_NAMES, "maxFileAge": "36500d"}
        if max_files_per_trigger is not None:
            options["maxFilesPerTrigger"] = max_files_per_trigger
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = clone_session(
            self.spark, {**SPLIT_SETTINGS, **get_file_listing_settings(self.spark)}
        ).readStream
        return rebind_to_session(
            self.spark,
            reader.load(
                without_wildcards(self.folder), "binaryFile", schema, **options
            ),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.col("path").alias("storage_path"),
            in_utc(F.col("modificationTime")).alias("created_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Spark lists each file twice if the directory path looks like a glob pattern.
        load_files(
            self.warehouse, build_jobs_from_files(batch_df.distinct()), None, batch_id
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available files, then report those that the stream skips."""
        super().catch_up(stream)
        self.report_unread_files()

    def watch(self, trigger_interval: str, sweep_seconds: int = 60) -> None:
        """Ingest files every ``trigger_interval`` until stopped, reporting skipped files every ``sweep_seconds``."""
        query = self.start(self.arrivals(), trigger_interval)
        while not query.awaitTermination(sweep_seconds):
            self.report_unread_files()

    def report_unread_files(self) -> None:
        """Record failed jobs for empty and hidden files, which Spark's file sources skip, so senders get an outcome."""
        skipped = list_csv_files(self.spark, self.folder, unread_only=True)
        if skipped.isEmpty():
            return
        with self._writing:
            unreported = skipped.join(
                self.warehouse.log.records().filter("status = 'failed'"),
                "storage_path",
                "anti",
            )
            if not unreported.isEmpty():
                load_files(self.warehouse, build_jobs_from_files(unreported), [])


class MessageIngest(_WarehouseStream):
    """Ingests a stream of single-trip messages, using the streaming query ID as the job ID.

    Each invalid message is written once to the ``dead_letters`` table with its failure reason.
    """

    def __init__(self, warehouse: Warehouse, name: str = "messages"):
        super().__init__(warehouse, name)
        schema = {**TRIP_MESSAGES, **FAILURE_DETAILS, "published_day": "date"}
        self.dead_letters = VersionedTable(
            self.spark, f"{self.path}/dead_letters", schema, "published_day"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        validated = validate_rows(split_messages(stream))
        return validated.withColumn(
            "csv_line", F.when(F.isnull("row_hash"), F.col("csv_line"))
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        trips = (
            filter_valid_trips(batch_df)
            .drop("csv_line")
            .withColumn("job_id", F.lit(batch_id.writer))
        )
        run_concurrently(
            self.spark,
            lambda: append_new_trips(
                self.warehouse.trips, trips, ["message_id"], batch_id
            ),
            lambda: self._set_aside(failed_rows(batch_df), batch_id),
        )

    def _set_aside(self, failed: DataFrame, batch_id: BatchId) -> None:
        failed = failed.withColumn(
            "published_day", day_of(F.col("published_at"))
        ).select(*self.dead_letters.schema)
        existing = self.dead_letters.read(self.dead_letters.partitions_of(failed))
        self.dead_letters.append(
            failed.distinct().join(existing, "message_id", "left_anti"), batch_id
        )


class ControlIngest(_WarehouseStream):
    """Loads a job's rows from ``raw_rows`` on its first queued event, ignoring duplicate events.

    The rows are bucketed by a hash of ``job_id`` at initialization, so each batch reads only the buckets it needs.
    """

    def __init__(
        self, warehouse: Warehouse, raw_rows: DataFrame, name: str = "control"
    ):
        super().__init__(warehouse, name)
        num_buckets = min(1 + raw_rows.count() // ROWS_PER_BUCKET, MAX_BUCKETS)
        self._bucket = F.pmod(F.xxhash64("job_id"), F.lit(num_buckets)).alias("bucket")
        self.raw = VersionedTable(
            self.spark,
            f"{self.path}/raw",
            {**RAW_TRIPS, "bucket": "int"},
            "bucket",
            ["job_id"],
        )
        self.raw.overwrite(raw_rows.select(*RAW_TRIPS, self._bucket))

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            parse_events(stream).filter("status = 'queued'").select("job_id"), "job_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        staged = self.raw.read(
            self.raw.partitions_of(batch_df.select(self._bucket))
        ).drop("bucket")
        load_rows(
            self.warehouse,
            staged.join(
                broadcast_if_small(batch_df, batch_df.count()), "job_id", "left_semi"
            ),
            batch_id,
        )
