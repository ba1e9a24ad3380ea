"""Plans that run the streaming jobs against archived uploads, messages and events.

Each archive is replayed in full over several batches. The stream stops after each batch and resumes from its
checkpoint for the next. Results are read from the stream's sink tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.cleaning import clean_trips
from tripmill.operators.dedupe import exclude_stored_trips
from tripmill.plans.outputs import output_path, open_seeded_warehouse
from tripmill.sources.landing import land_uploads
from tripmill.sources.replay import split_by_arrival, replay
from tripmill.sources.tables import read_raw_rows, read_table, read_uploads
from tripmill.streaming.base import StreamJob
from tripmill.streaming.ingest import ControlIngest, FileIngest, MessageIngest
from tripmill.streaming.job_status import (
    EventArchive,
    LiveJobTable,
    HeartbeatMonitor,
    StatusFeed,
)
from tripmill.streaming.live_counts import (
    LiveBoxCounts,
    LiveDailyGroups,
    LiveFailureRates,
    LiveRegionLeaderboard,
)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploads as they arrive in the landing directory and return the inserted trips."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    job = FileIngest(warehouse, output_path(spark, output, "landing"))
    for uploads_df in split_by_arrival(read_uploads(spark, data_dir), "received_at"):
        land_uploads(uploads_df, job.folder)
        job.catch_up(job.arrivals())
    inserted_df = warehouse.loaded_trips()
    return inserted_df.select(
        "row_hash", "region", "datasource", "trip_ts", "week_start", "ingestion_job_id"
    )


def message_stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest trip messages exactly once, quarantine invalid ones and return the inserted trips."""
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    _replay_messages(MessageIngest(warehouse), data_dir)
    inserted_df = warehouse.loaded_trips()
    return inserted_df.select(
        "row_hash",
        "region",
        "origin_wkt",
        "destination_wkt",
        "trip_ts",
        "datasource",
        "week_start",
    )


def control_event_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each job's raw rows when its queued event arrives.

    Returns each job's counters and its count of distinct trips absent from the input ``trips`` table.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, output)
    raw_df = read_raw_rows(spark, data_dir)
    _replay_events(ControlIngest(warehouse, raw_df), data_dir)
    job_hashes_df = clean_trips(raw_df).select("job_id", "row_hash").distinct()
    new_counts_df = (
        exclude_stored_trips(job_hashes_df, read_table(spark, data_dir, "trips"))
        .groupBy("job_id")
        .count()
    )
    jobs_df = (
        warehouse.log.records()
        .join(new_counts_df.toDF("job_id", "unseen_trips"), "job_id", "left")
        .fillna(0)
    )
    return jobs_df.select(
        "job_id", "rows_total", "rows_failed", "unseen_trips", "rows_processed"
    )


def stream_daily_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily similar-trip counts from the trip message stream."""
    job = LiveDailyGroups(spark, output_path(spark, output, "live_groups"))
    _replay_messages(job, data_dir)
    return job.table.read()


def stream_box_weekly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly trip counts for the bounding boxes in ``average_requests`` from the trip message stream."""
    requests_df = read_table(spark, data_dir, "average_requests")
    job = LiveBoxCounts(spark, output_path(spark, output, "live_boxes"), requests_df)
    _replay_messages(job, data_dir)
    return job.table.read()


def stream_failure_rate_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the rate of invalid trip messages over a one-hour sliding window and flag spikes."""
    job = LiveFailureRates(spark, output_path(spark, output, "live_failures"))
    _replay_messages(job, data_dir)
    return job.table.read().drop("window_day")


def stream_region_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each region's rank, weekly average and latest datasource from trip messages, seeded with ``trips``."""
    job = LiveRegionLeaderboard(
        spark,
        output_path(spark, output, "live_regions"),
        read_table(spark, data_dir, "trips"),
    )
    _replay_messages(job, data_dir)
    return job.table.read()


def stream_event_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive job status events to a typed table, quarantining malformed messages."""
    job = EventArchive(spark, output_path(spark, output, "event_archive"))
    _replay_events(job, data_dir)
    return job.messages()


def stream_job_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert status events into a table with one row per job, keeping the first terminal status published."""
    job = LiveJobTable(spark, output_path(spark, output, "live_jobs"))
    _replay_events(job, data_dir)
    return job.table.read().drop("first_seen")


def job_status_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, attach_after: int = 3
) -> DataFrame:
    """Return each job's status feed, snapshot first, for a subscriber joining ``attach_after`` seconds after job creation."""
    attached_at = F.col("created_at") + F.make_dt_interval(secs=F.lit(attach_after))
    subscriptions_df = read_table(spark, data_dir, "ingestion_jobs").withColumn(
        "attached_at", attached_at
    )
    job = StatusFeed(
        spark, output_path(spark, output, "status_feeds"), subscriptions_df
    )
    _replay_events(job, data_dir)
    return job.table.read().drop("day")


def stream_silent_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return past and ongoing gaps in running jobs' events that exceed the heartbeat interval."""
    job = HeartbeatMonitor(spark, output_path(spark, output, "silences"))
    _replay_events(job, data_dir)
    return job.silences()


def _replay_messages(job: StreamJob, data_dir: str) -> None:
    for stream in replay(
        read_table(job.spark, data_dir, "trip_messages"),
        "published_at",
        f"{job.path}/inbox",
    ):
        job.catch_up(stream)


def _replay_events(job: StreamJob, data_dir: str) -> None:
    for stream in replay(
        read_table(job.spark, data_dir, "job_events"), "event_no", f"{job.path}/inbox"
    ):
        job.catch_up(stream)
