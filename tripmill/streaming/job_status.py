"""Tables updated from the job status channel. Late and duplicate messages do not affect the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, week_of
from tripmill.operators.audit import (
    HEARTBEAT_SECONDS,
    ended_silences,
    find_stalled_jobs,
    running_jobs,
    status_feeds,
)
from tripmill.operators.events import parse_events, event_precedence, parse_payloads
from tripmill.schemas import JOB_EVENTS, JOB_STATE, TYPED_EVENTS
from tripmill.session import materialize, run_concurrently
from tripmill.sources.versioned import BatchId, VersionedTable
from tripmill.streaming.base import StreamJob
from tripmill.streaming.dedupe import deduplicate_stream

_ARCHIVED_EVENTS = {**TYPED_EVENTS, "event_week": "date"}


def _with_event_week(events: DataFrame) -> DataFrame:
    return events.withColumn("event_week", week_of(F.col("event_ts")))


class EventArchive(StreamJob):
    """Deduplicates messages, writing typed events to ``events`` and unparseable messages to ``dead_letters``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = VersionedTable(
            spark, f"{path}/events", _ARCHIVED_EVENTS, "event_week", ["job_id"]
        )
        self.dead_letters = VersionedTable(spark, f"{path}/dead_letters", JOB_EVENTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_payloads(stream), "event_no", "job_id")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            self.spark,
            lambda: self.events.append(
                _with_event_week(batch_df.filter("readable")), batch_id
            ),
            lambda: self.dead_letters.append(batch_df.filter("not readable"), batch_id),
        )

    def messages(self) -> DataFrame:
        """Return all archived messages with a ``readable`` flag and, for parsed events, their typed columns."""
        events = self.events.read().selectExpr(
            "event_no", "true as readable", *list(TYPED_EVENTS)[1:]
        )
        dead_letters = self.dead_letters.read().selectExpr(
            "event_no", "false as readable"
        )
        return events.unionByName(dead_letters, allowMissingColumns=True)


class LiveJobTable(StreamJob):
    """Upserts each job's current event into ``table``.

    The table is partitioned by the date the stream first saw each job, so a batch rewrites only recent partitions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = {
            "job_id": "string",
            "event_no": "bigint",
            **JOB_STATE,
            "updated_at": "timestamp_ntz",
        }
        self.table = VersionedTable(
            spark,
            f"{path}/jobs",
            {**schema, "first_seen": "date"},
            "first_seen",
            ["job_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        event = F.struct("event_no", *JOB_STATE, F.col("event_ts").alias("updated_at"))
        by_job = (
            parse_events(stream).withColumn("today", F.current_date()).groupBy("job_id")
        )
        return by_job.agg(
            F.min_by(event, event_precedence()).alias("event"),
            F.min("today").alias("first_seen"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(
            batch_df.select("job_id", "event.*", "first_seen"), ["job_id"], batch_id
        )


class StatusFeed(StreamJob):
    """Maintains each subscriber's message feed in ``table``. See ``operators.audit.status_feeds``.

    ``subscriptions`` has a ``job_id`` and an ``attached_at`` timestamp. A late event can change a feed from its snapshot
    onward, so feeds are recomputed for every job in a batch. Events and feeds are both partitioned by subscription
    date, so a batch reads only the partitions for its jobs.
    """

    def __init__(self, spark: SparkSession, path: str, subscriptions: DataFrame):
        super().__init__(spark, path)
        self._subscriptions = subscriptions.select(
            "job_id", "attached_at", day_of(F.col("attached_at")).alias("day")
        )
        self._events = VersionedTable(
            spark, f"{path}/events", {**TYPED_EVENTS, "day": "date"}, "day"
        )
        schema = {
            "job_id": "string",
            "seq": "bigint",
            "event": "string",
            **JOB_STATE,
            "day": "date",
        }
        self.table = VersionedTable(
            spark, f"{path}/feeds", schema, "day", ["job_id", "seq"]
        )
        if not self.table.exists():
            self.table.overwrite(
                status_feeds(
                    self._subscriptions, self._events.read().drop("day").limit(0)
                )
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_events(stream)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_jobs = materialize(
            self._subscriptions.join(
                batch_df.select("job_id").distinct(), "job_id", "left_semi"
            )
        )
        days = self.table.partitions_of(affected_jobs)
        self._events.append(batch_df.distinct().join(affected_jobs, "job_id"), batch_id)
        feeds = status_feeds(
            affected_jobs,
            self._events.read(days)
            .drop("day")
            .join(affected_jobs, "job_id", "left_semi"),
        )
        unchanged = self.table.read(days).join(affected_jobs, "job_id", "left_anti")
        self.table.replace(
            days, unchanged.unionByName(feeds.drop("attached_at")), batch_id
        )

    def feed_of(self, job_id: str) -> DataFrame:
        """Return a job's feed messages in sequence order."""
        return (
            self.table.read()
            .filter(F.col("job_id") == job_id)
            .drop("day")
            .orderBy("seq")
        )


class HeartbeatMonitor(StreamJob):
    """Tracks heartbeat gaps in running jobs: ``ended`` holds gaps closed by an event, and ``ongoing`` holds open gaps.

    An open gap is measured up to the latest event across all jobs. The state store tracks each job's event dates,
    so a batch reads only those archive partitions to recompute the gaps for its jobs.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold_seconds: float = HEARTBEAT_SECONDS,
    ):
        super().__init__(spark, path)
        self.longer_than = threshold_seconds
        gap_start_schema = {
            "job_id": "string",
            "event_no": "bigint",
            "silent_from": "timestamp_ntz",
        }
        gap_schema = {
            **gap_start_schema,
            "silent_seconds": "double",
            "still_open": "boolean",
        }
        self._events = VersionedTable(
            spark, f"{path}/events", {**TYPED_EVENTS, "event_day": "date"}, "event_day"
        )
        self._running = VersionedTable(spark, f"{path}/running_jobs", gap_start_schema)
        self.ended = VersionedTable(
            spark, f"{path}/ended_silences", {**gap_schema, "day": "date"}, "day"
        )
        self.ongoing = VersionedTable(spark, f"{path}/ongoing_silences", gap_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        events = parse_events(stream).withColumn("event_day", day_of(F.col("event_ts")))
        days_by_job = events.groupBy("job_id").agg(
            F.collect_set("event_day").alias("days")
        )
        return events.unionByName(days_by_job, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_jobs, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                batch_df.filter("days is not null").select("job_id", "days")
            ),
            lambda: self._events.append(
                batch_df.filter("days is null").drop("days").distinct(), batch_id
            ),
        )
        days = self.ended.partitions_of(
            affected_jobs.select(F.explode("days").alias("day"))
        )
        events = self._events.read(days).join(affected_jobs, "job_id", "left_semi")
        run_concurrently(
            self.spark,
            lambda: self._update_ended(affected_jobs, events, days, batch_id),
            lambda: self._update_ongoing(affected_jobs, events, batch_id),
        )

    def silences(self) -> DataFrame:
        """Return all heartbeat gaps, both ended and ongoing."""
        return self.ended.read().drop("day").unionByName(self.ongoing.read())

    def _update_ended(
        self,
        affected_jobs: DataFrame,
        events: DataFrame,
        days: list[str],
        batch_id: BatchId,
    ) -> None:
        recomputed = ended_silences(events, self.longer_than).withColumn(
            "day", day_of(F.col("silent_from"))
        )
        unchanged = self.ended.read(days).join(affected_jobs, "job_id", "left_anti")
        self.ended.replace(days, unchanged.unionByName(recomputed), batch_id)

    def _update_ongoing(
        self, affected_jobs: DataFrame, events: DataFrame, batch_id: BatchId
    ) -> None:
        unchanged = self._running.read().join(affected_jobs, "job_id", "left_anti")
        running = self._running.overwrite(
            unchanged.unionByName(running_jobs(events)), batch_id
        )
        latest_day_events = self._events.read([max(self._events.version().partitions)])
        max_event_ts = latest_day_events.select(F.max("event_ts")).scalar()
        self.ongoing.overwrite(
            find_stalled_jobs(running, max_event_ts, self.longer_than), batch_id
        )
