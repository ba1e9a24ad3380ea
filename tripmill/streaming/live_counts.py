"""Streaming aggregations over trip messages. Each trip is counted once, even with duplicate or late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import day_of
from tripmill.operators.boxes import filter_box_requests, match_boxes
from tripmill.operators.cleaning import clean_trips, validate_fields, split_messages
from tripmill.operators.dedupe import get_new_trips
from tripmill.operators.enrich import with_calendar, with_cells
from tripmill.operators.regions import (
    aggregate_activity,
    merge_activity,
    build_region_leaderboard,
)
from tripmill.schemas import COORDINATE_COLUMNS, DAILY_GROUPS, GROUP_KEYS
from tripmill.session import run_concurrently
from tripmill.sources.versioned import BatchId, VersionedTable
from tripmill.streaming.base import StreamJob
from tripmill.streaming.dedupe import deduplicate_stream


def _trips(messages: DataFrame) -> DataFrame:
    return with_calendar(clean_trips(split_messages(messages)))


class LiveDailyGroups(StreamJob):
    """Maintain daily counts of similar trips in ``table``. Each micro-batch rewrites only affected day partitions."""

    output_mode = "update"
    _KEYS = (*GROUP_KEYS, "week_start", "day_date")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(
            spark, f"{path}/daily_groups", DAILY_GROUPS, "day_date"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped_df = deduplicate_stream(
            with_cells(_trips(stream)).select("row_hash", *self._KEYS), "row_hash"
        )
        return deduped_df.groupBy(*self._KEYS).agg(F.count("*").alias("trip_count"))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch_df, self._KEYS, batch_id)


class LiveBoxCounts(StreamJob):
    """Keeps ``table``, the trips per week of each box among the weekly-average ``requests``, current."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, requests: DataFrame):
        super().__init__(spark, path)
        self.boxes = filter_box_requests(requests)
        schema = {"request_id": "bigint", "week_start": "date", "trip_count": "bigint"}
        self.table = VersionedTable(spark, f"{path}/box_counts", schema, "week_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped_df = deduplicate_stream(
            _trips(stream).select(
                "row_hash", *COORDINATE_COLUMNS, "week_start", "day_date"
            ),
            "row_hash",
        )
        return (
            match_boxes(deduped_df, self.boxes)
            .groupBy("request_id", "week_start")
            .agg(F.count("*").alias("trip_count"))
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch_df, ["request_id", "week_start"], batch_id)


class LiveFailureRates(StreamJob):
    """Maintain message validation failure rates in ``table``, over 60-minute windows sliding every 15 minutes.

    A window is flagged with an alert when it has at least ``min_failures`` invalid messages and its failure rate
    exceeds ``1 / threshold_denominator``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_failures: int = 3,
        threshold_denominator: int = 5,
    ):
        super().__init__(spark, path)
        self.min_failures = min_failures
        self.one_in = threshold_denominator
        schema = {
            "window_start": "timestamp_ntz",
            "message_count": "bigint",
            "failed_count": "bigint",
            "failure_rate": "double",
            "alert": "boolean",
            "window_day": "date",
        }
        self.table = VersionedTable(
            spark, f"{path}/failure_rates", schema, "window_day"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        validated_df = validate_fields(split_messages(stream)).select(
            "message_id", "published_at", "is_valid"
        )
        windows = deduplicate_stream(validated_df, "message_id").groupBy(
            F.window("published_at", "60 minutes", "15 minutes")
        )
        return windows.agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("is_valid")).alias("failed"),
        ).selectExpr(
            "window.start as window_start",
            "messages as message_count",
            "failed as failed_count",
            "failed / messages as failure_rate",
            f"failed >= {self.min_failures} and failed * {self.one_in} > messages as alert",
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(
            batch_df.withColumn("window_day", day_of(F.col("window_start"))),
            ["window_start"],
            batch_id,
        )


class LiveRegionLeaderboard(StreamJob):
    """Maintain each region's rank, weekly average and latest trip in ``table``, bootstrapped from ``history``.

    State consists of the trips already counted, partitioned by week, and aggregates per region and week. Each
    micro-batch reads only the trip partitions for its own weeks, but reads the aggregates in full.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        trip_fields = {
            "row_hash": "string",
            "region": "string",
            "datasource": "string",
            "trip_ts": "timestamp_ntz",
        }
        latest_fields = {
            "latest_trip_ts": "timestamp_ntz",
            "latest_datasource": "string",
        }
        activity_schema = {
            "region": "string",
            "week_start": "date",
            "trip_count": "bigint",
            **latest_fields,
        }
        rank_fields = {
            "region": "string",
            "region_rank": "bigint",
            "trip_count": "bigint",
        }
        self._counted = VersionedTable(
            spark,
            f"{path}/counted_trips",
            {**trip_fields, "week_start": "date"},
            "week_start",
        )
        self._tallies = VersionedTable(spark, f"{path}/weekly_tallies", activity_schema)
        self.table = VersionedTable(
            spark,
            f"{path}/board",
            {**rank_fields, "average_trips_per_week": "double", **latest_fields},
        )
        if not self.table.exists():
            self._start_from(with_calendar(history))

    def transform(self, stream: DataFrame) -> DataFrame:
        return _trips(stream).select(*self._counted.schema)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        existing_df = self._counted.read(self._counted.partitions_of(batch_df))
        new_trips_df = self._counted.append(
            get_new_trips(batch_df, existing_df, ["trip_ts"], batch_df.count()),
            batch_id,
        )
        partial_aggs_df = self._tallies.read().unionByName(
            aggregate_activity(new_trips_df, "region", "week_start").drop("part_count")
        )
        activity_df = self._tallies.overwrite(
            merge_activity(partial_aggs_df, "region", "week_start"), batch_id
        )
        self.table.overwrite(build_region_leaderboard(activity_df), batch_id)

    def _start_from(self, history: DataFrame) -> None:
        _, activity_df = run_concurrently(
            self.spark,
            lambda: self._counted.overwrite(history),
            lambda: self._tallies.overwrite(
                aggregate_activity(history, "region", "week_start")
            ),
        )
        self.table.overwrite(build_region_leaderboard(activity_df))
