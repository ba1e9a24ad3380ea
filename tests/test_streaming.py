"""Tests that streaming results match batch results despite out-of-order messages, duplicates and mid-stream failures."""

import os
import random
from datetime import UTC, datetime
from operator import attrgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import faults, odd_tables, rows
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.rows import HEADER, event, fields, line
from tripmill.plans import streams, streams_sql
from tripmill.schemas import COUNTER_COLUMNS, INPUT_TABLES, to_ddl
from tripmill.sources.kafka import to_trip_messages
from tripmill.sources.landing import land_uploads
from tripmill.sources.tables import read_table, read_trips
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


@pytest.fixture
def play_roughly(spark, tmp_path):
    def replay_with_faults(job, table_name, failing_table_attr, records=None):
        records = records or odd_tables.build()[table_name]
        random.Random(5).shuffle(records)
        schema = INPUT_TABLES[table_name]
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(to_ddl(schema)).parquet(str(input_dir))

        pq.write_table(
            rows.arrow_table(records[: len(records) * 2 // 3], schema),
            input_dir / "first.parquet",
        )
        job.catch_up(stream_df)
        pq.write_table(
            rows.arrow_table(records[len(records) // 3 :], schema),
            input_dir / "second.parquet",
        )
        with faults.breaks_when_committing(attrgetter(failing_table_attr)(job)):
            job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job

    return replay_with_faults


def test_daily_groups(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(LiveDailyGroups(spark, tmp_path), "trip_messages", "table")
    assert_matches_sql(job.table.read(), odd_dir, streams_sql.STREAM_DAILY_GROUPS)


def test_running_stream_keeps_table_up_to_date(spark, tmp_path):
    schema = INPUT_TABLES["trip_messages"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LiveDailyGroups(spark, tmp_path / "live")
    query = job.start(
        spark.readStream.schema(to_ddl(schema)).parquet(str(input_dir)),
        every="100 milliseconds",
    )
    try:
        for distinct_count in (2, 5):
            messages = [
                rows.make_message(i, line(i % distinct_count)) for i in range(1000)
            ]
            rows.create_dataframe(spark, messages, schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert [group.trip_count for group in job.table.read().collect()] == [
                distinct_count
            ]
    finally:
        query.stop()


def test_box_counts(spark, tmp_path, odd_dir, play_roughly):
    job = LiveBoxCounts(spark, tmp_path, read_table(spark, odd_dir, "average_requests"))
    play_roughly(job, "trip_messages", "table")
    assert_matches_sql(job.table.read(), odd_dir, streams_sql.STREAM_BOX_WEEKLY_COUNTS)


def test_failure_rates(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(LiveFailureRates(spark, tmp_path), "trip_messages", "table")
    assert_matches_sql(
        job.table.read().drop("window_day"),
        odd_dir,
        streams_sql.STREAM_FAILURE_RATE_WINDOWS,
    )


def test_region_leaderboard(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(
        LiveRegionLeaderboard(spark, tmp_path, read_table(spark, odd_dir, "trips")),
        "trip_messages",
        "table",
    )
    assert_matches_sql(job.table.read(), odd_dir, streams_sql.STREAM_REGION_BOARD)


def test_event_archive(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(EventArchive(spark, tmp_path), "job_events", "dead_letters")
    assert_matches_sql(job.messages(), odd_dir, streams_sql.STREAM_EVENT_ARCHIVE)
    assert job.dead_letters.read().filter("payload = 'ping'").count() == 1


def test_job_table(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(LiveJobTable(spark, tmp_path), "job_events", "table")
    assert_matches_sql(
        job.table.read().drop("first_seen"),
        odd_dir,
        streams_sql.STREAM_JOB_TABLE_UPSERT,
    )


def test_status_feed(spark, tmp_path, odd_dir, play_roughly):
    jobs_df = read_table(spark, odd_dir, "ingestion_jobs")
    job = StatusFeed(
        spark,
        tmp_path,
        jobs_df.withColumn("attached_at", F.expr("created_at + interval 3 seconds")),
    )
    play_roughly(job, "job_events", "table")
    assert_matches_sql(
        job.table.read().drop("day"), odd_dir, streams_sql.JOB_STATUS_FEED
    )
    assert job.feed_of("job-1").select("event", "status").collect() == [
        ("snapshot", "failed")
    ]


def test_heartbeat_gaps(spark, tmp_path, odd_dir, play_roughly):
    job = play_roughly(HeartbeatMonitor(spark, tmp_path), "job_events", "ongoing")
    assert_matches_sql(job.silences(), odd_dir, streams_sql.STREAM_SILENT_JOBS)


def test_messages_are_stored_or_dead_lettered_exactly_once(
    spark, warehouse, odd_dir, play_roughly
):
    warehouse.trips.overwrite(read_trips(spark, odd_dir))
    job = play_roughly(MessageIngest(warehouse), "trip_messages", "dead_letters")
    new_trip_hashes = [
        trip[:1] for trip in sql_rows(odd_dir, streams_sql.MESSAGE_STREAM_INGEST)
    ]
    invalid_message_ids = sql_rows(odd_dir, streams_sql.INVALID_MESSAGES)
    assert_same_rows(warehouse.loaded_trips().select("row_hash"), new_trip_hashes)
    assert_same_rows(
        job.dead_letters.read().filter("reason is not null").select("message_id"),
        invalid_message_ids,
    )


@pytest.mark.parametrize("breaking_table", ["warehouse.trips", "warehouse.log.states"])
def test_queued_job_is_loaded_and_reported_exactly_once(
    spark, warehouse, play_roughly, breaking_table
):
    raw_df = rows.raw(
        spark,
        **{
            job_id: [fields(i), fields(i), fields(region="")]
            for i, job_id in enumerate("abcdefg")
        },
    )
    control_events = [
        event(i, job_id, "queued") for i, job_id in enumerate("aabcdef")
    ] + [event(9, "g", "processing")]
    play_roughly(
        ControlIngest(warehouse, raw_df), "job_events", breaking_table, control_events
    )
    expected = [(job_id, "completed", 3, 1, 1) for job_id in "abcdef"]
    assert_same_rows(
        warehouse.log.records().select("job_id", "status", *COUNTER_COLUMNS), expected
    )
    events_df = warehouse.log.events()
    assert_same_rows(
        events_df.filter("status = 'completed'").select(
            "job_id", "event", *COUNTER_COLUMNS
        ),
        expected,
    )
    assert events_df.count() == 4 * len(expected)


def test_file_ingest_records_one_outcome_per_file_after_crash(warehouse, tmp_path):
    landing_dir = tmp_path / "watched [here]"
    landing_dir.mkdir()
    job = FileIngest(warehouse, landing_dir)
    (landing_dir / "a 100%.csv").write_text(f"{HEADER}\n{line(0)}\n")
    job.catch_up(job.arrivals())

    (landing_dir / "b.csv").write_text(f"{HEADER}\n{line(0)}\n{line(1)}\nshort\n")
    os.utime(landing_dir / "b.csv", (86_400, 86_400))
    (landing_dir / "c.csv").write_text("bad,header\n1,2\n")
    with faults.breaks_when_committing(warehouse.log.states, after_commits=2):
        job.catch_up(job.arrivals())
    job.catch_up(job.arrivals())
    (landing_dir / "empty.csv").touch()
    (landing_dir / "_hidden.csv").write_text(f"{HEADER}\n{line(5)}\n")
    job.catch_up(job.arrivals())

    expected = [("a 100%", "completed", 1, 1, 0), ("b", "completed", 3, 1, 1)]
    expected += [
        ("c", "failed", 0, 0, 0),
        ("empty", "failed", 0, 0, 0),
        ("_hidden", "failed", 0, 0, 0),
    ]
    assert_same_rows(
        warehouse.log.records().select("source_name", "status", *COUNTER_COLUMNS),
        expected,
    )
    assert warehouse.trips.read().count() == 2
    event_counts = dict(warehouse.log.events().groupBy("event").count().collect())
    assert event_counts == {
        "queued": 5,
        "processing": 5,
        "progress": 2,
        "completed": 2,
        "failed": 3,
    }


def test_file_backlog_is_ingested_in_single_batch(warehouse, tmp_path):
    landing_dir = tmp_path / "watched"
    landing_dir.mkdir()
    for i in range(10_001):
        (landing_dir / f"{i}.csv").write_text(f"{HEADER}\n{line(i)}\n")
    job = FileIngest(warehouse, landing_dir)
    job.catch_up(job.arrivals())
    assert warehouse.trips.version().number == 1
    assert warehouse.trips.read().count() == 10_001
    assert warehouse.log.records().groupBy(
        "status", *COUNTER_COLUMNS
    ).count().collect() == [("completed", 1, 1, 0, 10_001)]


def test_file_ingest_reuses_job_record_of_registered_upload(spark, warehouse, tmp_path):
    uploads = [
        rows.make_upload("first", f"{HEADER}\n{line()}", filename="out/monday.csv")
    ]
    job = FileIngest(warehouse, tmp_path / "landing")
    for _ in range(2):
        warehouse.log.queue(
            land_uploads(
                rows.create_dataframe(spark, uploads, INPUT_TABLES["uploads"]),
                job.folder,
            )
        )
        job.catch_up(job.arrivals())
    records_df = warehouse.log.records().select(
        "job_id", "source_name", "created_at", "status", "rows_processed"
    )
    assert records_df.collect() == [("first", "monday", rows.NOON, "completed", 1)]


def test_file_ingest_attributes_each_new_trip_to_a_source_job(spark, odd_dir):
    inserted_trips = streams.stream_ingest_files(spark, odd_dir).collect()
    job_ids_by_trip = {
        trip[:5]: trip[5] for trip in sql_rows(odd_dir, streams_sql.NEW_TRIPS_IN_FILES)
    }
    assert_same_rows((trip[:5] for trip in inserted_trips), job_ids_by_trip)
    assert all(
        trip.ingestion_job_id in job_ids_by_trip[trip[:5]] for trip in inserted_trips
    )


def test_control_event_ingest_stores_all_new_trips_across_jobs(spark, small_dir):
    jobs = streams.control_event_ingest(spark, small_dir).collect()
    *expected, total_row = sql_rows(small_dir, streams_sql.ANNOUNCED_JOBS_AND_TOTAL)
    assert_same_rows((job[:4] for job in jobs), expected)
    assert sum(job.rows_processed for job in jobs) == total_row[3]
    assert all(job.rows_processed <= job.unseen_trips for job in jobs)


def test_converts_kafka_records_to_trip_messages(spark):
    sent_at = datetime(2025, 3, 30, 2, 30, tzinfo=UTC)
    records = [(partition, 7, sent_at, line().encode()) for partition in (0, 1)]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = to_trip_messages(spark.createDataFrame(records, schema))
    assert messages_df.collect() == [
        (message_id, sent_at.replace(tzinfo=None), line())
        for message_id in (7, 2**48 + 7)
    ]
