"""Tests that retried plans match an uninterrupted run and that long-running plans keep disk usage bounded."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import faults, odd_tables, rows
from tests.compare import assert_same_rows
from tests.rows import HEADER, NOON, event, fields, line, make_trip
from tripmill.jobs.loading import load_rows, quarantine
from tripmill.operators.cleaning import validate_rows
from tripmill.plans import files, streams, upkeep
from tripmill.plans.outputs import open_seeded_warehouse
from tripmill.schemas import COUNTER_COLUMNS, RAW_TRIPS
from tripmill.sources.versioned import MAX_SMALL_WRITES, VersionedTable
from tripmill.streaming.base import RETAINED_VERSIONS, StreamJob
from tripmill.streaming.ingest import FileIngest

INPUT_ROWS_BY_JOB = {
    "a": [(0, "Veldmarrow"), (1, "Veldmarrow"), (2, "")],
    "b": [(1, "Veldmarrow"), (3, "Veldmarrow")],
}
EXPECTED_OUTCOMES = [("a", "completed", 3, 1, 1), ("b", "completed", 2, 1, 0)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one existing trip at minute 0, plus the same five input rows as raw rows, uploads and messages."""
    tables = {
        "trips": [make_trip(1, ingestion_job_id="a")],
        "raw_trips": [],
        "uploads": [],
        "trip_messages": [],
    }
    for hour, (job_id, input_rows) in enumerate(INPUT_ROWS_BY_JOB.items()):
        received_at, lines = NOON + timedelta(hours=hour), [
            line(minute, region=region) for minute, region in input_rows
        ]
        tables["raw_trips"] += rows.make_job_rows(
            job_id,
            [fields(minute, region=region) for minute, region in input_rows],
            received_at,
        )
        tables["uploads"].append(
            rows.make_upload(
                job_id, "\n".join([HEADER, *lines]), received_at=received_at
            )
        )
        tables["trip_messages"] += [
            rows.make_message(10 * hour + i, payload, received_at)
            for i, payload in enumerate(lines)
        ]
    return odd_tables.write(tmp_path_factory.mktemp("sent"), tables)


@pytest.mark.parametrize("plan", [files.ingest_csv_uploads])
@pytest.mark.parametrize(
    "commit", ["start", "trips", "quarantine", "progress", "finish"]
)
def test_load_recovers_from_failure_at_any_commit(
    spark, data_dir, tmp_path, plan, commit
):
    warehouse = open_seeded_warehouse(spark, data_dir, tmp_path)
    table = {"trips": warehouse.trips, "quarantine": warehouse.failed_rows}.get(
        commit, warehouse.log.states
    )
    with faults.breaks_when_committing(
        table, after_commits={"progress": 1, "finish": 2}.get(commit, 0)
    ):
        plan(spark, data_dir, tmp_path)
    assert plan(spark, data_dir, tmp_path).count() == 2

    assert_same_rows(
        warehouse.log.records().select("job_id", "status", *COUNTER_COLUMNS),
        EXPECTED_OUTCOMES,
    )
    stored_df = warehouse.trips.read().selectExpr("minute(trip_ts)", "ingestion_job_id")
    assert_same_rows(stored_df, [(0, "a"), (1, "a"), (3, "b")])
    assert_same_rows(
        warehouse.failed_rows.read().select("job_id", "failed_field"), [("a", "region")]
    )
    events = sorted(warehouse.log.events().collect())
    assert len({row.event_no for row in events}) == len(events)
    for job_id in INPUT_ROWS_BY_JOB:
        event_names = [row.event for row in events if row.job_id == job_id]
        assert event_names.index("completed") == len(event_names) - 1


@pytest.mark.parametrize("second_part", ["row_no > 2", "true"])
def test_job_counters_accumulate_across_partial_loads(spark, warehouse, second_part):
    raw_df = rows.raw(
        spark, a=[fields(0), fields(region=""), fields(1), fields(datetime="never")]
    )
    for predicate in ("row_no <= 2", second_part, second_part):
        load_rows(warehouse, raw_df.filter(predicate))
    assert warehouse.log.records().select(*COUNTER_COLUMNS).collect() == [(4, 2, 2)]
    assert_same_rows(warehouse.failed_rows.read().select("row_no"), [(2,), (4,)])
    assert warehouse.log.events().count() == 4


def test_quarantine_reads_only_affected_date_partitions(spark, warehouse):
    old_df = rows.create_dataframe(
        spark,
        rows.make_job_rows("old", [fields(region="")], datetime(2024, 1, 1)),
        RAW_TRIPS,
    )
    quarantine(warehouse, validate_rows(old_df))
    assert quarantine(
        warehouse, validate_rows(rows.raw(spark, new=[fields(region="")]))
    ) == ["2025-03-04"]


@pytest.mark.parametrize(
    ("plan", "columns", "expected"),
    [
        (streams.message_stream_ingest, ["minute(trip_ts)"], [(1,), (3,)]),
        (streams.stream_ingest_files, ["minute(trip_ts)"], [(1,), (3,)]),
        (upkeep.incremental_daily_groups, ["count_before", "trip_count"], [(1, 3)]),
    ],
)
def test_plan_interrupted_after_first_batch_returns_full_result_on_retry(
    spark, data_dir, tmp_path, plan, columns, expected
):
    with faults.breaks_when_committing(
        open_seeded_warehouse(spark, data_dir, tmp_path).trips, after_commits=1
    ):
        plan(spark, data_dir, tmp_path)
    assert_same_rows(plan(spark, data_dir, tmp_path).selectExpr(*columns), expected)
    for input_dir in tmp_path.rglob("inbox"):
        assert spark.read.parquet(str(input_dir)).count() == 5


def test_watch_reports_empty_file_when_no_other_files_arrive(
    spark, warehouse, tmp_path
):
    (tmp_path / "watched").mkdir()
    (tmp_path / "watched" / "empty.csv").touch()
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            FileIngest(warehouse, tmp_path / "watched").watch,
            "1 second",
            sweep_seconds=1,
        )
        deadline = time.monotonic() + 120
        while (
            warehouse.log.states.version().number < 3
            and not watch_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active:
            query.stop()
        watch_future.result()
    assert warehouse.log.records().select("source_name", "status").collect() == [
        ("empty", "failed")
    ]


def test_deletion_and_compaction_remove_obsolete_data_files(spark, tmp_path):
    trips = [
        make_trip(i, (i, i), ingestion_job_id=job_id, created_at=NOON + timedelta(i))
        for i, job_id in enumerate("abb")
    ]
    tables = {
        "trips": trips,
        "ingestion_jobs": map(rows.job, "ab"),
        "job_events": [event(1, "a", "failed")],
    }
    input_dir = odd_tables.write(tmp_path, tables)
    for plan, expected in (
        (upkeep.delete_failed_jobs, [1, 2]),
        (upkeep.compact_trip_store, [0, 1, 2]),
    ):
        output_dir = tmp_path / plan.__name__
        assert plan(spark, input_dir, output_dir).count() == 1
        ids_per_file = (
            pq.ParquetFile(path).read()["trip_id"]
            for path in output_dir.glob("warehouse/trips/**/*.parquet")
        )
        assert (
            sorted(
                trip_id for trip_ids in ids_per_file for trip_id in trip_ids.to_pylist()
            )
            == expected
        )


class AppendSink(StreamJob):
    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/lines", {"value": "string"})

    def transform(self, stream_df):
        return stream_df

    def apply(self, batch_df, batch_id):
        self.table.append(batch_df, batch_id)


def test_write_directory_count_stays_bounded_across_micro_batches(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for i in range(30):
        (input_dir / f"{i}.txt").write_text(str(i))
    job = AppendSink(spark, tmp_path)
    job.catch_up(spark.readStream.option("maxFilesPerTrigger", 1).text(str(input_dir)))
    assert_same_rows(job.table.read(), [(str(i),) for i in range(30)])
    assert len(job.table.version().partitions[""]) < MAX_SMALL_WRITES
    assert (
        len(list(Path(tmp_path, "lines").glob("write=*")))
        <= MAX_SMALL_WRITES + RETAINED_VERSIONS
    )
