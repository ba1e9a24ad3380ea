import json

from tests import faults, rows
from tests.compare import assert_same_rows
from tests.rows import fields
from tripmill.jobs.loading import load_rows, resume_loads
from tripmill.operators import load_reports
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.dedupe import get_new_trips
from tripmill.operators.events import parse_events
from tripmill.schemas import COUNTER_COLUMNS, TYPED_EVENTS
from tripmill.sources.tables import read_table


def get_job_outcomes(warehouse):
    return {
        job[0]: job[1:]
        for job in warehouse.log.records()
        .select("job_id", "status", *COUNTER_COLUMNS)
        .collect()
    }


def test_load_counts_quarantines_and_deduplicates_idempotently(spark, warehouse):
    raw = rows.raw(
        spark,
        b=[fields(0), fields(0), fields(1, origin_coord="INVALID")],
        a=[fields(0), fields(2)],
    )
    load_rows(warehouse, raw)
    assert get_job_outcomes(warehouse) == {
        "b": ("completed", 3, 1, 1),
        "a": ("completed", 2, 1, 0),
    }
    stored = warehouse.trips.read().collect()
    assert sorted((trip.trip_ts.minute, trip.ingestion_job_id) for trip in stored) == [
        (0, "b"),
        (2, "a"),
    ]
    job = warehouse.log.records().first()
    assert job.started_at <= stored[0].created_at <= job.finished_at

    events = warehouse.log.events()
    assert events.filter("job_id = 'b'").orderBy("event_no").select(
        "event", *COUNTER_COLUMNS
    ).collect() == [
        ("queued", 0, 0, 0),
        ("processing", 0, 0, 0),
        ("progress", 3, 0, 1),
        ("completed", 3, 1, 1),
    ]
    assert all(len(json.loads(row.payload)) == 8 for row in events.collect())
    assert_same_rows(
        parse_events(events.select("event_no", "payload")), events.select(*TYPED_EVENTS)
    )

    records = warehouse.log.records().collect()
    with faults.breaks_when_committing(warehouse.trips):
        load_rows(warehouse, raw)
    load_rows(warehouse, raw)
    assert_same_rows(warehouse.trips.read(), stored)
    assert_same_rows(warehouse.log.records(), records)
    assert_same_rows(warehouse.log.events(), events)
    assert warehouse.failed_rows.read().select(
        "job_id", "row_no", "reason"
    ).collect() == [("b", 3, "malformed")]


def test_interrupted_load_marks_jobs_failed_and_can_be_resumed(spark, warehouse):
    raw = rows.raw(spark, a=[fields(0), fields(1), fields(region="")], done=[fields(2)])
    load_rows(warehouse, raw.filter("job_id = 'done'"))
    with faults.breaks_when_committing(warehouse.trips):
        load_rows(warehouse, raw.filter("job_id = 'a'"))
    assert (
        faults.ERROR_MESSAGE
        in warehouse.log.records().filter("status = 'failed'").first().error_message
    )
    assert warehouse.trips.read().count() == 1

    with faults.breaks_when_committing(warehouse.log.states, after_commits=2):
        resume_loads(warehouse, raw, warehouse.log.records())
    assert warehouse.trips.read().count() == 3

    resume_loads(warehouse, raw, warehouse.log.records())
    assert get_job_outcomes(warehouse) == {
        "a": ("completed", 3, 2, 1),
        "done": ("completed", 1, 1, 0),
    }
    assert (warehouse.trips.read().count(), warehouse.failed_rows.read().count()) == (
        3,
        1,
    )


def test_counters_are_correct_when_recomputed_after_append(spark, warehouse):
    with faults.losing_executors(spark):
        load_rows(
            warehouse,
            rows.raw(spark, a=[fields(0), fields(0), fields(1), fields(region="")]),
        )
    assert get_job_outcomes(warehouse) == {"a": ("completed", 4, 2, 1)}
    assert warehouse.trips.read().count() == 2


def test_small_and_large_loads_find_the_same_new_trips(spark, tiny_dir):
    trips = clean_trips(read_table(spark, tiny_dir, "raw_trips"))
    stored = read_table(spark, tiny_dir, "trips")
    assert_same_rows(
        get_new_trips(trips, stored, row_count=500),
        get_new_trips(trips, stored, row_count=10**12),
    )


def test_progress_events_are_independent_of_block_boundaries(spark):
    records = [
        fields(i % 30, **({"region": None} if i % 4 == 0 else {})) for i in range(60)
    ]
    expected = [(0, "queued", 0, 0, 0), (1, "processing", 0, 0, 0)]
    seen = set()
    failed = 0
    for total, row in enumerate(records, 1):
        if row["region"] is None:
            failed += 1
            continue
        seen.add(row["datetime"])
        if (total - failed) % 5 == 0:
            expected.append((len(expected), "progress", total, len(seen), failed))
    expected.append((len(expected), "completed", 60, len(seen), failed))
    events = load_reports.progress_events(
        rows.raw(spark, a=records), rows.trips(spark, []), every=5, block_size=7
    )
    assert_same_rows(events.select("seq", "event", *COUNTER_COLUMNS), expected)


def test_job_overlaps_count_each_shared_trip_once_per_job_pair(spark):
    jobs = {f"job{i:02}": [fields(0), fields(1), fields(2 + i % 2)] for i in range(12)}
    overlaps = load_reports.job_overlaps(rows.raw(spark, **jobs), stripe_size=2)
    expected = [
        (a, b, 3 if jobs[a] == jobs[b] else 2) for a in jobs for b in jobs if a < b
    ]
    assert_same_rows(overlaps.select("job_a", "job_b", "shared_trips"), expected)
