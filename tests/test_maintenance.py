from datetime import date, datetime, timedelta

from tests import faults, rows
from tests.compare import assert_same_rows, sql_rows
from tests.rows import NOON, event, fields, make_trip
from tripmill.jobs import maintenance
from tripmill.jobs.loading import append_new_trips
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.events import build_job_records
from tripmill.operators.groups import daily_groups
from tripmill.plans import upkeep, upkeep_sql
from tripmill.schemas import INGESTION_JOBS

OLD_TIMESTAMP = datetime(2024, 1, 3)


def test_daily_groups_refresh_only_changed_partitions(spark, warehouse):
    warehouse.trips.overwrite(
        rows.trips(spark, [make_trip(1), make_trip(2, at=OLD_TIMESTAMP)])
    )
    assert maintenance.refresh_daily_groups(warehouse) == ["2024-01-01", "2025-03-03"]
    for expected in (["2025-03-03"], []):
        append_new_trips(
            warehouse.trips, clean_trips(rows.raw(spark, a=[fields(0), fields(1)]))
        )
        assert maintenance.refresh_daily_groups(warehouse) == expected
    warehouse.trips.replace(["2024-01-01"], rows.trips(spark, []))
    assert maintenance.refresh_daily_groups(warehouse) == ["2024-01-01"]
    assert_same_rows(
        warehouse.daily_groups.read(), daily_groups(warehouse.trips.read())
    )


def test_canonicalize_is_idempotent(spark, warehouse):
    first = make_trip(
        2,
        "POINT (21.30 47.9)",
        region="Veldmarrow\t",
        ingestion_job_id="first",
        created_at=OLD_TIMESTAMP,
    )
    store = warehouse.trips
    changes = maintenance.canonicalize(
        store, rows.trips(spark, [make_trip(1), first, make_trip(3, "nowhere")])
    )
    assert_same_rows(
        changes.select("trip_id", "action", "kept_trip_id"),
        [(1, "dropped", 2), (2, "rehashed", 2)],
    )
    expected = [
        make_trip(2, ingestion_job_id="first", created_at=OLD_TIMESTAMP),
        make_trip(3, "nowhere"),
    ]
    assert_same_rows(store.read(), rows.trips(spark, expected).select(*store.schema))
    assert maintenance.canonicalize(store, store.read()).isEmpty()


def test_delete_failed_jobs_can_empty_partition_and_recovers_from_commit_failure(
    spark, warehouse
):
    next_week = NOON + timedelta(weeks=1)
    loads = [
        (OLD_TIMESTAMP, "bad"),
        (NOON, "bad"),
        (NOON, "good"),
        (next_week, "good"),
        (next_week, "unregistered"),
    ]
    trips = [
        make_trip(i, (i, i), at=trip_ts, ingestion_job_id=job_id)
        for i, (trip_ts, job_id) in enumerate(loads)
    ]
    warehouse.trips.overwrite(rows.trips(spark, trips))
    job_statuses = [
        ("bad", "failed"),
        ("good", "completed"),
        ("good", "failed"),
        ("unregistered", "failed"),
    ]
    events = rows.events(
        spark, [event(i, *job_status) for i, job_status in enumerate(job_statuses)]
    )
    warehouse.log.adopt(
        build_job_records(
            rows.create_dataframe(
                spark, map(rows.job, ("bad", "good")), INGESTION_JOBS
            ),
            events,
        )
    )

    with faults.breaks_when_committing(warehouse.log.states):
        maintenance.delete_failed_jobs(warehouse)
    assert maintenance.delete_failed_jobs(warehouse).isEmpty()
    assert sorted(row.trip_id for row in warehouse.trips.read().collect()) == [2, 3, 4]
    assert [row.job_id for row in warehouse.log.records().collect()] == ["good"]
    assert warehouse.trips.changed_partitions(1) == ["2024-01-01", "2025-03-03"]


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    store = warehouse.trips
    store.append(rows.trips(spark, [make_trip(-1, at=OLD_TIMESTAMP)]))
    for batch in range(6):
        store.append(
            rows.trips(
                spark, [make_trip(40 * batch + i, (batch, i)) for i in range(40)]
            )
        )
    rows_before = store.read().collect()

    with faults.breaks_when_committing(store):
        maintenance.compact(store, rows_per_file=100)
    assert maintenance.compact(store, rows_per_file=100) == ["2025-03-03"]
    assert maintenance.compact(store, rows_per_file=100) == []
    assert_same_rows(store.read(), rows_before)
    file_counts = dict(
        maintenance.partition_sizes(store).select("week_start", "files").collect()
    )
    assert file_counts[date(2024, 1, 1)] == 1 and file_counts[date(2025, 3, 3)] <= 2


def test_compaction_writes_one_file_per_task(spark, warehouse):
    store = warehouse.trips
    weeks = [*range(12), *[5] * 44]
    for batch in range(7):
        trips = [
            make_trip(100 * batch + i, (batch, i), at=NOON + timedelta(weeks=week))
            for i, week in enumerate(weeks)
        ]
        store.append(rows.trips(spark, trips))
    rows_before = store.read().collect()

    assert len(maintenance.compact(store, rows_per_file=100)) == 12
    task_ids = [
        int(file.path.rpartition("/part-")[2][:5]) for file in store.files().collect()
    ]
    assert sorted(task_ids) == list(range(11 + 3))
    assert_same_rows(store.read(), rows_before)


def test_compaction_leaves_one_file_per_small_partition(spark, odd_dir):
    weeks = upkeep.compact_trip_store(spark, odd_dir).collect()
    assert_same_rows(
        (week[:5] for week in weeks), sql_rows(odd_dir, upkeep_sql.WEEK_CONTENTS)
    )
    assert {week.files_after for week in weeks} == {1}
    assert max(week.files_before for week in weeks) > 1
