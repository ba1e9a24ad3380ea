"""Tests that check reports on small datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests import brute, odd_tables, rows
from tests.compare import assert_same_rows
from tests.rows import HEADER, NOON, event, fields, job, line, make_trip, make_upload
from tripmill.plans.catalog import discover_plans

HOME = (21.3, 47.9)
WORK = (21.4, 47.8)
FAR = (-60.0, -30.0)
HOME_CELL = brute.geohash(*HOME)
WORK_CELL = brute.geohash(*WORK)
REGION, CAB = "Veldmarrow", "amber_cab"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
DAY, WEEK = timedelta(days=1), timedelta(weeks=1)


def after_noon(**offset):
    return NOON + timedelta(**offset)


def make_daily_trips(counts_by_day):
    timestamps = [
        after_noon(days=day, seconds=second)
        for day, count in counts_by_day.items()
        for second in range(count)
    ]
    return [make_trip(i, at=ts) for i, ts in enumerate(timestamps)]


@pytest.fixture
def report(spark, tmp_path):
    def assert_report_matches(plan_name, expected, **tables):
        assert_same_rows(
            discover_plans()[plan_name](spark, odd_tables.write(tmp_path, tables)),
            expected,
        )

    return assert_report_matches


def test_csv_header_report(report):
    invalid_csv = "region,region, datetime,,origin_coord\n1\n\n2\n"
    uploads = [
        make_upload("good", f"\ufeff\n{HEADER}\r\n{line()}"),
        make_upload("bad", invalid_csv),
        make_upload("no", "", filename="a.txt"),
    ]
    expected = [
        ("good", True, "", 0, 0, 1),
        ("bad", False, "datasource,datetime,destination_coord", 2, 1, 2),
    ]
    report("csv_header_report", expected, uploads=uploads)


def test_uploads_to_weekly_averages(report):
    csv_text = "\n".join(
        [
            HEADER,
            line(0),
            line(1),
            line(7 * 24 * 60),
            line(region=" New "),
            line(region=""),
        ]
    )
    expected = [(REGION, 2, 3, 2, 1.0, 1.5), ("New", 1, 1, 1, 0.0, 1.0)]
    report(
        "uploads_to_weekly_averages",
        expected,
        trips=[make_trip(1)],
        uploads=[make_upload("a", csv_text)],
    )


def test_job_counter_reconciliation(report):
    events = [
        event(1, "a", "completed", rows_processed=1),
        event(2, "b", "failed", rows_processed=3),
    ]
    events.append(event(3, "a", "failed", rows_processed=9))
    trips = [
        make_trip(i, (i, i), ingestion_job_id=job_id) for i, job_id in enumerate("abd")
    ]
    expected = [
        ("a", "completed", 1, 1, 0, "ok"),
        ("b", "failed", 3, 1, -2, "mismatch"),
    ]
    expected += [
        ("c", "queued", 0, 0, 0, "unfinished"),
        ("d", "queued", 0, 1, 1, "unregistered"),
    ]
    report(
        "job_counter_reconciliation",
        expected,
        ingestion_jobs=map(job, "abc"),
        job_events=events,
        trips=trips,
    )


def test_load_throughput_daily(report):
    events = [
        event(1, "a", "completed", 30, rows_total=10, rows_processed=8, rows_failed=1),
        event(2, "b", "completed", -5, rows_total=2, rows_processed=2),
        event(3, "c", "failed", 9, rows_total=4, rows_processed=3),
        event(4, "unknown", "completed", rows_total=99),
    ]
    expected = [(TUESDAY, "local", 4, 2, 1, 16, 13, 1, 15.0, 20.0)]
    report(
        "load_throughput_daily",
        expected,
        ingestion_jobs=map(job, "abcd"),
        job_events=events,
    )


def test_repeated_file_report(report):
    jobs = [job("b", file_hash="x"), job("a", file_hash="x"), job("alone")]
    jobs.append(
        job(
            "c",
            file_hash="x",
            original_filename="again.csv",
            created_at=after_noon(days=1),
        )
    )
    events = [
        event(1, "a", "completed", rows_total=7, rows_processed=6),
        event(2, "b", "failed", rows_total=5),
    ]
    report(
        "repeated_file_report",
        [("x", "a", 3, 2, after_noon(days=1), 5, 0)],
        ingestion_jobs=jobs,
        job_events=events,
    )


def test_batch_latency_percentiles(report):
    events = [
        event(i, "a", "processing", seconds, event="progress")
        for i, seconds in enumerate([0, 1, 4, 3, 5])
    ]
    events += [
        events[1],
        event(5, "a", "completed", 50),
        event(6, "a", "processing", 99, event="progress"),
    ]
    report(
        "batch_latency_percentiles",
        [(TUESDAY, 3, 2_000_000, *[3_000_000] * 3)],
        job_events=events,
    )


def test_job_event_sequence_audit(report):
    events = [
        event(1, "a", "queued"),
        event(2, "a", "completed", 5, rows_total=2),
        event(3, "a", "processing", 4),
    ]
    events += [
        event(4, "b", "processing"),
        event(5, "clean", "queued"),
        event(5, "clean", "queued"),
    ]
    expected = [("a", 2, "skipped_processing"), ("b", 4, "no_queued")]
    expected += [
        ("a", 3, violation)
        for violation in ("after_final", "counter_fell", "time_went_back")
    ]
    report("job_event_sequence_audit", expected, job_events=events)


def test_store_growth_daily(report):
    loaded_at = after_noon(days=2)
    trips = [make_trip(1), make_trip(2, FAR, created_at=loaded_at)]
    trips.append(
        make_trip(
            3, at=after_noon(weeks=1), created_at=loaded_at, ingestion_job_id="other"
        )
    )
    report(
        "store_growth_daily",
        [(TUESDAY, 1, 1, 1, 1, 0), (loaded_at.date(), 2, 2, 3, 2, 1)],
        trips=trips,
    )


def test_late_arrival_profile(report):
    seconds_until_monday = 5.5 * 86_400
    trips = [
        make_trip(i, (i, i), created_at=after_noon(seconds=lag))
        for i, lag in enumerate([-1, 0.5, 9, seconds_until_monday])
    ]
    report(
        "late_arrival_profile",
        [(CAB, 4, 0.5, seconds_until_monday, seconds_until_monday, 1)],
        trips=trips,
    )


def test_datasource_outages(report):
    trips = [
        *make_daily_trips({0: 1, 1: 2, 5: 3}),
        make_trip(9, at=after_noon(days=3), datasource="other"),
    ]
    report(
        "datasource_outages",
        [(CAB, TUESDAY + 2 * DAY, TUESDAY + 4 * DAY, 3, 2, 3)],
        trips=trips,
    )


def test_daily_volume_anomalies(report):
    trips = [
        *make_daily_trips({0: 1, 7: 6, 14: 7, 21: 9, 28: 19}),
        make_trip(99, at=after_noon(days=35), region="Other"),
    ]
    expected = [
        (REGION, TUESDAY + 4 * WEEK, 19, 6.5, "spike"),
        (REGION, TUESDAY + 5 * WEEK, 0, 8.0, "drop"),
    ]
    report("daily_volume_anomalies", expected, trips=trips)


def test_cell_flow_heatmap(report):
    flows = {HOME_CELL: (2, 1, 1, -1), brute.geohash(*FAR): (0, 1, 0, 1)}
    expected = [
        (precision, cell[:precision], "afternoon", *counts)
        for cell, counts in flows.items()
        for precision in (4, 5, 6)
    ]
    report(
        "cell_flow_heatmap",
        expected,
        trips=[make_trip(1, HOME, FAR), make_trip(2, HOME, HOME)],
    )


def test_commute_pairs(report):
    outbound_trips = [
        make_trip(hour, HOME, WORK, after_noon(hours=hour)) for hour in (-4, -3, 20)
    ]
    return_trips = [
        make_trip(hour, WORK, HOME, after_noon(hours=hour)) for hour in (7, 13, 49)
    ]
    report(
        "commute_pairs",
        [(REGION, HOME_CELL, WORK_CELL, 3, 2, 1, 1)],
        trips=outbound_trips + return_trips,
    )


def test_hotspot_areas(report):
    east, west = (179.999, 10), (-179.999, 10)
    routes = (
        [(east, west)] * 5
        + [(HOME, HOME)] * 2
        + [((lon, 1), (lon, 2)) for lon in range(5)]
    )
    trips = [
        make_trip(i, *route, after_noon(seconds=i)) for i, route in enumerate(routes)
    ]
    expected = [
        (brute.geohash(*point), 5, brute.geohash(*west), 2, 10)
        for point in (east, west)
    ]
    report("hotspot_areas", [*expected, (HOME_CELL, 4, HOME_CELL, 1, 4)], trips=trips)


def test_mislabelled_regions(report):
    trips = [
        *make_daily_trips({0: 3}),
        make_trip(7, HOME, HOME, region="veldmarrow"),
        make_trip(8, HOME, FAR, region="Other"),
    ]
    report("mislabelled_regions", [(7, "veldmarrow", REGION, 0.6)], trips=trips)


def test_peak_hour_by_region(report):
    midnight = after_noon(days=5.5)
    timestamps = [
        midnight + timedelta(minutes=minute) for minute in (-70, -10, 0, 49, 60)
    ]
    expected = [
        (REGION, MONDAY, timestamps[1], 3, 2),
        (REGION, MONDAY + WEEK, midnight, 2, 3),
    ]
    report(
        "peak_hour_by_region",
        expected,
        trips=[make_trip(i, at=ts) for i, ts in enumerate(timestamps)],
    )


def test_top_groups_per_week(report):
    origins = [(i, i) for i in range(1, 7)]
    trips = [
        *make_daily_trips({0: 2}),
        *(make_trip(10 + i, origin) for i, origin in enumerate(origins)),
    ]
    groups = [
        (HOME_CELL, 2),
        *(
            (cell, 1)
            for cell in sorted(brute.geohash(*origin) for origin in origins)[:4]
        ),
    ]
    expected = [
        (REGION, MONDAY, rank, cell, WORK_CELL, "afternoon", count, count / 8)
        for rank, (cell, count) in enumerate(groups, 1)
    ]
    report("top_groups_per_week", expected, trips=trips)


def test_recurring_trip_groups(report):
    trips = [
        *make_daily_trips({0: 2, 14: 1, 21: 1, 28: 1, 42: 1, 49: 1, 56: 1}),
        make_trip(20, WORK, HOME),
    ]
    expected = [(REGION, HOME_CELL, WORK_CELL, "afternoon", 3, MONDAY + 2 * WEEK, 7, 8)]
    report("recurring_trip_groups", expected, trips=trips)


def test_weekly_region_trend(report):
    metrics_by_week = {0: (2, 0, None, 0.5), 1: (3, 2, 0.5, 1.25), 4: (1, 0, None, 1.0)}
    expected = [
        (REGION, MONDAY + week * WEEK, *metrics, 2.0)
        for week, metrics in metrics_by_week.items()
    ]
    report("weekly_region_trend", expected, trips=make_daily_trips({0: 2, 7: 3, 28: 1}))


def test_trip_summary_levels(report):
    trips = [
        make_trip(1),
        make_trip(2, at=after_noon(weeks=1)),
        make_trip(3, "nowhere", region=""),
    ]
    metrics_by_region = {
        REGION: (2, 2, 1, 1.0),
        "": (1, 1, 0, 1.0),
        None: (3, 2, 1, 1.5),
    }
    levels = [
        (source, bucket) for source in (CAB, None) for bucket in ("afternoon", None)
    ]
    report(
        "trip_summary_levels",
        [
            (region, *level, *metrics_by_region[region])
            for region in metrics_by_region
            for level in levels
        ],
        trips=trips,
    )


def test_weekly_average_requests(report):
    box = {"min_lon": 21.4, "min_lat": 47.0, "max_lon": 22.0, "max_lat": 47.8}
    cases = [
        ({"region": REGION}, (None, "region", 3, 2, 1.5)),
        (box | {"region": "", "end_date": TUESDAY}, (None, "bounding_box", 2, 1, 2.0)),
        ({"region": "Other", "min_lon": 0.0}, (None, "region", 0, 0, 0.0)),
        ({}, ("no_filter", *[None] * 4)),
        (box | {"region": REGION}, ("both_filters", *[None] * 4)),
        (box | {"max_lon": 0.0}, ("bad_box", *[None] * 4)),
    ]
    requests = [request | {"request_id": i} for i, (request, _) in enumerate(cases)]
    expected = [(i, *result) for i, (_, result) in enumerate(cases)]
    report(
        "weekly_average_requests",
        expected,
        average_requests=requests,
        trips=make_daily_trips({0: 2, 14: 1}),
    )


def test_similar_group_requests(report):
    request_params = [
        {"row_limit": 2},
        {"start_date": TUESDAY + DAY},
        {"region": ""},
        {"row_limit": 0},
    ]
    expected = [
        (0, 1, REGION, HOME_CELL, WORK_CELL, "afternoon", MONDAY, 2),
        (0, 2, REGION, WORK_CELL, HOME_CELL, "afternoon", MONDAY, 1),
        (1, 1, REGION, HOME_CELL, WORK_CELL, "afternoon", MONDAY + WEEK, 3),
    ]
    requests = [params | {"request_id": i} for i, params in enumerate(request_params)]
    trips = [*make_daily_trips({0: 2, 7: 3}), make_trip(9, WORK, HOME)]
    report("similar_group_requests", expected, group_requests=requests, trips=trips)


def test_source_lineage_report(report):
    trips = [
        make_trip(1, ingestion_job_id="a"),
        make_trip(2, at=after_noon(days=1), ingestion_job_id="b", region=""),
        make_trip(3, FAR),
    ]
    expected = [
        ("feed", "local", CAB, 2, 2, 2, NOON, after_noon(days=1)),
        (None, None, CAB, 1, 1, 1, NOON, NOON),
    ]
    report(
        "source_lineage_report", expected, trips=trips, ingestion_jobs=map(job, "abc")
    )
