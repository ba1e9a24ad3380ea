import math
from datetime import date, datetime, timedelta

import pytest

from tests import rows
from tests.rows import make_trip
from tripmill.operators import averages, groups, regions
from tripmill.operators.filters import BoundingBox, TripFilter, extract_trips
from tripmill.plans import questions


def test_weekly_average_excludes_weeks_without_trips(spark):
    days = [3, 4, 5, 9, 17, 23]
    trips = rows.trips(
        spark, [make_trip(day, at=datetime(2025, 3, day)) for day in days]
    )
    assert averages.weekly_average(trips, "Veldmarrow").collect() == [
        ("region", "Veldmarrow", 3.0, [(date(2025, 3, 3), 4), (date(2025, 3, 17), 2)])
    ]
    no_match_df = averages.weekly_average(trips, "", BoundingBox(0, 0, 1, 1.5))
    assert no_match_df.collect() == [("bounding_box", "0.0,0.0,1.0,1.5", 0.0, [])]
    assert averages.flatten_weekly_average(no_match_df).collect() == [
        ("bounding_box", "0.0,0.0,1.0,1.5", 0.0, None, 0)
    ]


@pytest.mark.parametrize(
    "asked",
    [{}, {"region": ""}, {"region": "Veldmarrow", "box": BoundingBox(0, 0, 1, 1)}],
)
def test_weekly_average_requires_exactly_one_of_region_or_box(spark, asked):
    with pytest.raises(ValueError, match="either"):
        averages.weekly_average(rows.trips(spark, []), **asked)


@pytest.mark.parametrize(
    "bounds", [(0, 0, 1, None), (2, 0, 1, 1), (0, 2, 1, 1), (0, 0, math.nan, 1)]
)
def test_bounding_box_rejects_incomplete_or_inverted_bounds(bounds):
    with pytest.raises(ValueError):
        BoundingBox(*bounds)


def test_bounding_box_matches_either_endpoint_but_not_crossing_trips(spark):
    endpoints = [
        ((0, 0), (1, 1)),
        ((1, 0.5), (5, 5)),
        ((5, 5), (0.5, 0)),
        ((-1, 0.5), (2, 0.5)),
        ((0, 0), "nowhere"),
    ]
    trips = rows.trips(spark, [make_trip(i, *pair) for i, pair in enumerate(endpoints)])
    matched_df = extract_trips(trips, TripFilter(box=BoundingBox(0, 0, 1, 1))).select(
        "trip_id", "matched_end"
    )
    assert matched_df.collect() == [(0, "both"), (1, "origin"), (2, "destination")]
    assert extract_trips(trips).count() == len(endpoints)


def test_date_range_includes_full_start_and_end_days(spark):
    timestamps = [
        datetime(2025, 3, day) - timedelta(seconds=offset)
        for day in (5, 11)
        for offset in (1, 0)
    ]
    trips = rows.trips(
        spark, [make_trip(i, at=trip_ts) for i, trip_ts in enumerate(timestamps)]
    )
    filtered_df = TripFilter(
        start_date=date(2025, 3, 5), end_date=date(2025, 3, 10)
    ).apply(trips)
    assert [row.trip_id for row in filtered_df.collect()] == [1, 2]


def test_weekly_groups_limit_returns_earliest_weeks_first(spark):
    early_trips = [
        make_trip(0, (1, 1)),
        make_trip(1, (2, 2)),
        make_trip(2, (2, 2), datasource="kerb_hop"),
    ]
    trips = rows.trips(
        spark,
        early_trips + [make_trip(i, at=datetime(2025, 4, 1)) for i in range(3, 9)],
    )
    actual = groups.list_weekly_groups(trips, limit=2).select(
        "row_rank", "week_start", "trip_count"
    )
    assert actual.collect() == [(1, date(2025, 3, 3), 2), (2, date(2025, 3, 3), 1)]
    assert groups.list_weekly_groups(trips, TripFilter(time_bucket="teatime")).isEmpty()


def test_region_and_datasource_ties_are_broken_by_name(spark):
    labels = [(region, source) for region in ("b", "", "a") for source in ("y", "X")]
    trips = rows.trips(
        spark,
        [make_trip(0, region=region, datasource=source) for region, source in labels],
    )
    assert regions.latest_datasources(trips).collect() == [
        ("", "X", rows.NOON),
        ("a", "X", rows.NOON),
    ]


def test_tables_are_registered_as_sql_views(spark, tiny_dir):
    questions.source_lineage_report(spark, tiny_dir)
    counts = spark.sql(
        "SELECT (SELECT count(origin_geohash) FROM trips), (SELECT sum(trip_count) FROM trip_groups_daily), "
        "(SELECT count(*) > 0 FROM ingestion_jobs)"
    ).first()
    assert counts[0] == counts[1] > 0 and counts[2]
