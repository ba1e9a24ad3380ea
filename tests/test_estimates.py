"""Check that approximate results are within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest

from tests import brute
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tripmill.operators.sampling import stratified_sample
from tripmill.plans import estimates, estimates_sql
from tripmill.plans.shared_sql import STORED_CTES, statement
from tripmill.sources.tables import read_trips_with_calendar


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_routes_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in sql_rows(data_dir, estimates_sql.DISTINCT_ROUTES)
    }
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_routes(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_distance_percentiles_within_tolerance(spark, data_dir):
    distances = {
        row[:2]: row[2] for row in sql_rows(data_dir, estimates_sql.TRIP_LENGTHS)
    }
    profile = estimates.approx_distance_percentiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:4] for row in profile),
        [(*key, len(v), sum(v) / len(v)) for key, v in distances.items()],
    )
    for row in profile:
        for percent in (50, 90, 99):
            low, high = (
                brute.percentile(distances[row[:2]], percent + margin)
                for margin in (-0.5, 0.5)
            )
            assert low - 1e-3 <= row[f"p{percent}_metres"] <= high + 1e-3


def test_heavy_groups_are_found_and_counted_exactly(spark, data_dir):
    assert_matches_sql(
        estimates.approx_heavy_groups(spark, data_dir),
        data_dir,
        estimates_sql.APPROX_HEAVY_GROUPS,
    )


def test_approx_box_counts_are_accurate_to_one_grid_cell(spark, data_dir):
    estimated = dict(estimates.approx_box_trip_counts(spark, data_dir).collect())
    lower_bounds = dict(sql_rows(data_dir, estimates_sql.TRIPS_IN_SHRUNK_BOXES))
    upper_bounds = dict(sql_rows(data_dir, estimates_sql.TRIPS_IN_GROWN_BOXES))
    assert estimated.keys() == lower_bounds.keys()
    assert all(
        lower_bounds[request_id] <= count <= upper_bounds[request_id]
        for request_id, count in estimated.items()
    )


def test_fingerprint_filter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    exact = sql_rows(data_dir, estimates_sql.STORED_FINGERPRINTS)
    estimated = estimates.stored_fingerprint_screen(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert_same_rows((row[:2] for row in estimated), (row[:2] for row in exact))
    stored, flagged = (
        {row[0] for row in result if row[2]} for result in (exact, estimated)
    )
    assert stored <= flagged
    assert len(flagged - stored) <= 0.02 * (len(exact) - len(stored))
    ((trip_count,),) = sql_rows(data_dir, "SELECT count(*) FROM trips")
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * trip_count + 20_000
    )


def test_sample_has_exact_stratum_sizes_and_is_representative(spark, data_dir):
    query = statement(
        "SELECT trip_id, (region, time_bucket), week_start, datasource FROM stored",
        STORED_CTES,
    )
    trips = {trip_id: columns for trip_id, *columns in sql_rows(data_dir, query)}
    sample = estimates.stratified_trip_sample(spark, data_dir).collect()
    sizes = Counter(stratum for stratum, _, _ in trips.values())
    expected = [
        (*stratum, n, n / math.ceil(n / 10))
        for stratum, n in sizes.items()
        for _ in range(math.ceil(n / 10))
    ]
    assert_same_rows((row[1:] for row in sample), expected)
    assert len({row.trip_id for row in sample}) == len(sample)
    for column in (1, 2):
        weights = brute.group_by_key(
            (trips[row.trip_id][column], row.weight) for row in sample
        )
        for value, count in Counter(trip[column] for trip in trips.values()).items():
            assert abs(sum(weights[value]) - count) <= 20 * math.sqrt(count)


def test_sample_depends_on_seed_but_not_partitioning(spark, tiny_dir):
    trips_df = read_trips_with_calendar(spark, tiny_dir)
    sample = set(stratified_sample(trips_df).collect())
    assert (
        set(stratified_sample(trips_df.repartition(5, "row_hash")).collect()) == sample
    )
    assert set(stratified_sample(trips_df, seed=1).collect()) != sample
