"""Test models against exact solutions where available, and against simple baselines otherwise."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute, rows
from tests.compare import assert_same_rows, sql_rows
from tests.rows import NOON, make_trip
from tripmill.models import (
    demand,
    destinations,
    gravity,
    hubs,
    pickup,
    region_map,
    unusual,
    zones,
)
from tripmill.plans import learning, learning_sql
from tripmill.plans.catalog import discover_plans
from tripmill.plans.shared_sql import STORED_CTES, statement
from tripmill.sources.tables import read_trips_with_calendar, read_trips


@pytest.fixture(scope="module")
def iterated(spark, small_dir, medium_dir, odd_dir):
    """Return futures of the iterative models' rows, run concurrently since an iteration is a few small Spark jobs."""
    data_dirs = {"medium_dir": medium_dir, "small_dir": small_dir, "odd_dir": odd_dir}
    inputs = {name: read_trips(spark, data_dir) for name, data_dir in data_dirs.items()}
    inputs["dealt anew"] = inputs["small_dir"].repartition(5, "row_hash")

    def run_model(model, name, **options):
        return model(inputs[name], **options).collect()

    with ThreadPoolExecutor(9) as pool:
        futures = {
            "hubs with joins": pool.submit(
                run_model, hubs.hub_scores, "odd_dir", max_task_links=60
            )
        }
        for model in (zones.travel_zones, pickup.pickup_centres):
            futures |= {
                (model, name): pool.submit(run_model, model, name) for name in inputs
            }
    return futures


def query_by_region(data_dir, value_expr, condition="true"):
    return brute.group_by_key(
        sql_rows(
            data_dir,
            statement(
                f"SELECT region, {value_expr} FROM placed WHERE {condition}",
                STORED_CTES,
            ),
        )
    )


def get_cell_edges(data_dir):
    return query_by_region(
        data_dir,
        "(origin_geohash, destination_geohash)",
        "origin_geohash != destination_geohash",
    )


def most_common(values, count=1):
    return [value for value, _ in Counter(sorted(values)).most_common(count)]


@pytest.mark.parametrize(
    ("folder", "error_share"), [("small_dir", 0.95), ("medium_dir", 0.55)]
)
def test_demand_forecast_beats_regional_mean_baseline(
    spark, request, folder, error_share
):
    data_dir = request.getfixturevalue(folder)
    training = query_by_region(
        data_dir, "1", "day_date BETWEEN '2024-12-04' AND '2025-03-16'"
    )
    held_out = query_by_region(
        data_dir,
        "(day_date, time_bucket)",
        "day_date BETWEEN '2025-03-17' AND '2025-03-30'",
    )
    forecast = learning.demand_forecast(spark, data_dir).collect()
    assert len({row[:3] for row in forecast}) == len(forecast) == len(training) * 14 * 4
    assert all(
        row.actual_trips == held_out[row.region].count(row[1:3]) for row in forecast
    )
    assert all(0 <= row.predicted_trips < math.inf for row in forecast)
    baseline_error = sum(
        (row.actual_trips - len(training[row.region]) / 412) ** 2 for row in forecast
    )
    assert (
        sum((row.actual_trips - row.predicted_trips) ** 2 for row in forecast)
        <= error_share * baseline_error
    )


def test_future_trips_do_not_leak_into_demand_model(spark, odd_dir):
    trips = read_trips_with_calendar(spark, odd_dir)
    period = (date(2024, 12, 1), date(2025, 1, 5))
    assert_same_rows(
        demand.fit_demand(trips, *period),
        demand.fit_demand(trips.filter("day_date <= '2025-01-05'"), *period),
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_destination_prediction_beats_regional_mode_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training = query_by_region(
        data_dir, "destination_geohash", "trip_ts < '2025-03-10'"
    )
    held_out = query_by_region(
        data_dir, "destination_geohash", "trip_ts >= '2025-03-10'"
    )
    baseline = sum(
        cells.count(mode)
        for region, cells in held_out.items()
        for mode in most_common(training[region])
    )
    predictions = learning.destination_prediction(spark, data_dir).collect()
    assert len(predictions) == sum(map(len, held_out.values()))
    assert {row.predicted_geohash for row in predictions} <= set().union(
        *training.values()
    )
    assert (
        sum(row.predicted_geohash == row.actual_geohash for row in predictions)
        >= 1.15 * baseline
    )


def test_predicts_destination_for_unseen_location(spark):
    model = destinations.fit_destinations(rows.trips(spark, [make_trip(1)]))
    unseen_trip = rows.trips(
        spark, [make_trip(2, (-100, -50), (5, 5), region="Elsewhere")]
    )
    assert destinations.predict_destinations(
        model, unseen_trip
    ).first().predicted_geohash == brute.geohash(21.4, 47.8)


def test_missing_region_is_imputed_from_geohash_prefix_majority(spark, medium_dir):
    labels_sql = statement(
        "SELECT origin_geohash[:4], region FROM placed WHERE region != ''", STORED_CTES
    )
    labels = brute.group_by_key(sql_rows(medium_dir, labels_sql))
    predictions = learning.missing_region_prediction(spark, medium_dir).collect()
    assert_same_rows(
        (row[:2] for row in predictions),
        sql_rows(medium_dir, learning_sql.ROWS_LACKING_REGION),
    )
    known_prefix_rows = [row for row in predictions if row.origin_geohash[:4] in labels]
    assert len(known_prefix_rows) >= 20
    assert all(
        [row.predicted_region] == most_common(labels[row.origin_geohash[:4]])
        for row in known_prefix_rows
    )


def test_region_prediction_falls_back_to_smallest_known_enclosing_cell(spark):
    stored = [
        make_trip(i, (-60, -30), region=name)
        for i, name in enumerate(["Far", "Far", "", "", ""])
    ]
    stored.append(make_trip(5, (21, 47), region="Near"))
    origins = ["POINT (15 49)", "POINT (150 10)"]
    raw = rows.raw(
        spark, a=[rows.fields(region=" ", origin_coord=origin) for origin in origins]
    )
    unlabelled_rows = region_map.find_rows_missing_region(raw)
    predictions = region_map.predict_regions(
        region_map.fit_region_map(rows.trips(spark, stored)), unlabelled_rows
    )
    assert_same_rows(
        predictions.select("row_no", "predicted_region"), [(1, "Near"), (2, "Far")]
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_gravity_model_matches_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for region, edges in get_cell_edges(data_dir).items():
        flows, outflows, inflows = (
            Counter(edges),
            Counter(a for a, _ in edges),
            Counter(b for _, b in edges),
        )
        if len(flows) >= 30:
            features = [
                (
                    outflows[a],
                    inflows[b],
                    brute.metres(brute.cell_center(a), brute.cell_center(b)),
                )
                for a, b in flows
            ]
            x = np.log([(math.e, *row) for row in features])
            y = np.log(list(flows.values()))
            weights, _, rank, _ = np.linalg.lstsq(x, y)
            fit = [
                *weights.tolist(),
                float((x @ weights).var() / y.var()) if len(set(y)) > 1 else None,
            ]
            expected.append((region, len(flows), *(fit if rank == 4 else [None] * 5)))
    assert expected
    assert_same_rows(learning.gravity_model_fit(spark, data_dir), expected)


def test_rank_deficient_gravity_fit_is_null(spark):
    single_origin = [
        make_trip(i, (0, 0), (1 + i % 35, 1), region="star") for i in range(40)
    ]
    disjoint_routes = [
        make_trip(i, (i % 35, 0), (i % 35, 1 + i % 35), region="pairs")
        for i in range(40)
    ]
    fits = gravity.fit_gravity(rows.trips(spark, single_origin + disjoint_routes))
    assert_same_rows(fits, [(region, 35, *[None] * 5) for region in ("star", "pairs")])


def test_hub_scores_match_pagerank(spark, odd_dir, iterated):
    edges = query_by_region(odd_dir, "(origin_geohash, destination_geohash)")
    expected = [
        (region, *cell_score)
        for region in edges
        for cell_score in brute.page_rank(edges[region], 0.85).items()
    ]
    assert_same_rows(hubs.hub_scores(read_trips(spark, odd_dir)), expected)
    assert_same_rows(iterated["hubs with joins"].result(), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "medium_dir"])
def test_zone_modularity_is_comparable_to_greedy_baseline(iterated, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = get_cell_edges(data_dir)
    actual = iterated[zones.travel_zones, folder].result()
    degrees = Counter(
        (region, cell) for region in edges for edge in edges[region] for cell in edge
    )
    assert_same_rows(
        (row[:3] for row in actual), [(*key, count) for key, count in degrees.items()]
    )
    cells_by_zone = brute.group_by_key(
        ((row.region, row.zone_id), row.cell) for row in actual
    )
    assert all(zone_id == min(cells) for (_, zone_id), cells in cells_by_zone.items())

    zone_assignments = brute.group_by_key(
        (row.region, (row.cell, row.zone_id)) for row in actual
    )
    regions_by_size = sorted(edges, key=lambda region: -len(edges[region]))
    for regions in (regions_by_size[:3], regions_by_size):
        total_modularity = sum(
            brute.modularity(edges[region], dict(zone_assignments[region]))
            for region in regions
        )
        assert total_modularity >= 0.9 * sum(
            brute.greedy_modularity(edges[region]) for region in regions
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "medium_dir"])
def test_pickup_centres_beat_busiest_cells_baseline(iterated, request, folder):
    data_dir = request.getfixturevalue(folder)
    origins = query_by_region(data_dir, "(origin_lon, origin_lat)")
    cells = query_by_region(data_dir, "origin_geohash")
    actual = sorted(iterated[pickup.pickup_centres, folder].result())
    rows_by_region = brute.group_by_key((row.region, row) for row in actual)
    distance_ratios = []
    assert rows_by_region.keys() == {
        region for region in cells if len(set(cells[region])) >= 8
    }
    for region, region_rows in rows_by_region.items():
        centres = [(row.centre_lon, row.centre_lat) for row in region_rows]
        numbered = list(enumerate(centres, 1))
        nearest = [
            min((brute.metres(origin, centre), i) for i, centre in numbered)
            for origin in origins[region]
        ]
        assert centres == sorted(centres) and len(centres) == 8
        assert {row.centre_no: row.trip_count for row in region_rows} == Counter(
            i for _, i in nearest
        )
        assert {row.region_trips for row in region_rows} == {len(nearest)}
        busiest = [brute.cell_center(cell) for cell in most_common(cells[region], 8)]
        baseline = sum(
            min(brute.metres(origin, centre) for centre in busiest)
            for origin in origins[region]
        )
        distance_ratios.append(sum(distance for distance, _ in nearest) / baseline)
    assert brute.percentile(distance_ratios, 75) <= 0.9


@pytest.mark.parametrize("model", [zones.travel_zones, pickup.pickup_centres])
def test_zones_and_centres_are_independent_of_partitioning(iterated, model):
    assert_same_rows(
        iterated[model, "dealt anew"].result(), iterated[model, "small_dir"].result()
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    normal_trips = [
        make_trip(i, (21.3 + i % 2 / 20, 47.9), at=NOON + timedelta(minutes=i))
        for i in range(200)
    ]
    anomalies = {
        "origin": make_trip(-1, (21.5, 47.7)),
        "destination": make_trip(-2, destination=(21.2, 48.0)),
        "length": make_trip(-3, destination=(21.3, 47.9)),
        "hour": make_trip(-4, at=NOON.replace(hour=3)),
        "year": make_trip(-5, at=datetime(1970, 1, 1, 12)),
        "datasource": make_trip(-6, datasource="Amber_Cab"),
        "region": make_trip(-7, region="Veldmarow"),
    }
    return_trips = [make_trip(200 + i, (21.4, 47.8), (21.3, 47.9)) for i in range(100)]
    trips = rows.trips(
        spark,
        [*normal_trips, *return_trips, *anomalies.values(), make_trip(-8, "nowhere")],
    )
    model = unusual.fit_baseline_distribution(trips)
    scored = unusual.score_trips(model, trips).orderBy(F.desc("score")).collect()
    assert len(scored) == 308
    reasons = {row.trip_id: row.main_reason for row in scored[:8]}
    assert reasons.pop(-8) and reasons == {
        row["trip_id"]: reason for reason, row in anomalies.items()
    }
    unseen_source_row = unusual.score_trips(
        model, rows.trips(spark, [make_trip(0, datasource="new")])
    ).first()
    assert unseen_source_row.datasource_surprise > max(
        row.datasource_surprise for row in scored
    )


@pytest.mark.parametrize(
    "plan",
    [
        plan
        for plan in discover_plans().values()
        if plan.__module__ == learning.__name__
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_anomaly_scores_match_between_broadcast_and_salted_joins(spark, tiny_dir):
    trips = read_trips(spark, tiny_dir)
    model = unusual.fit_baseline_distribution(trips)
    assert_same_rows(
        unusual.score_trips(model, trips, max_broadcast_rows=100),
        unusual.score_trips(model, trips),
    )
