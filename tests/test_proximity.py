"""Compare proximity searches with brute-force results, on both the direct and the dense-cell code paths."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute, rows
from tests.compare import assert_same_rows
from tripmill.operators import closeness, proximity
from tripmill.operators.components import connected_components
from tripmill.operators.nearest import find_nearest_trips
from tripmill.session import materialize

MIDNIGHT = datetime(2025, 1, 1)
parametrize_cell_limit = pytest.mark.parametrize(
    "max_per_cell", [10**6, 3], ids=["direct", "crowded"]
)


@pytest.fixture(scope="module")
def content():
    """Generate clusters of varying spread at the antimeridian, equator and a pole, around midnight, with duplicates."""
    rng = random.Random(6)

    def sample_point(lon, lat, degrees):
        lon += rng.gauss(0, 100 if lat == 90 else degrees)
        return (lon + 180) % 360 - 180, 90 - abs(90 - lat - rng.gauss(0, degrees))

    records = []
    for centre in ((180, 60), (0, 0), (0, 90)):
        for degrees, seconds in ((1e-9, 30), (0.0005, 100), (0.004, 3000)):
            for _ in range(70):
                trip_ts = MIDNIGHT + timedelta(seconds=rng.randint(-seconds, seconds))
                labels = {"region": rng.choice("AAAB"), "datasource": rng.choice("xxy")}
                records.append(
                    rows.make_trip(
                        0,
                        sample_point(*centre, degrees),
                        sample_point(*centre, degrees),
                        trip_ts,
                        **labels,
                    )
                )
    records += rng.choices(records, k=40)
    records += [
        rows.make_trip(0, at=MIDNIGHT + timedelta(seconds=s), datasource=str(s))
        for s in (0, 60, 121, 1021, 1922)
    ]
    rng.shuffle(records)
    return [trip | {"trip_id": i} for i, trip in enumerate(records)]


@pytest.fixture(scope="module")
def trips(spark, content):
    return materialize(rows.trips(spark, content))


@pytest.fixture(scope="module")
def pairs(content):
    return list(brute.trip_pairs(content))


@parametrize_cell_limit
def test_cross_source_pairs(trips, pairs, max_per_cell, monkeypatch):
    monkeypatch.setattr(closeness, "TRIPS_PER_TILE", 2)
    expected = [
        (a["trip_id"], b["trip_id"], seconds, *metres)
        for a, b, seconds, *metres in pairs
        if a["datasource"] != b["datasource"] and seconds <= 60 and max(metres) <= 100
    ]
    assert_same_rows(
        proximity.find_cross_source_pairs(trips, max_per_cell=max_per_cell), expected
    )


@parametrize_cell_limit
def test_clusters(trips, pairs, max_per_cell):
    edges = [
        (a["trip_id"], b["trip_id"])
        for a, b, seconds, *metres in pairs
        if seconds <= 900 and max(metres) <= 500
    ]
    expected = [
        (trip_id, min(cluster), len(cluster))
        for cluster in brute.components(edges)
        for trip_id in cluster
    ]
    assert_same_rows(
        proximity.cluster_trips(trips, max_per_cell=max_per_cell), expected
    )


@parametrize_cell_limit
def test_nearest_trips(trips, pairs, max_per_cell):
    def get_time_bucket(trip):
        return trip["trip_ts"].date(), trip["trip_ts"].hour // 6

    nearby_pairs = [
        (a["trip_id"], b["trip_id"], sum(metres))
        for a, b, _, *metres in pairs
        if get_time_bucket(a) == get_time_bucket(b) and sum(metres) <= 1000
    ]
    candidates = brute.group_by_key(
        entry
        for a, b, dist in nearby_pairs
        for entry in ((a, (dist, b)), (b, (dist, a)))
    )
    expected = [
        (trip_id, min(neighbours)[1], min(neighbours)[0])
        for trip_id, neighbours in candidates.items()
    ]
    assert_same_rows(
        find_nearest_trips(trips, max_sites_per_cell=max_per_cell), expected
    )


def test_only_dense_cells_are_bundled_and_clusters_extend_into_sparse_cells(
    spark, monkeypatch
):
    offsets = (
        [0] * 60
        + [800 * step for step in range(1, 101)]
        + [10**6, 10**6 + 900, 2 * 10**6]
    )
    records = [
        rows.make_trip(i, at=MIDNIGHT + timedelta(seconds=offset))
        for i, offset in enumerate(offsets)
    ]
    original_bundle = proximity._bundle
    bundled_ids = []

    def bundle_spy(points, thresholds, labels):
        bundled_ids.extend(row.trip_id for row in points.collect())
        return original_bundle(points, thresholds, labels)

    monkeypatch.setattr(proximity, "_bundle", bundle_spy)
    clusters = proximity.cluster_trips(rows.trips(spark, records), max_per_cell=50)
    assert_same_rows(
        clusters, [*((i, 0, 160) for i in range(160)), (160, 160, 2), (161, 160, 2)]
    )
    assert set(range(60)) <= set(bundled_ids) <= set(range(70))


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    duplicates = rows.trips(spark, [rows.make_trip(0)]).withColumn(
        "trip_id", F.expr("explode(sequence(1L, 200000L))")
    )
    assert proximity.find_cross_source_pairs(duplicates).isEmpty()
    clusters = (
        proximity.cluster_trips(duplicates)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert clusters.collect() == [(1, 200_000, 200_000)]
    assert dict(
        find_nearest_trips(duplicates).groupBy("match_trip_id").count().collect()
    ) == {1: 199_999, 2: 1}


def test_duplicate_groups_just_beyond_threshold_avoid_pairwise_comparison(spark):
    # The groups are 105 m apart. An outlier next to each widens its bundle so that the bounds check is inconclusive.
    records = [
        rows.make_trip(num_copies, (lon, lat), datasource=source)
        for lon, source in ((0.00001, "x"), (0.00095, "y"))
        for lat, num_copies in ((0.00001, 150_000), (0.00055, 1))
    ]
    exploded_df = rows.trips(spark, records).withColumn(
        "copy", F.expr("explode(sequence(1L, trip_id))")
    )
    df = exploded_df.withColumn("trip_id", F.xxhash64("row_hash", "copy"))
    thresholds = proximity.ProximityThresholds(60, 100)
    assert proximity.find_cross_source_pairs(df, thresholds).isEmpty()
    assert proximity.cluster_trips(df, thresholds).groupBy(
        "cluster_size"
    ).count().collect() == [(150_001, 300_002)]


def test_splitting_large_bundles_preserves_all_matching_pairs(spark, monkeypatch):
    monkeypatch.setattr(closeness, "SMALL_SIDE", 12)
    rng = random.Random(3)

    def sample_point(lon):
        return lon + rng.uniform(0, 0.0005), rng.uniform(0, 0.0005)

    records = [
        rows.make_trip(
            0,
            sample_point(lon),
            sample_point(lon),
            MIDNIGHT + timedelta(seconds=offset + rng.randrange(60)),
            datasource=source,
        )
        for lon, offset, source in ((0.00001, 0, "x"), (0.00061, 60, "y"))
        for _ in range(200)
    ]
    records = [trip | {"trip_id": i} for i, trip in enumerate(records)]
    expected = [
        (a["trip_id"], b["trip_id"], seconds, *metres)
        for a, b, seconds, *metres in brute.trip_pairs(records)
        if a["datasource"] != b["datasource"] and seconds <= 60 and max(metres) <= 100
    ]
    assert_same_rows(
        proximity.find_cross_source_pairs(rows.trips(spark, records), max_per_cell=100),
        expected,
    )


def test_parallel_lines_of_distinct_trips_are_clustered_by_bounds_alone(
    spark, monkeypatch
):
    # Each region has two parallel lines of origins: 105 m apart in one region, 95 m in the other.
    starts = [
        ("apart", 0.00001),
        ("apart", 0.00095),
        ("linked", 0.00001),
        ("linked", 0.00086),
    ]
    df = rows.trips(
        spark,
        [
            rows.make_trip(i, (lon, 0), region=region)
            for i, (region, lon) in enumerate(starts)
        ],
    )
    df = df.withColumn("place", F.expr("explode(sequence(0, 4999))")).withColumns(
        {
            "trip_id": F.expr("trip_id * 5000 + place"),
            "origin_lat": F.expr("place * 1e-7"),
            "trip_ts": F.expr("timestampadd(second, place div 100, trip_ts)"),
        }
    )
    original_compare = closeness._compared
    candidate_counts = []

    def compare_spy(candidates, thresholds):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, thresholds)

    monkeypatch.setattr(closeness, "_compared", compare_spy)
    clusters = proximity.cluster_trips(
        df, proximity.ProximityThresholds(60, 100)
    ).select("cluster_id", "cluster_size")
    assert sorted(clusters.distinct().collect()) == [
        (0, 5000),
        (5000, 5000),
        (10_000, 10_000),
    ]
    assert candidate_counts == [0]


@pytest.mark.parametrize("max_task_edges", [10**6, 40])
def test_connected_components_of_long_chains_stars_and_pairs(spark, max_task_edges):
    nodes = random.Random(8).sample(range(-(10**17), 10**17), 900)
    edges = [*pairwise(nodes[:500]), *((nodes[500], node) for node in nodes[501:800])]
    edges += zip(nodes[800::2], nodes[801::2], strict=True)
    random.Random(9).shuffle(edges)
    edges_df = rows.create_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    ).repartition(4)
    actual = brute.group_by_key(
        (row.component, row.node)
        for row in connected_components(edges_df, max_task_edges).collect()
    )
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, brute.components(edges))
    )
    assert all(component_id in members for component_id, members in actual.items())
