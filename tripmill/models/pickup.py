"""Pickup points per region by k-medoids: the origins that minimize total distance to the nearest centre.

Origins are pre-aggregated to a grid of about 75 m, regardless of volume. In each iteration, one aggregation over the
grid samples candidate centres and another computes each candidate's cost. The best candidate is added, replacing the
oldest centre once there are k. All regions are processed together, and no region has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import CELL_HEIGHT, CELL_WIDTH
from tripmill.functions.sphere import distance_metres
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import (
    broadcast_if_small,
    first_per_key,
    spread,
    with_computed,
)
from tripmill.session import release_materialized, materialize, short_lived_steps

_GRID = (CELL_WIDTH / 16, CELL_HEIGHT / 8)
_SWEEPS = 2
_TRIALS = 32

# An origin's position in degrees and as Cartesian coordinates on the unit sphere.
_POSITION_COLUMNS = ("lon", "lat", "x", "y", "z")
_CHORD_DISTANCE_SQL = (
    "sqrt(pow(x - place.x, 2) + pow(y - place.y, 2) + pow(z - place.z, 2))"
)


def pickup_centres(trips: DataFrame, count: int = 8) -> DataFrame:
    """Return ``count`` centres, numbered west to east, for each region with at least that many origin cells.

    Every centre is an actual origin, so it has valid coordinates and at least one trip.
    """
    with short_lived_steps(trips.sparkSession) as retain:
        columns = ("region", "origin_geohash", "origin_lon as lon", "origin_lat as lat")
        origins = materialize(filter_located_trips(trips).selectExpr(*columns))
        grid = materialize(spread(_aggregate_to_grid(origins), "lon", "lat"))
        regions = grid.groupBy("region").agg(
            F.count_distinct("origin_geohash").alias("geohashes")
        )
        empty_centres = F.array().cast(
            f"array<struct<{', '.join(f'{axis} double' for axis in _POSITION_COLUMNS)}>>"
        )
        regions = regions.filter(F.col("geohashes") >= count)
        centres = materialize(
            regions.select(
                "region", F.lit(0).alias("turn"), empty_centres.alias("centres")
            )
        )
        estimated_points = centres.count() * (count + _TRIALS)
        for _ in range(count * _SWEEPS):
            previous_centres, centres = centres, materialize(
                _refine_centres(centres, grid, count, estimated_points)
            )
            release_materialized(previous_centres)
        sorted_centres = broadcast_if_small(
            centres.withColumn("centres", F.sort_array("centres")), estimated_points
        )
        return retain(_assign_to_centres(origins, sorted_centres, count))


def _aggregate_to_grid(origins: DataFrame) -> DataFrame:
    """Return one representative origin and the number of ``trips`` for each grid cell."""
    grid_keys = (
        F.expr(f"floor({axis} / {size}D)") for axis, size in zip(("lon", "lat"), _GRID)
    )
    sample_origin = (
        F.expr(f"min_by({axis}, xxhash64(lon, lat)) as {axis}")
        for axis in ("lon", "lat")
    )
    cells = origins.groupBy("region", "origin_geohash", *grid_keys).agg(
        F.count("*").alias("trips"), *sample_origin
    )
    lon, lat = F.radians("lon"), F.radians("lat")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return cells.withColumns(unit_vector).select(
        "region", "origin_geohash", "trips", *_POSITION_COLUMNS
    )


def _refine_centres(
    centres: DataFrame, grid: DataFrame, count: int, estimated_points: int
) -> DataFrame:
    """Add each region's lowest-cost candidate. At ``count`` centres, the oldest is evicted and becomes a candidate."""
    oldest = F.slice("centres", 1, (F.size("centres") == count).cast("int"))
    split = centres.select(
        "region",
        "turn",
        oldest.alias("oldest"),
        F.array_except("centres", oldest).alias("others"),
    )
    min_distance_sql = (
        f"coalesce(array_min(transform({{}}, place -> {_CHORD_DISTANCE_SQL})), 2D)"
    )
    distances = {
        f"to_{name}": F.expr(min_distance_sql.format(name))
        for name in ("oldest", "others")
    }
    cells = with_computed(
        grid.join(broadcast_if_small(split, estimated_points), "region"), distances
    ).drop("oldest", "others")

    # Sample some candidates far from the other centres to find missed clusters, and some near the oldest to refine it.
    weight = f"trips * if(turn >= {count} and trial % 2 = 0, if(to_oldest < to_others, 1, 1e-9), to_others)"
    sample_key = F.expr(
        f"-ln((shiftrightunsigned(xxhash64(turn, trial, lon, lat), 11) + 1) / {2.0**53}D) / ({weight})"
    )
    samples = cells.filter("to_others > 0").withColumn(
        "trial", F.explode(F.lit(list(range(_TRIALS))))
    )
    samples = with_computed(samples, {"wait": sample_key}).groupBy("region", "trial")
    samples = samples.agg(
        F.struct(
            *(F.min_by(axis, "wait").alias(axis) for axis in _POSITION_COLUMNS)
        ).alias("place")
    )
    candidates = (
        samples.drop("trial")
        .union(split.select("region", F.explode("oldest")))
        .distinct()
    )

    # Use integer distances so the sum does not depend on row order. One unit is about six metres.
    distance = F.expr(f"bigint(rint(1e6 * least(to_others, {_CHORD_DISTANCE_SQL})))")
    by_candidate = cells.join(
        broadcast_if_small(candidates, estimated_points), "region"
    ).groupBy("region", "place")
    best = first_per_key(
        by_candidate.agg(F.sum(F.col("trips") * distance).alias("cost")),
        ["region"],
        ["cost", "place"],
    )
    updated_centres = F.array_compact(F.array_append("others", F.col("place"))).alias(
        "centres"
    )
    return split.join(best, "region", "left").select(
        "region", F.expr("turn + 1 as turn"), updated_centres
    )


def _assign_to_centres(origins: DataFrame, centres: DataFrame, count: int) -> DataFrame:
    points = [F.get("centres", i) for i in range(count)]
    distances = F.array(
        *(
            distance_metres(F.col("lon"), F.col("lat"), point["lon"], point["lat"])
            for point in points
        )
    )
    cluster_sizes = (
        origins.join(centres, "region")
        .select("region", distances.alias("metres"))
        .groupBy(
            "region",
            F.expr("int(array_position(metres, array_min(metres))) as centre_no"),
        )
        .agg(F.count("*").alias("trip_count"))
    )
    return cluster_sizes.join(centres, "region").selectExpr(
        "region",
        "centre_no",
        "centres[centre_no - 1].lon as centre_lon",
        "centres[centre_no - 1].lat as centre_lat",
        "trip_count",
        "sum(trip_count) over (partition by region) as region_trips",
    )
