"""Exact nearest-neighbour search over trips.

The *gap* between two trips is the distance between their origins plus that between their destinations. Trips are
compared within a *slice*: one region, day and time bucket. Trips with identical coordinates form one *site*.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.sphere import METRES_PER_DEGREE, metres_between
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import prefix_columns, spread, with_computed
from tripmill.operators.search_grid import (
    TOLERANCE_METRES,
    explode_search_cells,
    search_cell_key,
)
from tripmill.schemas import COORDINATE_COLUMNS, TRIP_ENDPOINTS
from tripmill.session import materialize, run_concurrently

MAX_SITES_PER_CELL = 500

_SLICE_KEYS = ["region", "day_date", "time_bucket"]
_SITE_KEYS = [*_SLICE_KEYS, *COORDINATE_COLUMNS]

# Cell size as a multiple of the search radius: _WIDE in sparse slices, _NARROW to 2 * _NARROW in dense ones.
_WIDE, _NARROW = 8, 2


def find_nearest_trips(
    trips: DataFrame,
    max_gap: float = 1000,
    max_sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Find each trip's nearest neighbour in its slice, up to a gap of ``max_gap`` metres.

    Ties go to the lowest ``trip_id``. Dense slices use an adaptive search radius; the result is still exact.
    """
    located_trips = materialize(
        filter_located_trips(trips).select("trip_id", *_SITE_KEYS)
    )
    sites = materialize(
        located_trips.groupBy(*_SITE_KEYS).agg(
            F.min("trip_id").alias("id"), F.count("*").alias("trips")
        )
    )

    queries = targets = sites.withColumns(
        {"reach": F.lit(float(max_gap)), "size": F.lit(float(max_gap * _WIDE))}
    )
    cell_counts = queries.groupBy(*_SLICE_KEYS, search_cell_key("size")).count()
    dense_slices, shared_sites = run_concurrently(
        trips.sparkSession,
        lambda: materialize(
            cell_counts.filter(F.col("count") > max_sites_per_cell)
            .select(*_SLICE_KEYS)
            .distinct()
        ),
        lambda: materialize(sites.filter("trips > 1")),
    )
    if not dense_slices.isEmpty():
        dense_sites = materialize(
            _with_search_radius(
                sites.join(dense_slices, _SLICE_KEYS, "left_semi"), max_gap
            )
        )
        cell_sizes = materialize(
            dense_sites.filter("trips = 1").select(*_SLICE_KEYS, "size").distinct()
        )
        sparse_sites = queries.join(dense_slices, _SLICE_KEYS, "left_anti")
        queries = sparse_sites.unionByName(dense_sites)
        targets = sparse_sites.unionByName(
            dense_sites.drop("size").join(cell_sizes, _SLICE_KEYS)
        )
    cross_site_matches = _nearest_within_radius(
        queries.filter("trips = 1"), targets, max_gap
    )
    return cross_site_matches.unionByName(
        _nearest_at_same_site(located_trips, shared_sites)
    )


def _nearest_at_same_site(
    located_trips: DataFrame, shared_sites: DataFrame
) -> DataFrame:
    """Match each trip at a shared site to the lowest other ``trip_id`` at that site."""
    other_trips = located_trips.join(shared_sites, _SITE_KEYS).filter("trip_id != id")
    symmetric_pairs = other_trips.selectExpr(
        "stack(2, trip_id, id, id, trip_id) as (trip_id, other)"
    )
    return symmetric_pairs.groupBy("trip_id").agg(
        F.min("other").alias("match_trip_id"), F.lit(0.0).alias("gap_metres")
    )


def _nearest_within_radius(
    queries: DataFrame, targets: DataFrame, max_gap: float
) -> DataFrame:
    join_keys = ["cell", *_SLICE_KEYS]
    seed = f"xxhash64(size, {', '.join(_SLICE_KEYS)})"
    query_cells = explode_search_cells(
        queries, dict.fromkeys(TRIP_ENDPOINTS, "reach"), "size", seed
    )
    target_cells = targets.select(
        *_SLICE_KEYS,
        "id",
        *COORDINATE_COLUMNS,
        search_cell_key("size", seed).alias("cell"),
    )
    lat_delta_sql = " + ".join(
        f"abs({endpoint}_lat - other_{endpoint}_lat)" for endpoint in TRIP_ENDPOINTS
    )
    candidates = (
        spread(query_cells, *join_keys)
        .join(
            spread(
                prefix_columns(target_cells, "other_", keep=join_keys), *join_keys
            ).hint("merge"),
            join_keys,
        )
        .filter(
            f"id != other_id and ({lat_delta_sql}) * {METRES_PER_DEGREE}D <= reach + {TOLERANCE_METRES}D"
        )
    )
    return (
        with_computed(candidates, {"gap": _gap_to("other_")})
        .filter(f"gap <= least(reach + {TOLERANCE_METRES}D, {max_gap}D)")
        .groupBy(F.col("id").alias("trip_id"))
        .agg(
            F.min_by("other_id", F.struct("gap", "other_id")).alias("match_trip_id"),
            F.min("gap").alias("gap_metres"),
        )
    )


def _with_search_radius(sites: DataFrame, max_gap: float) -> DataFrame:
    """Add a search radius (``reach``) and a matching cell ``size`` to each site.

    The radius is the gap to the closer adjacent site in Z-order, capped at ``max_gap``. The nearest neighbour is no
    farther away than that site, so denser areas get smaller cells.
    """
    partitioned = sites.withColumn("curve", _z_order_key()).repartitionByRange(
        *_SLICE_KEYS, "curve"
    )
    z_order_window = Window.partitionBy("range", *_SLICE_KEYS).orderBy("curve")
    coordinates = F.struct(*COORDINATE_COLUMNS)
    with_neighbours = partitioned.withColumn(
        "range", F.spark_partition_id()
    ).withColumns(
        {
            "before": F.lag(coordinates).over(z_order_window),
            "after": F.lead(coordinates).over(z_order_window),
        }
    )
    radius = F.least(_gap_to("before."), _gap_to("after."), F.lit(float(max_gap)))
    cell_size = F.expr(f"pow(2, ceil(log2((reach + {TOLERANCE_METRES}D) * {_NARROW})))")
    return with_neighbours.select(*sites.columns, radius.alias("reach")).withColumn(
        "size", cell_size
    )


def _z_order_key() -> Column:
    """Build a Z-order sort key from a site's four coordinates, using 45 bits of each."""

    def interleave_bits(shift: int) -> str:
        # Parsing binary digits as hexadecimal spaces them four bits apart.
        bits = (
            f"bin((floor(({axis} + 180) * {2**45 / 361}D) >> {shift}) & 32767)"
            for axis in COORDINATE_COLUMNS
        )
        return " | ".join(
            f"(bigint(conv({digits}, 16, 10)) << {offset})"
            for offset, digits in enumerate(bits)
        )

    return F.array(*(F.expr(interleave_bits(shift)) for shift in (30, 15, 0)))


def _gap_to(other_prefix: str) -> Column:
    origin_distance, destination_distance = (
        metres_between(endpoint, other_prefix + endpoint) for endpoint in TRIP_ENDPOINTS
    )
    return origin_distance + destination_distance
