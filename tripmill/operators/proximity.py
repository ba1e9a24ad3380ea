"""Spatiotemporal proximity joins for detecting cross-source duplicates and clustering similar trips.

Trips are *close* if their times and both endpoints are within the thresholds. Candidate pairs come from a self-join on
search grid cells. If a cell has too many rows, trips are first grouped into *bundles*, small enough that all trips in
one are close to each other. The number of bundles per cell is bounded regardless of trip density, and individual trips
are compared only where the bundle comparison is inconclusive.
Clustering bundles only the trips in dense cells, as a bundle costs several times more to shuffle than a single trip.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sphere import metres_between
from tripmill.functions.times import epoch_seconds
from tripmill.operators.closeness import (
    ProximityThresholds,
    as_extents,
    find_close_trips,
    extent_aggregates,
    extents_near,
    find_linked_bundles,
    filter_close_pairs,
)
from tripmill.operators.components import connected_components
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import prefix_columns, spread
from tripmill.operators.search_grid import (
    band_and_column,
    explode_search_cells,
    search_cell_key,
)
from tripmill.schemas import COORDINATE_COLUMNS, TRIP_ENDPOINTS
from tripmill.session import materialize

# Cell sizes as multiples of the search radius. Wide cells replicate fewer rows; narrow ones are used for dense data.
_CELL_WIDTHS = (8, 4, 2)
MAX_ROWS_PER_CELL = 500


def find_cross_source_pairs(
    trips: DataFrame,
    close: ProximityThresholds = ProximityThresholds(60, 100),
    max_per_cell: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Find pairs of close trips from different datasources, which are likely duplicates."""
    points = _materialize_points(trips, "region", "datasource")
    if _is_crowded(as_extents(points), close, _CELL_WIDTHS[0], max_per_cell):
        members, bundles = _bundle(points, close, ["region", "datasource"])
        neighbours = _find_neighbour_pairs(
            bundles, close, _choose_cell_width(bundles, close, max_per_cell)
        )
        cross_source_pairs = neighbours.filter(
            "a_bundle.datasource != b_bundle.datasource"
        ).select("a_id", "b_id")
        pairs = find_close_trips(
            materialize(cross_source_pairs.distinct()), bundles, members, close
        )
    else:
        neighbours = _find_neighbour_pairs(as_extents(points), close, _CELL_WIDTHS[0])
        pairs = filter_close_pairs(
            neighbours.filter("a_datasource != b_datasource"), close
        )
    return pairs.selectExpr(
        "least(a_trip_id, b_trip_id) as trip_a",
        "greatest(a_trip_id, b_trip_id) as trip_b",
        "abs(a_second - b_second) as seconds_apart",
        "origin_metres",
        "destination_metres",
    ).distinct()


def cluster_trips(
    trips: DataFrame,
    close: ProximityThresholds = ProximityThresholds(900, 500),
    max_per_cell: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Cluster close trips into connected components, labelling each with its cluster's lowest ``trip_id`` and size."""
    components = connected_components(
        _build_edges(_materialize_points(trips, "region"), close, max_per_cell)
    )
    aggregates = [F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")]
    clusters = materialize(components.groupBy("component").agg(*aggregates))
    return components.join(clusters, "component").selectExpr(
        "node as trip_id", "cluster_id", "cluster_size"
    )


def _build_edges(
    points: DataFrame, close: ProximityThresholds, max_per_cell: int
) -> DataFrame:
    """Build edges ``(a, b)`` that yield the same connected components as the full set of close pairs.

    Any two close trips share a cell. They are compared directly unless that cell is dense, in which case both are bundled.
    """
    cell_rows = _explode_to_cells(as_extents(points), close, _CELL_WIDTHS[0])
    dense_cells = materialize(
        cell_rows.groupBy("cell")
        .count()
        .filter(F.col("count") > max_per_cell)
        .select("cell")
    )
    pairs = filter_close_pairs(
        _join_within_cells(cell_rows.join(dense_cells, "cell", "left_anti"), close),
        close,
    )
    edges = pairs.selectExpr("a_trip_id as a", "b_trip_id as b")
    if dense_cells.isEmpty():
        return edges
    dense_points = materialize(
        cell_rows.join(dense_cells, "cell", "left_semi")
        .select(*points.columns)
        .distinct()
    )
    return edges.union(_components_through_bundles(dense_points, close, max_per_cell))


def _components_through_bundles(
    points: DataFrame, close: ProximityThresholds, max_per_cell: int
) -> DataFrame:
    """Return each connected trip as a ``node`` with its ``component``.

    Neighbouring bundles are first compared using one representative trip each. In dense data this connects nearly all
    of them, and only the neighbours that remain in different components are compared in full.
    """
    members, bundles = _bundle(points, close, ["region"])
    neighbours = _find_neighbour_pairs(
        bundles, close, _choose_cell_width(bundles, close, max_per_cell)
    )
    origins_close, destinations_close = (
        metres_between(f"a_last_{endpoint}", f"b_first_{endpoint}") <= close.metres
        for endpoint in TRIP_ENDPOINTS
    )
    pairs = materialize(
        neighbours.select(
            "a_id", "b_id", (origins_close & destinations_close).alias("linked")
        )
    )
    components = connected_components(
        pairs.filter("linked").selectExpr("a_id as a", "b_id as b")
    )

    unresolved_pairs = materialize(
        pairs.filter("not linked")
        .join(components.toDF("a_id", "a_component"), "a_id", "left")
        .join(components.toDF("b_id", "b_component"), "b_id", "left")
        .filter("(a_component = b_component) is not true")
        .select("a_id", "b_id")
    )
    if not unresolved_pairs.isEmpty():
        edges = find_linked_bundles(unresolved_pairs, bundles, members, close).toDF(
            "a", "b"
        )
        components = connected_components(edges.union(components))

    bundle_components = materialize(
        bundles.join(components.toDF("id", "component"), "id", "left")
        .filter("trips > 1 or component is not null")
        .select("bundle", F.coalesce("component", "id").alias("component"))
    )
    return materialize(
        members.join(bundle_components, "bundle").selectExpr(
            "trip_id as node", "component"
        )
    )


def _materialize_points(trips: DataFrame, *labels: str) -> DataFrame:
    epoch_second = epoch_seconds(F.col("trip_ts")).alias("second")
    return materialize(
        filter_located_trips(trips).select(
            "trip_id", *labels, epoch_second, *COORDINATE_COLUMNS
        )
    )


def _bundle(
    points: DataFrame, close: ProximityThresholds, labels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the trips with their ``bundle`` key, and the bundles with their extent and first and last coordinates."""
    cell_size = f"{close.metres / 1.5}D"
    grid_keys = [F.expr(f"floor(second / {max(close.seconds, 1)}) as slot")]
    for endpoint in TRIP_ENDPOINTS:
        band, column = band_and_column(endpoint, cell_size)
        grid_keys += [
            F.expr(f"{band} as {endpoint}_band"),
            F.expr(f"{column} as {endpoint}_column"),
        ]
    members = points.withColumn("bundle", F.struct(*grid_keys, *labels))

    aggregates = [F.min("trip_id").alias("id"), *extent_aggregates()]
    for axis in COORDINATE_COLUMNS:
        aggregates += [
            F.min_by(axis, "second").alias(f"first_{axis}"),
            F.max_by(axis, "second").alias(f"last_{axis}"),
        ]
    return members, materialize(members.groupBy("bundle", "region").agg(*aggregates))


def _cell_size(close: ProximityThresholds, width: int) -> tuple[str, int]:
    return f"{close.metres * width}D", max(close.seconds, 1) * width


def _is_crowded(
    extents: DataFrame, close: ProximityThresholds, width: int, max_per_cell: int
) -> bool:
    cell_size, period = _cell_size(close, width)
    cell_counts = extents.groupBy(
        search_cell_key(cell_size, seed=f"xxhash64(region, floor(earliest / {period}))")
    ).count()
    return not cell_counts.filter(F.col("count") > max_per_cell).isEmpty()


def _choose_cell_width(
    bundles: DataFrame, close: ProximityThresholds, max_per_cell: int
) -> int:
    eligible_widths = (
        width
        for width in _CELL_WIDTHS[:-1]
        if not _is_crowded(bundles, close, width, max_per_cell)
    )
    return next(eligible_widths, _CELL_WIDTHS[-1])


def _find_neighbour_pairs(
    extents: DataFrame, close: ProximityThresholds, width: int
) -> DataFrame:
    """Find pairs of extents near enough to contain close trips, with ``a`` starting no later than ``b``.

    Each pair appears once, except that a pair at a pole may be duplicated.
    """
    return _join_within_cells(_explode_to_cells(extents, close, width), close)


def _explode_to_cells(
    extents: DataFrame, close: ProximityThresholds, width: int
) -> DataFrame:
    cell_size, period = _cell_size(close, width)
    # Buffer each extent by half the threshold so that neighbours share at least one cell.
    start_sql = f"earliest - {close.seconds / 2}D"
    end_sql = f"latest + {close.seconds / 2}D"
    periods_sql = f"posexplode(sequence(floor(({start_sql}) / {period}), floor(({end_sql}) / {period}))) as (later, period)"
    radii = {
        endpoint: f"{endpoint}_radius + {close.metres / 2}D"
        for endpoint in TRIP_ENDPOINTS
    }
    return explode_search_cells(
        extents.selectExpr("*", periods_sql),
        radii,
        cell_size,
        "xxhash64(region, period)",
        moved="int(later > 0)",
    )


def _join_within_cells(cell_rows: DataFrame, close: ProximityThresholds) -> DataFrame:
    join_keys = ["cell", "region"]
    a, b = (
        prefix_columns(spread(cell_rows, *join_keys), prefix, keep=join_keys)
        for prefix in ("a_", "b_")
    )
    dedupe_condition = F.expr(
        "(a_moved & b_moved) = 0 and (a_earliest < b_earliest or a_earliest = b_earliest and a_id < b_id)"
    )
    return a.join(b.hint("merge"), join_keys).filter(
        dedupe_condition & extents_near(close)
    )
