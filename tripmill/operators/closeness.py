"""Spatiotemporal proximity joins between bundles of trips, avoiding a full cross join.

The *extent* of a set of trips is its time range plus bounding circles around its origins and its destinations.
Each pair of bundles starts as a *candidate group* with sides ``a`` and ``b``. While both sides are large and their
extents are inconclusive, both are split along the dimension (``aspect``) that best separates them, and each pair of
partitions becomes a new candidate group. Individual trips are compared only when one side is small, or when all
pairs are close and therefore belong in the result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sphere import METRES_PER_DEGREE, metres_between
from tripmill.operators.frames import prefix_columns, spread, with_computed
from tripmill.operators.search_grid import TOLERANCE_METRES
from tripmill.schemas import COORDINATE_COLUMNS, TRIP_ENDPOINTS
from tripmill.session import materialize, short_lived_steps

# If either side of a candidate group has at most this many trips, comparing is cheaper than splitting.
SMALL_SIDE = 128

# Number of trips per side that a task processes at a time during pairwise comparison.
TRIPS_PER_TILE = 1000

# Extents this narrow are dominated by rounding error, so further splitting does not help.
_FINEST = 10 * TOLERANCE_METRES

_PAIR = ["a_id", "b_id"]
_CONTEST = [*_PAIR, "path"]
_TRIP = ["trip_id", "second", *COORDINATE_COLUMNS]
_EXTENT = [
    "earliest",
    "latest",
    *COORDINATE_COLUMNS,
    "origin_radius",
    "destination_radius",
]


@dataclass(frozen=True)
class ProximityThresholds:
    """Maximum time difference and distance at each endpoint for two trips in a region to count as close."""

    seconds: int
    metres: float


def extent_aggregates() -> list[Column]:
    """Return aggregates for a group's ``trips`` count and extent. The group must not cross the antimeridian."""
    aggregates = [
        "count(trip_id) as trips",
        "min(second) as earliest",
        "max(second) as latest",
    ]
    aggregates += [
        f"(min({axis}) + max({axis})) / 2 as {axis}" for axis in COORDINATE_COLUMNS
    ]
    for endpoint in TRIP_ENDPOINTS:
        width = f"(max({endpoint}_lon) - min({endpoint}_lon)) * cos(radians(min(abs({endpoint}_lat))))"
        aggregates.append(
            f"hypot({width}, max({endpoint}_lat) - min({endpoint}_lat)) * {METRES_PER_DEGREE / 2}D as {endpoint}_radius"
        )
    return list(map(F.expr, aggregates))


def as_extents(points: DataFrame) -> DataFrame:
    """Represent each trip as a single-trip bundle with a zero-size extent."""
    radii = (f"0D as {endpoint}_radius" for endpoint in TRIP_ENDPOINTS)
    return points.selectExpr(
        "*", "trip_id as id", "second as earliest", "second as latest", *radii
    )


def extents_near(close: ProximityThresholds) -> Column:
    """Return whether extents ``a`` and ``b`` could contain a pair of close trips."""
    limits = {
        endpoint: _combined_radius(endpoint) + close.metres
        for endpoint in TRIP_ENDPOINTS
    }
    is_near = F.expr(
        f"b_earliest - a_latest <= {close.seconds} and a_earliest - b_latest <= {close.seconds}"
    )
    # Check latitudes first so that most candidates skip the trigonometric distance calculation.
    for endpoint in TRIP_ENDPOINTS:
        is_near &= (
            F.expr(
                f"abs(a_{endpoint}_lat - b_{endpoint}_lat) * {METRES_PER_DEGREE}D - {TOLERANCE_METRES}D"
            )
            <= limits[endpoint]
        )
    for endpoint in TRIP_ENDPOINTS:
        is_near &= metres_between(f"a_{endpoint}", f"b_{endpoint}") <= limits[endpoint]
    return is_near


def filter_close_pairs(candidates: DataFrame, close: ProximityThresholds) -> DataFrame:
    """Return the trip pairs within the thresholds, adding ``origin_metres`` and ``destination_metres``."""
    time_matches = candidates.filter(f"abs(a_second - b_second) <= {close.seconds}")
    with_distances = with_computed(
        time_matches,
        {
            f"{endpoint}_metres": metres_between(f"a_{endpoint}", f"b_{endpoint}")
            for endpoint in TRIP_ENDPOINTS
        },
    )
    return with_distances.filter(
        f"origin_metres <= {close.metres}D and destination_metres <= {close.metres}D"
    )


def find_close_trips(
    pairs: DataFrame, bundles: DataFrame, members: DataFrame, close: ProximityThresholds
) -> DataFrame:
    """Return the close trip pairs for each pair of bundles, comparing each trip pair at most once."""
    _, entrants = _prune_candidates(pairs, bundles, members, close, until_linked=False)
    return _compared(entrants, close)


def find_linked_bundles(
    pairs: DataFrame, bundles: DataFrame, members: DataFrame, close: ProximityThresholds
) -> DataFrame:
    """Return the bundle pairs that contain close trips. Stop searching a pair once extents guarantee a match."""
    linked_pairs, entrants = _prune_candidates(
        pairs, bundles, members, close, until_linked=True
    )
    return linked_pairs.union(_compared(entrants, close).select(*_PAIR)).distinct()


def _prune_candidates(
    pairs: DataFrame,
    bundles: DataFrame,
    members: DataFrame,
    close: ProximityThresholds,
    until_linked: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the bundle pairs linked by extents alone, and the trips that still need pairwise comparison."""
    linked_pairs, leaf_candidates = [], []
    with short_lived_steps(pairs.sparkSession) as retain:
        entrants = _build_candidate_groups(pairs, bundles, members, close)
        while True:
            entrants = materialize(entrants)
            groups = materialize(_classify_candidate_groups(entrants, close))
            linked_pairs.append(groups.filter("certain").select(*_PAIR))
            if until_linked:
                groups = groups.join(linked_pairs[-1], _PAIR, "left_anti")
            classified = entrants.join(groups, _CONTEST)
            leaf_candidates.append(
                classified.filter("aspect is null").select(
                    *entrants.columns, "a_trips", "b_trips"
                )
            )
            if groups.filter("aspect is not null").isEmpty():
                return retain(reduce(DataFrame.union, linked_pairs)), retain(
                    reduce(DataFrame.union, leaf_candidates)
                )
            entrants = _split_candidate_groups(classified.filter("aspect is not null"))


def _build_candidate_groups(
    pairs: DataFrame, bundles: DataFrame, members: DataFrame, close: ProximityThresholds
) -> DataFrame:
    """Build each pair's initial candidate group from the trips on each ``side`` near the other bundle's extent."""
    own_bundles = bundles.selectExpr("id as own", "bundle")
    other_extents = prefix_columns(
        bundles.selectExpr("id as other", *_EXTENT), "b_", keep=["other"]
    )
    directed_pairs = pairs.selectExpr(
        "*", "stack(2, 'a', a_id, b_id, 'b', b_id, a_id) as (side, own, other)"
    )
    sides = materialize(
        directed_pairs.join(own_bundles, "own").join(other_extents, "other")
    )
    return (
        sides.join(
            prefix_columns(as_extents(members).drop("id"), "a_", keep=["bundle"]),
            "bundle",
        )
        .filter(extents_near(close))
        .selectExpr(
            *_PAIR, "'' as path", "side", *(f"a_{name} as {name}" for name in _TRIP)
        )
    )


def _classify_candidate_groups(
    entrants: DataFrame, close: ProximityThresholds
) -> DataFrame:
    """Return groups with nearby extents, adding ``certain`` (all pairs match) and ``aspect`` (the split dimension)."""
    # Per dimension: how far the distance between centres exceeds the threshold, and a trip pair's maximum deviation.
    dimensions = {
        endpoint: (
            metres_between(f"a_{endpoint}", f"b_{endpoint}") - close.metres,
            _combined_radius(endpoint),
        )
        for endpoint in TRIP_ENDPOINTS
    }
    dimensions["time"] = (
        F.expr(
            f"abs(a_earliest + a_latest - b_earliest - b_latest) / 2 - {close.seconds}"
        ),
        F.expr("(a_latest - a_earliest + b_latest - b_earliest) / 2"),
    )
    split_scores = (
        F.when(
            (excess + margin > 0) & (margin > _FINEST),
            F.struct(excess / margin, F.lit(name).alias("aspect")),
        )
        for name, (excess, margin) in dimensions.items()
    )
    extents = (
        entrants.groupBy(*_CONTEST).pivot("side", ["a", "b"]).agg(*extent_aggregates())
    )
    return extents.filter(extents_near(close)).withColumns(
        {
            "certain": F.greatest(
                *(excess + margin for excess, margin in dimensions.values())
            )
            <= 0,
            "aspect": F.when(
                F.least("a_trips", "b_trips") > SMALL_SIDE,
                F.greatest(*split_scores)["aspect"],
            ),
        }
    )


def _split_candidate_groups(classified: DataFrame) -> DataFrame:
    """Split each side into time halves or endpoint quadrants, replicating trips to each partition of the other side."""

    def above_midpoint_sql(column: str, midpoint_template: str) -> str:
        return f"int({column} > if(side = 'a', {midpoint_template.format('a')}, {midpoint_template.format('b')}))"

    partition_exprs = {
        "time": above_midpoint_sql("second", "({0}_earliest + {0}_latest) / 2")
    }
    for endpoint in TRIP_ENDPOINTS:
        east, north = (
            above_midpoint_sql(axis, "{0}_" + axis)
            for axis in (f"{endpoint}_lon", f"{endpoint}_lat")
        )
        partition_exprs[endpoint] = f"{east} + 2 * {north}"
    cases = " ".join(
        f"when '{dimension}' then {expr}" for dimension, expr in partition_exprs.items()
    )
    replicated = classified.selectExpr(
        "*",
        f"case aspect {cases} end as own",
        "explode(sequence(0, if(aspect = 'time', 1, 3))) as other",
    )
    path = "concat(path, hex(if(side = 'a', 4 * own + other, 4 * other + own))) as path"
    return replicated.selectExpr(*_PAIR, path, "side", *_TRIP)


def _compared(entrants: DataFrame, close: ProximityThresholds) -> DataFrame:
    """Return the close trip pairs in each candidate group, joining its sides in tiles of bounded size."""
    join_keys = [*_CONTEST, "a_tile", "b_tile"]

    def tile_side(side: str, other_side: str) -> DataFrame:
        tiled = entrants.filter(F.col("side") == side).selectExpr(
            *_CONTEST,
            f"pmod(xxhash64(trip_id), ceil({side}_trips / {TRIPS_PER_TILE})) as {side}_tile",
            f"explode(sequence(0L, ceil({other_side}_trips / {TRIPS_PER_TILE}) - 1)) as {other_side}_tile",
            *(f"{name} as {side}_{name}" for name in _TRIP),
        )
        return spread(tiled, *join_keys)

    return filter_close_pairs(
        tile_side("a", "b").join(tile_side("b", "a").hint("merge"), join_keys), close
    )


def _combined_radius(endpoint: str) -> Column:
    """Sum both extents' radii at an endpoint, adding a rounding tolerance unless both are single points."""
    radius_sum = F.col(f"a_{endpoint}_radius") + F.col(f"b_{endpoint}_radius")
    return radius_sum + F.signum(radius_sum) * TOLERANCE_METRES
