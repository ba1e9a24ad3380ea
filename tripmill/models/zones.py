"""Travel zone detection: cluster each region's cells to optimize modularity, the excess of intra-zone trips.

Implements the Louvain method (Blondel et al., 2008) with joins, using one code path for all regions regardless of size.
Nodes move to the neighbouring zone with the highest modularity gain, then zones are contracted into the nodes of a
smaller graph. This repeats until no merge of two zones improves modularity.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import first_per_key
from tripmill.session import (
    release_materialized,
    materialize,
    run_concurrently,
    short_lived_steps,
)

_NODE_KEYS = ["region", "node"]

# Number of refinement sweeps between the initial move and graph contraction.
_SWEEPS = 3


def travel_zones(trips: DataFrame) -> DataFrame:
    """Return each cell's ``end_count`` and ``zone_id`` (the zone's minimum geohash), ignoring intra-cell trips."""
    spark = trips.sparkSession
    symmetric_links_sql = "stack(2, origin_geohash, destination_geohash, destination_geohash, origin_geohash) as (node, other)"
    cell_pairs = (
        filter_located_trips(trips)
        .filter("origin_geohash != destination_geohash")
        .selectExpr("region", symmetric_links_sql)
    )
    with short_lived_steps(spark) as retain:
        links = materialize(
            cell_pairs.groupBy(*_NODE_KEYS, "other").agg(F.count("*").alias("trips"))
        )
        totals = links.groupBy("region").agg(F.sum("trips").alias("all_ends"))
        nodes = materialize(
            links.groupBy(*_NODE_KEYS)
            .agg(F.sum("trips").alias("ends"))
            .join(totals, "region")
        )
        cells = nodes.selectExpr(*_NODE_KEYS, "node as cell", "ends as end_count")
        while (assignments := _run_local_moves(nodes, links)) is not None:
            previous_level = (nodes, links, cells)
            nodes, links, cells = run_concurrently(
                spark, *_build_contraction_actions(assignments, links, cells)
            )
            release_materialized(assignments, *previous_level)
        zone_ids = materialize(
            cells.groupBy(*_NODE_KEYS).agg(F.min("cell").alias("zone_id"))
        )
        return retain(
            cells.join(zone_ids, _NODE_KEYS).select(
                "region", "cell", "end_count", "zone_id"
            )
        )


def _run_local_moves(nodes: DataFrame, links: DataFrame) -> DataFrame | None:
    """Assign each node a ``zone``, giving fewer zones than nodes. Return None if no move improves modularity."""
    proposals = materialize(
        _move_to_best_zone(nodes.withColumn("zone", F.col("node")), links, "true")
    )
    if proposals.filter("zone != node").isEmpty():
        return None
    # Two nodes that pick each other's zone would just swap, so assign both to the zone that sorts first.
    targets = proposals.selectExpr("region", "node as zone", "zone as answer")
    resolved_zone = F.expr("if(answer = node, least(node, zone), zone)")
    assignments = materialize(
        proposals.join(targets, ["region", "zone"])
        .withColumn("zone", resolved_zone)
        .drop("answer")
    )
    release_materialized(proposals)
    for sweep in range(_SWEEPS):
        # Freeze half of the nodes in each sweep so that the moving nodes' target zones still exist.
        previous = assignments
        assignments = materialize(
            _move_to_best_zone(assignments, links, f"xxhash64({sweep}, node) < 0")
        )
        release_materialized(previous)
    return assignments


def _move_to_best_zone(
    assignments: DataFrame, links: DataFrame, move_predicate: str
) -> DataFrame:
    """Assign each node matching ``move_predicate`` to the current or neighbouring zone that maximizes modularity."""
    zone_degrees = assignments.groupBy("region", "zone").agg(
        F.sum("ends").alias("zone_ends")
    )
    neighbours = assignments.selectExpr("region", "node as other", "zone")
    zone_links = links.filter(f"node != other and {move_predicate}").join(
        neighbours, ["region", "other"]
    )
    candidates = zone_links.select(*_NODE_KEYS, "zone", "trips").union(
        assignments.selectExpr(*_NODE_KEYS, "zone", "0L")
    )
    candidate_stats = (
        candidates.groupBy(*_NODE_KEYS, "zone")
        .agg(F.sum("trips").alias("trips"))
        .join(assignments.withColumnRenamed("zone", "own"), _NODE_KEYS)
        .join(zone_degrees, ["region", "zone"])
    )
    modularity_loss = F.expr(
        "double(ends) * (zone_ends - if(zone = own, ends, 0)) / all_ends - trips"
    )
    best = first_per_key(
        candidate_stats, _NODE_KEYS, [modularity_loss, F.expr("zone != own"), "zone"]
    )
    return best.select(*_NODE_KEYS, "ends", "all_ends", "zone")


def _build_contraction_actions(
    assignments: DataFrame, links: DataFrame, cells: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return callables that materialize the nodes, links and cells of the contracted graph, with one node per zone."""

    def relabel(df: DataFrame, column: str) -> DataFrame:
        zones = assignments.selectExpr("region", f"node as {column}", "zone")
        return (
            df.join(zones, ["region", column])
            .drop(column)
            .withColumnRenamed("zone", column)
        )

    nodes = assignments.groupBy("region", F.col("zone").alias("node"), "all_ends").agg(
        F.sum("ends").alias("ends")
    )
    links = (
        relabel(relabel(links, "node"), "other")
        .groupBy(*_NODE_KEYS, "other")
        .agg(F.sum("trips").alias("trips"))
    )
    return [partial(materialize, df) for df in (nodes, links, relabel(cells, "node"))]
