"""Spatial analysis of trip endpoints: flows per cell, commutes, hotspots and mislabelled regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import GRID_SIDE, cell_position, parent_cell
from tripmill.operators.components import connected_components
from tripmill.operators.enrich import filter_located_trips
from tripmill.schemas import TRIP_ENDPOINTS
from tripmill.session import materialize

AREA_LENGTH = 4


def cell_links(trips: DataFrame) -> DataFrame:
    """Count trips per region, ``origin`` cell and ``destination`` cell."""
    cells = [
        F.col(f"{endpoint}_geohash").alias(endpoint) for endpoint in TRIP_ENDPOINTS
    ]
    return (
        filter_located_trips(trips)
        .groupBy("region", *cells)
        .agg(F.count("*").alias("trips"))
    )


def cell_flows(trips: DataFrame, lengths: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Compute departures, arrivals, internal trips and net inflow per cell and time bucket at each geohash length.

    Trips are aggregated once at the finest resolution, and those counts are rolled up to the coarser ones.
    """
    unpivot_sql = (
        "stack(2, true, origin_geohash, false, destination_geohash) as (leaves, cell)"
    )
    endpoints = filter_located_trips(trips).selectExpr("*", unpivot_sql)
    is_departure = F.col("leaves")
    internal_flags = [
        is_departure
        & (parent_cell("origin_geohash", n) == parent_cell("destination_geohash", n))
        for n in lengths
    ]
    base_counts = endpoints.groupBy("cell", "time_bucket").agg(
        F.count_if(is_departure).alias("departures"),
        F.count_if(~is_departure).alias("arrivals"),
        F.map_from_arrays(
            F.lit(list(lengths)), F.array(*map(F.count_if, internal_flags))
        ).alias("internal"),
    )
    return (
        base_counts.selectExpr(
            "*", "explode(internal) as (cell_length, internal_trips)"
        )
        .groupBy(
            "cell_length",
            parent_cell("cell", F.col("cell_length")).alias("cell"),
            "time_bucket",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("departures", "arrivals", "internal_trips")
            )
        )
        .withColumn("net_inflow", F.expr("arrivals - departures"))
    )


def find_commutes(trips: DataFrame) -> DataFrame:
    """Find cell pairs with outbound morning trips and afternoon or evening return trips on the same day."""
    legs = (
        filter_located_trips(trips)
        .filter("origin_geohash != destination_geohash and time_bucket != 'night'")
        .selectExpr(
            "region",
            "day_date",
            "time_bucket = 'morning' as outbound",
            "if(time_bucket = 'morning', origin_geohash, destination_geohash) as home_cell",
            "if(time_bucket = 'morning', destination_geohash, origin_geohash) as work_cell",
        )
    )
    daily_counts = legs.groupBy("region", "home_cell", "work_cell", "day_date").agg(
        F.count_if("outbound").alias("there"),
        F.count_if(~F.col("outbound")).alias("back"),
    )
    matched_count = F.least("there", "back")
    pairs = daily_counts.groupBy("region", "home_cell", "work_cell").agg(
        F.sum("there").alias("outbound_trips"),
        F.sum("back").alias("return_trips"),
        F.sum(matched_count).alias("matched_trips"),
        F.count_if(matched_count > 0).alias("matched_days"),
    )
    return pairs.filter("matched_trips > 0")


def find_mislabelled_trips(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Find trips that start and end in areas of one region but are labelled with another.

    An area is a four-character geohash cell. It is assigned the region of a strict majority of the trips starting in it.
    """
    trip_areas = filter_located_trips(trips).select(
        key,
        "region",
        *(
            parent_cell(f"{endpoint}_geohash", AREA_LENGTH).alias(endpoint)
            for endpoint in TRIP_ENDPOINTS
        ),
    )
    majority_regions = materialize(
        trip_areas.groupBy("origin", "region")
        .count()
        .groupBy("origin")
        .agg(
            F.max_by("region", "count").alias("suggested_region"),
            F.expr("max(count) / sum(count) as owner_share"),
        )
        .filter("owner_share > 0.5")
    )
    return (
        trip_areas.join(majority_regions, "origin")
        .filter("region != suggested_region")
        .join(
            majority_regions.withColumnRenamed("origin", "destination"),
            ["destination", "suggested_region"],
            "left_semi",
        )
        .select(key, "region", "suggested_region", "owner_share")
    )


def find_hotspots(trips: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Find cells with at least ``mean_multiplier`` times the mean endpoint count, and group adjacent ones into areas."""
    endpoints = filter_located_trips(trips).selectExpr(
        "stack(2, origin_geohash, destination_geohash) as cell"
    )
    counts = materialize(endpoints.groupBy("cell").agg(F.count("*").alias("end_count")))
    threshold = counts.selectExpr(
        f"(sum(end_count) * {mean_multiplier} + count(*) - 1) div greatest(count(*), 1)"
    ).scalar()
    column, row = cell_position("cell")
    hotspot_cells = materialize(
        counts.filter(F.col("end_count") >= threshold)
        .withColumns({"x": column, "y": row})
        .withColumn("node", F.expr(f"y * {GRID_SIDE}L + x"))
    )
    # Checking only east and north finds each adjacent pair once. Columns wrap at the antimeridian; rows end at the poles.
    edges = (
        hotspot_cells.selectExpr(
            "*", "stack(4, 1, 0, -1, 1, 0, 1, 1, 1) as (east, north)"
        )
        .selectExpr(
            "node as a",
            f"(y + north) * {GRID_SIDE}L + pmod(x + east, {GRID_SIDE}) as b",
        )
        .join(hotspot_cells.selectExpr("node as b"), "b", "left_semi")
    )
    with_components = hotspot_cells.join(connected_components(edges), "node", "left")
    cells = with_components.withColumn("area", F.coalesce("component", "node"))
    areas = cells.groupBy("area").agg(
        F.min("cell").alias("area_id"),
        F.count("*").alias("area_cells"),
        F.sum("end_count").alias("area_ends"),
    )
    return cells.join(materialize(areas), "area").select(
        "cell", "end_count", "area_id", "area_cells", "area_ends"
    )
