"""Enrich trips with derived columns: coordinates, geohashes, time bucket, day and week."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import geohash_at, grid_position
from tripmill.functions.points import (
    extract_coordinate_strings,
    has_valid_coordinates,
    parse_stored_point,
)
from tripmill.functions.times import day_of, time_bucket, utc_now, week_of
from tripmill.operators.frames import with_computed
from tripmill.schemas import TRIP_ENDPOINTS

AddColumns = Callable[[DataFrame, dict[str, Column]], DataFrame]


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``time_bucket``, ``day_date`` and ``week_start``, derived from ``trip_ts``."""
    return trips.withColumns(_calendar_columns())


def with_coordinates(
    trips: DataFrame, add_columns: AddColumns = with_computed
) -> DataFrame:
    """Add longitude and latitude for both stored points. Unparseable or out-of-range points yield nulls."""
    points = add_columns(
        trips.withColumns(_coordinate_text_columns()), _stored_point_columns()
    )
    return points.withColumns(_coordinate_columns()).drop(
        *_coordinate_text_columns(), *_stored_point_columns()
    )


def with_cells(trips: DataFrame, add_columns: AddColumns = with_computed) -> DataFrame:
    """Add ``origin_geohash`` and ``destination_geohash``, from the coordinates."""
    return (
        add_columns(trips, _grid_position_columns())
        .withColumns(_geohash_columns())
        .drop(*_grid_position_columns())
    )


def with_grouping_columns(trips: DataFrame) -> DataFrame:
    """Add geohash and calendar columns to trips that have coordinates."""
    return with_calendar(with_cells(trips))


def with_derived_columns(trips: DataFrame, on_demand: bool = False) -> DataFrame:
    """Add all derived columns to stored trips whose points have not been parsed yet.

    Points are parsed once per row. With ``on_demand`` they are parsed only when a query uses them, though possibly
    more than once, which suits views used for ad hoc queries.
    """
    add_columns = type(trips).withColumns if on_demand else with_computed
    return with_calendar(with_cells(with_coordinates(trips, add_columns), add_columns))


def with_lineage(trips: DataFrame) -> DataFrame:
    """Add the ingestion job ID and load timestamp. ``trip_id`` is null because incoming trips are keyed by hash."""
    return trips.withColumns(
        {
            "trip_id": F.lit(None).cast("long"),
            "ingestion_job_id": F.col("job_id"),
            "created_at": utc_now(),
        }
    )


def filter_located_trips(trips: DataFrame) -> DataFrame:
    """Return trips with coordinates for both endpoints. Location-based results use only these trips."""
    return trips.filter("origin_lon is not null and destination_lon is not null")


# Cache constant expressions, since building one costs a JVM call per expression node.


@cache
def _calendar_columns() -> dict[str, Column]:
    trip_ts = F.col("trip_ts")
    return {
        "time_bucket": time_bucket(trip_ts),
        "day_date": day_of(trip_ts),
        "week_start": week_of(trip_ts),
    }


@cache
def _coordinate_text_columns() -> dict[str, Column]:
    columns = {}
    for endpoint in TRIP_ENDPOINTS:
        columns[f"_{endpoint}_lon"], columns[f"_{endpoint}_lat"] = (
            extract_coordinate_strings(F.col(f"{endpoint}_wkt"))
        )
    return columns


@cache
def _stored_point_columns() -> dict[str, Column]:
    return {
        f"_{endpoint}": parse_stored_point(
            *map(F.col, (f"{endpoint}_wkt", f"_{endpoint}_lon", f"_{endpoint}_lat"))
        )
        for endpoint in TRIP_ENDPOINTS
    }


@cache
def _coordinate_columns() -> dict[str, Column]:
    points = {endpoint: F.col(f"_{endpoint}") for endpoint in TRIP_ENDPOINTS}
    return {
        f"{endpoint}_{axis}": F.when(has_valid_coordinates(point), point[axis])
        for endpoint, point in points.items()
        for axis in ("lon", "lat")
    }


@cache
def _grid_position_columns() -> dict[str, Column]:
    positions = {}
    for endpoint in TRIP_ENDPOINTS:
        positions[f"_{endpoint}_column"], positions[f"_{endpoint}_row"] = grid_position(
            F.col(f"{endpoint}_lon"), F.col(f"{endpoint}_lat")
        )
    return positions


@cache
def _geohash_columns() -> dict[str, Column]:
    return {
        f"{endpoint}_geohash": F.when(
            F.isnotnull(f"{endpoint}_lon"),
            geohash_at(f"_{endpoint}_column", f"_{endpoint}_row"),
        )
        for endpoint in TRIP_ENDPOINTS
    }
