"""Spatial join of trips to many bounding boxes, implemented as an equi-join on map tiles.

Each box is indexed by the tiles it overlaps, at the finest zoom level that keeps the tile count small. Each trip
endpoint is looked up at every zoom level in use, so the same join handles boxes of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.frames import broadcast_if_small
from tripmill.schemas import TRIP_ENDPOINTS

BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")

_TILE_DEGREES = (1 / 32, 1 / 4, 2, 16, 128)
_TILES_ACROSS = 8


def has_box() -> Column:
    """Return whether all four bounds of a request are non-null."""
    return F.expr(" and ".join(f"{bound} is not null" for bound in BOUNDS))


def has_valid_box() -> Column:
    """Return whether all four bounds are non-null and not NaN, with no minimum above its maximum."""
    not_nan_sql = " and ".join(f"not isnan({bound})" for bound in BOUNDS)
    return F.expr(
        f"({not_nan_sql} and min_lon <= max_lon and min_lat <= max_lat) is true"
    )


def filter_box_requests(requests: DataFrame) -> DataFrame:
    """The weekly-average requests that ask for a usable box and for no region."""
    valid_requests = requests.filter(
        has_valid_box() & F.expr("coalesce(region, '') = ''")
    )
    return valid_requests.select("request_id", *BOUNDS, "start_date", "end_date")


def within_dates() -> Column:
    """Return whether ``day_date`` is between ``start_date`` and ``end_date`` inclusive. A null bound is open-ended."""
    return F.expr(
        "day_date >= coalesce(start_date, day_date) and day_date <= coalesce(end_date, day_date)"
    )


def match_boxes(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per trip and ``request_id`` where the trip is in the date range and either endpoint is in the box.

    ``trips`` may be a streaming DataFrame. ``boxes`` is the output of ``filter_box_requests``.
    """
    box_tiles = _explode_box_tiles(boxes)
    tiles_per_zoom = dict(box_tiles.groupBy("zoom").count().collect()) or {
        0: 0
    }  # At most five rows.
    tile_index = broadcast_if_small(
        box_tiles.drop("zoom"), sum(tiles_per_zoom.values())
    )
    endpoint_tiles_sql = ", ".join(
        _tile(
            zoom,
            f"floor({endpoint}_lon / {_TILE_DEGREES[zoom]}D)",
            f"floor({endpoint}_lat / {_TILE_DEGREES[zoom]}D)",
        )
        for endpoint in TRIP_ENDPOINTS
        for zoom in sorted(tiles_per_zoom)
    )
    trip_tiles = trips.selectExpr(
        "*", f"posexplode(array({endpoint_tiles_sql})) as (lookup, tile)"
    )
    origin_in_box, destination_in_box = (
        f"({endpoint}_lon between min_lon and max_lon and {endpoint}_lat between min_lat and max_lat)"
        for endpoint in TRIP_ENDPOINTS
    )
    # If both endpoints are in the box, match on the origin only to avoid duplicate rows.
    in_box = F.expr(
        f"if(lookup < {len(tiles_per_zoom)}, {origin_in_box}, {destination_in_box} and not {origin_in_box})"
    )
    return (
        trip_tiles.join(tile_index, "tile")
        .filter(in_box & within_dates())
        .select("request_id", *trips.columns)
    )


def _explode_box_tiles(boxes: DataFrame) -> DataFrame:
    edges = {
        "west": ("min_lon", 180),
        "south": ("min_lat", 90),
        "east": ("max_lon", 180),
        "north": ("max_lat", 90),
    }
    clamped = (
        f"least(greatest({bound}, -{limit}), {limit}) as {edge}"
        for edge, (bound, limit) in edges.items()
    )
    zoom = " + ".join(
        f"int(greatest(east - west, north - south) > {size * _TILES_ACROSS})"
        for size in _TILE_DEGREES
    )
    tile_sizes = ", ".join(f"{size}D" for size in _TILE_DEGREES)
    return (
        boxes.selectExpr("*", *clamped)
        .selectExpr("*", f"{zoom} as zoom", f"array({tile_sizes})[{zoom}] as size")
        .selectExpr(
            "*",
            "explode(sequence(floor(west / size), floor(east / size))) as tile_column",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(south / size), floor(north / size))) as tile_row",
        )
        .selectExpr(
            *boxes.columns,
            "zoom",
            f"{_tile('zoom', 'tile_column', 'tile_row')} as tile",
        )
    )


def _tile(zoom: int | str, column: str, row: str) -> str:
    return f"({column} << 32) | (({row} & 65535) << 8) | {zoom}"
