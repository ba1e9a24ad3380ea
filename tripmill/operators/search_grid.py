"""A global grid index that turns a distance join into an equi-join.

The globe is divided into latitude bands, and each band into enough columns to keep its cells no wider than they are
tall. Cells therefore have about the same size everywhere, and no matches are missed at the antimeridian or the poles.
A trip's search cell combines the cells of both endpoints. Cell sizes and search radii are SQL expressions in metres.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.sphere import METRES_PER_DEGREE
from tripmill.schemas import TRIP_ENDPOINTS

_METRES_PER_DEGREE_SQL = f"{METRES_PER_DEGREE}D"

# Added to every search radius so that floating-point rounding never causes a neighbour to be missed.
TOLERANCE_METRES = 1e-6


def band_and_column(endpoint: str, cell_size: str) -> tuple[str, str]:
    """Return SQL for the grid cell of a trip's ``origin`` or ``destination``. Longitude 180 gets its own column."""
    band = _band(f"{endpoint}_lat", cell_size)
    return band, _column(f"{endpoint}_lon", _band_column_count(band, cell_size))


def search_cell_key(cell_size: str, seed: str = "0L") -> Column:
    """Hash ``seed`` and the grid cells of both trip endpoints into a single search cell key."""
    key_sql = seed
    for endpoint in TRIP_ENDPOINTS:
        band, column = band_and_column(endpoint, cell_size)
        key_sql = f"xxhash64({key_sql}, {band}, pmod({column}, {_band_column_count(band, cell_size)}))"
    return F.expr(key_sql)


def explode_search_cells(
    trips: DataFrame,
    radii: Mapping[str, str],
    cell_size: str,
    seed: str = "0L",
    moved: str = "0",
) -> DataFrame:
    """Explode each row into one row per search ``cell`` within ``radii[endpoint]`` of both its endpoints.

    The ``moved`` bitmask gains one bit per axis, set when the cell is not the row's first along that axis. Two rows may
    share several cells; their masks are disjoint in the first of these, which lets callers deduplicate pairs.
    """
    input_cols = trips.columns
    cell_rows = trips.selectExpr("*", f"{seed} as cell", f"{moved} as moved")
    for endpoint in TRIP_ENDPOINTS:
        lon = f"{endpoint}_lon"
        lat = f"{endpoint}_lat"
        radius_deg = (
            f"(({radii[endpoint]}) + {TOLERANCE_METRES}D) / {_METRES_PER_DEGREE_SQL}"
        )
        band_range = _band(f"greatest({lat} - {radius_deg}, -90)", cell_size), _band(
            f"least({lat} + {radius_deg}, 90)", cell_size
        )
        half_width = f"least({radius_deg} / cos(radians(least(abs({lat}) + {radius_deg}, 90))), 180)"
        west = _column(f"{lon} - half_width", "columns")
        east = _column(f"{lon} + half_width", "columns")
        cell_rows = (
            cell_rows.selectExpr(
                "*",
                f"posexplode(sequence({band_range[0]}, {band_range[1]})) as (north, band)",
            )
            .selectExpr(
                "*",
                f"{half_width} as half_width",
                f"{_band_column_count('band', cell_size)} as columns",
            )
            .selectExpr(
                "*",
                f"posexplode(sequence({west}, least({east}, {west} + columns - 1))) as (east, at)",
            )
            .selectExpr(
                *input_cols,
                "xxhash64(cell, band, pmod(at, columns)) as cell",
                "(moved << 2) | if(north > 0, 2, 0) | if(east > 0, 1, 0) as moved",
            )
        )
    return cell_rows


def _band(lat: str, cell_size: str) -> str:
    return f"floor(({lat}) * {_METRES_PER_DEGREE_SQL} / ({cell_size}))"


def _band_column_count(band: str, cell_size: str) -> str:
    widest_latitude = (
        f"(abs({band} + 0.5D) - 0.5D) * ({cell_size}) / {_METRES_PER_DEGREE_SQL}"
    )
    return f"greatest(ceil(360 * {_METRES_PER_DEGREE_SQL} * cos(radians({widest_latitude})) / ({cell_size})), 1)"


def _column(lon: str, column_count: str) -> str:
    return f"floor(({lon} + 180) / 360 * {column_count})"
