"""Six-character geohash encoding and decoding, based on column and row indices in a 32,768 by 32,768 grid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_SIDE = 1 << 15
CELL_WIDTH = 360 / GRID_SIDE
CELL_HEIGHT = 180 / GRID_SIDE

# Standard geohash base32 alphabet.
_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Each character interleaves three bits of one axis with two of the other. Index the alphabet by
# 4 * bits3 + bits2 so that encoding a character takes a single lookup.
_BY_AXIS_BITS = "".join(
    _ALPHABET[
        (bits3 & 4) << 2
        | (bits2 & 2) << 2
        | (bits3 & 2) << 1
        | (bits2 & 1) << 1
        | bits3 & 1
    ]
    for bits3 in range(8)
    for bits2 in range(4)
)


def grid_position(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Return the grid column and row of a point. Points on a boundary belong to the cell to the east or north."""
    # Divide before shifting the origin so that floating-point rounding cannot move a point across a cell boundary.
    column, row = (
        F.least(
            F.floor(degrees / cell_size).cast("int") + GRID_SIDE // 2,
            F.lit(GRID_SIDE - 1),
        )
        for degrees, cell_size in ((lon, CELL_WIDTH), (lat, CELL_HEIGHT))
    )
    return column, row


def geohash_at(column: str, row: str) -> Column:
    """Encode the grid position in the two named columns as a geohash."""
    lookup_sql = f"split('{_BY_AXIS_BITS}', '')"
    char_pair_exprs = (
        f"get({lookup_sql}, (({column} >> {shift}) & 28) | (({row} >> {shift + 3}) & 3)), "
        f"get({lookup_sql}, ((({row} >> {shift}) & 7) << 2) | (({column} >> {shift}) & 3))"
        for shift in (10, 5, 0)
    )
    return F.expr(f"concat({', '.join(char_pair_exprs)})")


def cell_position(geohash_col: str) -> tuple[Column, Column]:
    """Decode a geohash into its grid column (east from the antimeridian) and row (north from the south pole)."""
    column_exprs, row_exprs = [], []
    for start, shift in ((1, 10), (3, 5), (5, 0)):
        first, second = (
            f"(instr('{_BY_AXIS_BITS}', substring({geohash_col}, {i}, 1)) - 1)"
            for i in (start, start + 1)
        )
        column_exprs.append(f"((({first} & 28) | ({second} & 3)) << {shift})")
        row_exprs.append(f"(((({first} & 3) << 3) | ({second} >> 2)) << {shift})")
    return F.expr(" | ".join(column_exprs)), F.expr(" | ".join(row_exprs))


def cell_midpoint(geohash_col: str) -> tuple[Column, Column]:
    """Return the longitude and latitude of the centre of a geohash cell."""
    column, row = cell_position(geohash_col)
    return (column + 0.5) * CELL_WIDTH - 180, (row + 0.5) * CELL_HEIGHT - 90


def parent_cell(geohash_col: str, precision: int | Column) -> Column:
    """Return the enclosing cell by truncating a geohash to ``precision`` characters."""
    return F.substring(geohash_col, 1, precision)
