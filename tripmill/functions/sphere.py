"""Great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_METRES * math.pi / 180


def distance_metres(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    # For antipodal points, rounding can push the haversine slightly above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_METRES
    )


def metres_between(prefix_a: str, prefix_b: str) -> Column:
    """Return the distance between two points, each stored in the columns ``<prefix>_lon`` and ``<prefix>_lat``."""
    return distance_metres(
        *(
            F.col(f"{prefix}_{axis}")
            for prefix in (prefix_a, prefix_b)
            for axis in ("lon", "lat")
        )
    )
