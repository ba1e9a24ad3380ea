"""Parsing and formatting of WKT points of the form ``POINT (lon lat)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"-?(?:\d++(?:\.\d*+)?|\.\d++)"
_SCIENTIFIC = rf"{_DECIMAL}(?:[eE][-+]?\d{{1,3}})?"


def extract_coordinate_strings(point: Column) -> tuple[Column, Column]:
    """Extract the raw longitude and latitude strings from a well-formed point."""
    return (
        F.substring_index(F.substring_index(point, " ", 2), "(", -1),
        F.substring_index(F.substring_index(point, " ", -1), ")", 1),
    )


def parse_submitted_point(point: Column) -> Column:
    """Parse a point into a ``(lon, lat)`` struct, or null unless it is exactly a point of two plain decimals."""
    return F.when(
        point.rlike(rf"^POINT \({_DECIMAL} {_DECIMAL}\)\z"),
        _parse_coordinates(*extract_coordinate_strings(point)),
    )


def parse_stored_point(point: Column, lon: Column, lat: Column) -> Column:
    """Parse a stored point into a ``(lon, lat)`` struct. Unparseable values become null.

    ``lon`` and ``lat`` come from ``extract_coordinate_strings``. Stored coordinates were validated at load time,
    so this accepts any numeric notation and avoids a regex match.
    """
    return F.when(point == format_point(lon, lat), _parse_coordinates(lon, lat))


def has_valid_coordinates(point: Column) -> Column:
    """Return whether a parsed point has a longitude in [-180, 180] and a latitude in [-90, 90]."""
    return (F.abs(point["lon"]) <= 180) & (F.abs(point["lat"]) <= 90)


def format_point(lon: Column, lat: Column) -> Column:
    """Build a WKT point from longitude and latitude strings."""
    return F.concat(F.lit("POINT ("), lon, F.lit(" "), lat, F.lit(")"))


def canonical_point(lon: Column, lat: Column) -> Column:
    """Format a point in the canonical form used for fingerprinting, so that 14.50 and 14.5 hash identically."""
    return format_point(canonical_number(lon), canonical_number(lat))


def canonical_number(value: Column) -> Column:
    """Format a coordinate as its shortest round-trip string: ``50.0``, ``0.0005`` or, below 1e-4, ``5e-05``."""
    magnitude = F.abs(value)
    # A plain cast is correct from 0.001 up. Below that it emits 5.0E-4, and an extra digit for some powers of two.
    sixteen_digits = F.format_string("%.15e", value)
    padded = (
        F.when(magnitude >= 1e-4, F.format_string("%.20f", value))
        .when(sixteen_digits.try_cast("double") == value, sixteen_digits)
        .otherwise(F.format_string("%.16e", value))
    )
    unpadded = F.regexp_replace(padded, r"^(-?\d(?:\.\d*[1-9])?)\.?0*", "$1")
    return F.when((magnitude < 1e-3) & (magnitude > 0), unpadded).otherwise(
        value.cast("string")
    )


def plain_decimal_point(point: Column) -> Column:
    """Convert a stored point to the submission format, expanding scientific notation without losing digits."""
    has_exponent = point.contains("e") | point.contains("E")
    is_well_formed = point.rlike(rf"^POINT \({_SCIENTIFIC} {_SCIENTIFIC}\)\z")
    decimals = F.transform(
        F.array(*extract_coordinate_strings(point)), _to_plain_decimal
    )
    return F.when(
        has_exponent & is_well_formed, format_point(decimals[0], decimals[1])
    ).otherwise(point)


def _parse_coordinates(lon: Column, lat: Column) -> Column:
    return F.struct(
        lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat")
    )


def _to_plain_decimal(number: Column) -> Column:
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(number, r"^(-?)(\d*)\.?(\d*)[eE](.+)", group)
        for group in range(1, 5)
    )
    digits = F.concat(integer_part, fractional_part)
    dot_pos = F.length(integer_part) + exponent.try_cast("int")
    below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -dot_pos), digits)
    at_least_one = F.concat(
        sign, F.rpad(digits, dot_pos, "0"), F.lit("."), F.substr(digits, dot_pos + 1)
    )
    return (
        F.when(exponent == "", number)
        .when(dot_pos <= 0, below_one)
        .otherwise(F.rtrim(at_least_one, F.lit(".")))
    )
