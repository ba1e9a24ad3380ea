"""Parse and validate the five raw text fields, producing normalized, hashed trips or failure details.

``validate_rows`` validates each field without dropping rows. ``filter_valid_trips`` and ``failed_rows`` split its
result. Malformed values never raise an error.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.points import (
    canonical_point,
    has_valid_coordinates,
    parse_submitted_point,
)
from tripmill.functions.text import empty_to_null, split_csv, strip, unquote
from tripmill.functions.times import parse_trip_time
from tripmill.operators.frames import with_computed
from tripmill.schemas import COORDINATE_COLUMNS, TRIP_ENDPOINTS, RAW_FIELDS

MAX_LABEL_LENGTH = 255

_FAULT_COLUMNS = [f"{field}_fault" for field in RAW_FIELDS]
_TYPED_COLUMNS = [
    *COORDINATE_COLUMNS,
    "origin_wkt",
    "destination_wkt",
    "trip_ts",
    "row_hash",
]


def require_raw_fields(raw_trips: DataFrame) -> None:
    """Raise ``ValueError`` if any of the five raw columns is missing."""
    missing = [field for field in RAW_FIELDS if field not in raw_trips.columns]
    if missing:
        raise ValueError(f"Raw trips lack the fields {missing}")


def split_messages(messages: DataFrame) -> DataFrame:
    """Split ``csv_line`` into the five raw columns, assuming the standard field order."""
    split = with_computed(messages, {"_fields": split_csv(F.col("csv_line"))})
    return split.withColumns(_message_fields()).drop("_fields")


def strip_fields(raw_trips: DataFrame) -> DataFrame:
    """Add ``<field>_stripped`` for each raw field, trimming whitespace and preserving case."""
    require_raw_fields(raw_trips)
    return with_computed(raw_trips, _stripped_fields())


def validate_fields(raw_trips: DataFrame) -> DataFrame:
    """Add the coordinates, ``trip_ts``, ``is_valid`` and a ``<field>_fault`` error code for each field.

    The code is ``missing``, ``too_long``, ``off_globe`` or ``malformed``, or null if the field is valid.
    """
    parsed = with_computed(strip_fields(raw_trips), _parsed_fields())
    validated = parsed.withColumns(_coordinates_and_faults()).drop(
        "_origin", "_destination"
    )
    return validated.withColumn(
        "is_valid", F.expr(f"coalesce({', '.join(_FAULT_COLUMNS)}) is null")
    )


def validate_rows(raw_trips: DataFrame) -> DataFrame:
    """Replace the five raw fields with typed trip columns or a ``failure`` struct, preserving other columns.

    Valid rows get trimmed labels, coordinates, canonical WKT, ``trip_ts`` and a ``row_hash`` fingerprint.
    Invalid rows get a null ``row_hash`` and a ``failure`` struct with the reason and the original field values.
    """
    hashed = with_computed(
        with_computed(validate_fields(raw_trips), _canonical_points()), _row_hash()
    )
    passthrough_columns = [
        f"`{name}`" for name in raw_trips.columns if name not in RAW_FIELDS
    ]
    labels = ["region_stripped as region", "datasource_stripped as datasource"]
    return hashed.selectExpr(
        *passthrough_columns,
        *labels,
        *_TYPED_COLUMNS,
        "is_valid",
        _failure_struct_sql(),
    )


def filter_valid_trips(validated: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_rows``."""
    return validated.filter("row_hash is not null").drop("is_valid", "failure")


def failed_rows(validated: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``validate_rows``, with the first failed field, reason and failed field count."""
    failed = validated.filter("not is_valid").drop(
        "is_valid", "region", "datasource", *_TYPED_COLUMNS
    )
    return failed.select("*", "failure.*").drop("failure")


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the valid raw rows as typed trips, without deduplicating."""
    return filter_valid_trips(validate_rows(raw_trips))


def fingerprint(
    region: Column,
    origin: Column,
    destination: Column,
    trip_ts: Column,
    datasource: Column,
) -> Column:
    """Return a trip's deduplication key: the SHA-256 of its five values joined by ``|``."""
    return F.sha2(
        F.concat_ws(
            "|", region, origin, destination, trip_ts.cast("string"), datasource
        ),
        256,
    )


def _failure_struct_sql() -> str:
    def first_failure_sql(template: str) -> str:
        cases = (
            f"when {field}_fault is not null then {template.format(field)}"
            for field in RAW_FIELDS
        )
        return f"case {' '.join(cases)} end"

    details = (
        first_failure_sql("'{}'") + " as failed_field",
        first_failure_sql("{}_fault") + " as reason",
        first_failure_sql("{}") + " as raw_value",
        " + ".join(f"bigint({fault} is not null)" for fault in _FAULT_COLUMNS)
        + " as failed_field_count",
    )
    return (
        f"if(is_valid, null, struct({', '.join((*RAW_FIELDS, *details))})) as failure"
    )


# Cache constant expressions, since building one costs a JVM call per expression node.


@cache
def _message_fields() -> dict[str, Column]:
    return {
        field: empty_to_null(unquote(F.get("_fields", index)))
        for index, field in enumerate(RAW_FIELDS)
    }


@cache
def _stripped_fields() -> dict[str, Column]:
    return {f"{field}_stripped": strip(F.col(field)) for field in RAW_FIELDS}


@cache
def _parsed_fields() -> dict[str, Column]:
    points = {
        f"_{endpoint}": parse_submitted_point(F.col(f"{endpoint}_coord_stripped"))
        for endpoint in TRIP_ENDPOINTS
    }
    return points | {"trip_ts": parse_trip_time(F.col("datetime_stripped"))}


@cache
def _coordinates_and_faults() -> dict[str, Column]:
    stripped = {field: F.col(f"{field}_stripped") for field in RAW_FIELDS}
    faults = {
        field: F.when(value.isNull() | (value == ""), "missing")
        for field, value in stripped.items()
    }
    columns = {
        "datetime_fault": faults["datetime"].when(F.isnull("trip_ts"), "malformed")
    }
    for label in ("region", "datasource"):
        columns[f"{label}_fault"] = faults[label].when(
            F.length(stripped[label]) > MAX_LABEL_LENGTH, "too_long"
        )
    for endpoint in TRIP_ENDPOINTS:
        point = F.col(f"_{endpoint}")
        parse_fault = faults[f"{endpoint}_coord"].when(point.isNull(), "malformed")
        columns[f"{endpoint}_coord_fault"] = parse_fault.when(
            ~has_valid_coordinates(point), "off_globe"
        )
        columns |= {f"{endpoint}_lon": point["lon"], f"{endpoint}_lat": point["lat"]}
    return columns


@cache
def _canonical_points() -> dict[str, Column]:
    is_valid = F.col("is_valid")
    return {
        f"{endpoint}_wkt": F.when(
            is_valid,
            canonical_point(F.col(f"{endpoint}_lon"), F.col(f"{endpoint}_lat")),
        )
        for endpoint in TRIP_ENDPOINTS
    }


@cache
def _row_hash() -> dict[str, Column]:
    hash_columns = map(
        F.col,
        (
            "region_stripped",
            "origin_wkt",
            "destination_wkt",
            "trip_ts",
            "datasource_stripped",
        ),
    )
    return {"row_hash": F.when(F.col("is_valid"), fingerprint(*hash_columns))}
