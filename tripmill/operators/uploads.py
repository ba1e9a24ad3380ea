"""Validation of uploads before they become load jobs, and of CSV headers before files are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import empty_to_null, split_csv, strip, unquote
from tripmill.operators.frames import with_computed
from tripmill.schemas import RAW_FIELDS

EXECUTION_MODES = ("local", "spark")
HEADER_ERROR = f"CSV header must be exactly: {sorted(RAW_FIELDS)}"


def is_csv_name(filename: Column) -> Column:
    """Check whether a filename ends in ``.csv`` (case-insensitive). Returns false for null."""
    return F.lower(filename).endswith(".csv").eqNullSafe(True)


def file_names(path: Column, source_name: Column) -> dict[str, Column]:
    """Derive a job's ``original_filename`` and ``source_name``. The latter defaults to the filename without ``.csv``."""
    basename = F.substring_index(path, "/", -1)
    stem = basename.substr(F.lit(1), F.length(basename) - len(".csv"))
    return {
        "original_filename": basename,
        "source_name": F.coalesce(empty_to_null(source_name), stem),
    }


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Normalize each upload's execution mode and names, and add ``refusal``: ``not_csv``, ``bad_mode`` or null."""
    mode = F.lower(
        strip(F.coalesce(empty_to_null(F.col("execution_mode")), F.lit("local")))
    )
    rejection_reason = F.when(~is_csv_name(F.col("filename")), "not_csv").when(
        ~mode.isin(*EXECUTION_MODES), "bad_mode"
    )
    name_columns = file_names(F.col("filename"), F.col("source_name"))
    return uploads.withColumns(
        {"refusal": rejection_reason, "execution_mode": mode, **name_columns}
    )


def get_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads accepted as jobs, with their file hashes. File contents are not validated at this stage."""
    accepted = validate_uploads(uploads).filter("refusal is null").drop("refusal")
    return accepted.withColumns(
        {"file_hash": F.sha2("csv_text", 256), "created_at": F.col("received_at")}
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header`` line, which is null if the file has none.

    A valid header has exactly the five required field names, in any order. Adds ``header_ok``, error details
    (``missing_names``, ``unexpected_count``, ``repeated_count``) and ``positions``, each field's zero-based index.
    """
    header_names = F.coalesce(
        F.transform(split_csv(F.col("header")), unquote), F.array()
    )
    required = f"array({', '.join(map(repr, RAW_FIELDS))})"
    return with_computed(files, {"names": header_names}).selectExpr(
        *files.columns,
        f"sort_array(names) = sort_array({required}) as header_ok",
        f"array_join(array_except(sort_array({required}), names), ',') as missing_names",
        f"bigint(size(filter(names, name -> not array_contains({required}, name)))) as unexpected_count",
        f"bigint(size(filter({required}, field -> size(filter(names, name -> name = field)) > 1))) as repeated_count",
        f"transform({required}, field -> int(array_position(names, field)) - 1) as positions",
    )
