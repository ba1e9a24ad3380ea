"""Readers and writers for trip CSV files.

Spark maps the columns of all files in a read by position. Column order can differ between trip files, so each
file's header is inspected first, and its fields are then selected by their positions in that header.
"""

import codecs
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import plain_decimal_point
from tripmill.functions.text import empty_to_null, split_csv, unquote
from tripmill.operators.frames import spread, with_computed
from tripmill.operators.uploads import HEADER_ERROR, validate_headers
from tripmill.schemas import TRIP_ENDPOINTS, RAW_FIELDS, to_ddl
from tripmill.session import get_file_listing_settings, materialize, clone_session
from tripmill.sources.folders import resolve_arrow_path, without_wildcards

# The folder containing the files, or a list of files in one folder. If None, each file is read by its storage path.
Location = str | Sequence[str] | None

CSV_NAMES = "*.[cC][sS][vV]"
HIDDEN_NAME_ERROR = (
    "A file whose name starts with _ or . cannot be loaded; send it under another name"
)
ROWS_PER_FILE = 1_000_000
SMALL_FILE_BYTES = 1 << 20

_FIVE_TEXTS = to_ddl(dict.fromkeys(RAW_FIELDS, "string"))
_CARRIED = ["job_id", "created_at", "positions"]

# Validating a row costs far more than reading it, so use smaller input splits and pack small files more tightly.
SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "32k",
}


def is_hidden(path: Column) -> Column:
    """Return whether the file name starts with ``_`` or ``.``, which makes Spark's readers skip the file."""
    return path.rlike(r"/[_.][^/]*\z")


def inspect_headers(jobs: DataFrame) -> DataFrame:
    """Add each job's ``header`` and its ``validate_headers`` result. Only the start of a large file is read."""
    header_udf = F.arrow_udf(_find_headers, "header string, header_copies bigint")
    with_headers = jobs.withColumn("found", header_udf("storage_path")).select(
        *jobs.columns, "found.*"
    )
    return materialize(validate_headers(with_headers))


def file_rejection_reason() -> Column:
    """Return the reason a file from ``inspect_headers`` cannot be loaded, or null if it can be."""
    return F.when(is_hidden(F.col("storage_path")), HIDDEN_NAME_ERROR).when(
        ~F.col("header_ok"), HEADER_ERROR
    )


def scan_trips(
    files: DataFrame, location: Location, multi_line: bool = False
) -> DataFrame:
    """Read raw trips from the non-hidden files with a valid header. ``files`` comes from ``inspect_headers``.

    Large files are split across tasks, so ``row_no`` is unknown and left null. With ``multi_line``, quoted fields
    may contain line breaks, but each file is read by a single task.
    """
    valid_files = files.filter(F.col("header_ok") & ~is_hidden(F.col("storage_path")))
    field_exprs = [
        F.expr(f"get(fields, positions[{i}])") for i in range(len(RAW_FIELDS))
    ]
    if multi_line:
        records = _read_files(
            valid_files,
            location,
            "csv",
            _FIVE_TEXTS,
            header=True,
            multiLine=True,
            escape='"',
        )
        rows = records.withColumn("fields", F.array(*RAW_FIELDS))
    else:
        lines = (
            _read_data_lines_by_path(valid_files)
            if location is None
            else _read_data_lines(valid_files, location)
        )
        rows = with_computed(lines, {"fields": split_csv(F.col("line"))})
        field_exprs = [empty_to_null(unquote(field)) for field in field_exprs]
    fields = (
        field.alias(name) for field, name in zip(field_exprs, RAW_FIELDS, strict=True)
    )
    return rows.select(
        "job_id",
        F.expr("bigint(null) as row_no"),
        F.expr("created_at as received_at"),
        *fields,
    )


def build_header_report(files: DataFrame, location: Location) -> DataFrame:
    """Return the header validation result and data row count for each file from ``inspect_headers``."""
    row_counts = (
        _read_lines(files, location)
        .groupBy("job_id")
        .agg((F.count("*") - 1).alias("data_rows"))
    )
    header_checks = files.select(
        "job_id", "header_ok", "missing_names", "unexpected_count", "repeated_count"
    )
    return header_checks.join(row_counts, "job_id", "left").fillna({"data_rows": 0})


def to_raw_trips(trips: DataFrame) -> DataFrame:
    """Convert stored trips to the five raw string fields that a load accepts."""
    points = (
        plain_decimal_point(F.col(f"{endpoint}_wkt")) for endpoint in TRIP_ENDPOINTS
    )
    return trips.select(
        "region", *points, F.col("trip_ts").cast("string"), "datasource"
    ).toDF(*RAW_FIELDS)


def write_trips_csv(
    raw_trips: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write raw trips to a new folder as UTF-8 CSV files, each with a header. Whitespace is preserved."""
    raw_trips.select(*RAW_FIELDS).write.option("maxRecordsPerFile", rows_per_file).csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the output of ``write_trips_csv`` losslessly, including empty labels and labels with line breaks."""
    reader = spark.read.schema(_FIVE_TEXTS)
    return reader.csv(
        folder, header=True, escape='"', lineSep="\n", multiLine=True
    ).fillna("")


def _read_files(
    files: DataFrame, location: Location, kind: str, schema: str, **options
) -> DataFrame:
    """Read the files and join each record to its row in ``files``. The ``file`` column holds Spark's file metadata."""
    if location is None:
        location = sorted(
            {row.storage_path for row in files.select("storage_path").collect()}
        )
    paths = [
        without_wildcards(path)
        for path in ([location] if isinstance(location, str) else location)
    ]
    spark = clone_session(
        files.sparkSession,
        {**SPLIT_SETTINGS, **get_file_listing_settings(files.sparkSession)},
    )
    name_col = "_metadata.file_name"
    decoded_name = F.expr(
        f"if(contains({name_col}, '%'), url_decode(replace({name_col}, '+', '%2B')), {name_col})"
    )
    records = spark.read.load(paths, kind, schema, pathGlobFilter=CSV_NAMES, **options)
    with_metadata = records.withColumns(
        {"name": decoded_name, "file": F.col("_metadata")}
    )
    return files.withColumn("name", F.substring_index("storage_path", "/", -1)).join(
        with_metadata, "name"
    )


def _read_lines(files: DataFrame, location: Location) -> DataFrame:
    """Read non-blank lines as text. Spark's CSV parser would fail the whole job on a line with too many fields."""
    return _read_files(files, location, "text", "line string").filter(
        "ltrim(line) != ''"
    )


def _read_data_lines(files: DataFrame, location: Location) -> DataFrame:
    """Read non-blank lines, dropping one header line per file.

    A task reading one split cannot tell which line came first, but order does not matter: if the header repeats, as
    in concatenated files, any one copy is dropped and the rest are data rows. Small files cost more to open than to
    read, so their copies were counted during header inspection. For large files they are counted here, per split.
    """
    lines = _read_lines(files, location)
    small_file_headers = files.filter("header_copies > 1").select(
        *_CARRIED, "header", F.lit(0).alias("offset"), "header_copies"
    )
    large_file_headers = (
        lines.filter(f"line = header and file.file_size > {SMALL_FILE_BYTES}")
        .groupBy(*_CARRIED, "header", "file.file_block_start")
        .count()
    )
    surplus_expr = "int(header_copies) - int(row_number() over (partition by job_id order by offset) = 1) as surplus"
    repeated_headers = small_file_headers.union(large_file_headers).selectExpr(
        "*", surplus_expr
    )
    non_header_lines = lines.filter("line != header").select(*_CARRIED, "line")
    return non_header_lines.union(
        repeated_headers.selectExpr(*_CARRIED, "explode(array_repeat(header, surplus))")
    )


def _read_data_lines_by_path(files: DataFrame) -> DataFrame:
    """Read data lines without listing a folder. Tasks open small files directly; only large ones use Spark's reader."""
    is_small = F.col("header_copies").isNotNull()
    small_files = files.filter(is_small).select(*_CARRIED, "storage_path")
    large_files = files.filter(~is_small)
    schema = to_ddl(
        {**dict(small_files.select(*_CARRIED).dtypes), "lines": "array<binary>"}
    )
    file_contents = spread(small_files, "storage_path").mapInArrow(
        _read_small_files, schema
    )
    lines = file_contents.select(
        *_CARRIED, F.explode(F.col("lines").cast("array<string>")).alias("line")
    )
    return (
        lines
        if large_files.isEmpty()
        else lines.union(_read_data_lines(large_files, None))
    )


def _read_small_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for files_read, uri in enumerate(batch["storage_path"].to_pylist(), 1):
            filesystem, path = resolve_arrow_path(uri)
            with filesystem.open_input_file(path) as file:
                content = file.read().removeprefix(codecs.BOM_UTF8)
            buffer.append(
                [line for line in content.splitlines() if line.strip(b" ")][1:]
            )
            buffered_bytes += len(content)
            if buffered_bytes >= SMALL_FILE_BYTES or files_read == batch.num_rows:
                lines = pa.array(buffer, pa.list_(pa.binary()))
                yield batch[files_read - len(buffer) : files_read].select(
                    _CARRIED
                ).append_column("lines", lines)
                buffer, buffered_bytes = [], 0


def _find_headers(uris: pa.Array) -> pa.Array:
    headers = []
    for uri in uris.to_pylist():
        filesystem, path = resolve_arrow_path(uri)
        file = filesystem.open_input_file(path)
        is_small = file.size() <= SMALL_FILE_BYTES
        with io.TextIOWrapper(file, encoding="utf-8-sig", errors="replace") as reader:
            header = next(
                (line.removesuffix("\n") for line in reader if line.strip(" \n")), None
            )
            headers.append(
                (
                    header,
                    1 + reader.read().split("\n").count(header) if is_small else None,
                )
            )
    return pa.array(
        headers, pa.struct({"header": pa.string(), "header_copies": pa.int64()})
    )
