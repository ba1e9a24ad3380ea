"""Write uploads to the landing folder and build ingestion jobs from the files in it.

Job rows follow ``schemas.INGESTION_JOBS``. Files are written and hashed on the executors.
"""

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.frames import spread
from tripmill.operators.uploads import get_accepted_uploads, file_names
from tripmill.schemas import INGESTION_JOBS
from tripmill.session import materialize
from tripmill.sources.folders import Folder, resolve_arrow_path

_SAFE_ID_PATTERN = "[0-9a-z-]+"


def land_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each accepted upload, byte for byte, to a file named after its job id, and return the jobs."""
    landing = Folder(uploads.sparkSession.sparkContext, folder)
    landing.create()
    job_id = F.col("job_id")
    # Hex-encode ids that are not safe to use in a file name.
    file_name = F.when(
        job_id.rlike(rf"^{_SAFE_ID_PATTERN}\z"), F.format_string("job-%s.csv", job_id)
    )
    path = F.concat(
        F.lit(f"{landing.uri}/"),
        file_name.otherwise(F.format_string("job_%s.csv", F.hex(job_id))),
    )
    files = (
        get_accepted_uploads(uploads)
        .withColumn("storage_path", path)
        .select(*INGESTION_JOBS, "csv_text")
    )
    return materialize(files.mapInArrow(_write_files, files.drop("csv_text").schema))


def list_csv_files(
    spark: SparkSession, location: str, unread_only: bool = False
) -> DataFrame:
    """List the ``storage_path`` and modification time (``created_at``) of a CSV file, or of those directly in a folder.

    With ``unread_only``, list only the empty and hidden files, which Spark's readers skip.
    """
    uri = Folder(spark.sparkContext, location).uri
    filesystem, path = resolve_arrow_path(uri)
    path_info = filesystem.get_file_info(path)
    folder = uri.rpartition("/")[0] if path_info.is_file else uri
    entries = (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path))
    )
    csv_entries = [
        entry
        for entry in entries
        if _is_csv(entry) and (not unread_only or _is_skipped_by_spark(entry))
    ]
    columns = {
        "storage_path": pa.array(
            [f"{folder}/{entry.base_name}" for entry in csv_entries], pa.string()
        ),
        "created_at": pa.array(
            [entry.mtime_ns // 1000 for entry in csv_entries], pa.timestamp("us")
        ),
    }
    return spark.createDataFrame(
        pa.table(columns), "storage_path string, created_at timestamp_ntz"
    )


def build_jobs_from_files(
    files: DataFrame, source_name: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Build an ingestion job for each listed file, including the file's SHA-256 hash.

    With a ``run_id``, job ids are unique to that run. Without one, a file's job id is stable across runs: it is parsed
    from the landed file name or, failing that, derived from a hash of the path.
    """
    path = F.col("storage_path")
    job_id = (
        _hash_to_uuid(F.concat(F.lit(run_id), path))
        if run_id
        else F.coalesce(_parse_job_id_from_path(path), _hash_to_uuid(path))
    )
    hashed = spread(files, "storage_path").withColumn(
        "file_hash", F.arrow_udf(_hash_files, "string")(path)
    )
    name_cols = file_names(path, F.lit(source_name).cast("string"))
    return hashed.withColumns(
        {"job_id": job_id, "execution_mode": F.lit("spark"), **name_cols}
    ).select(*INGESTION_JOBS)


def _parse_job_id_from_path(path: Column) -> Column:
    plain_id = F.regexp_extract(path, rf"/job-({_SAFE_ID_PATTERN})\.csv\z", 1)
    decoded_id = F.unhex(F.regexp_extract(path, r"/job_([0-9A-F]+)\.csv\z", 1)).cast(
        "string"
    )
    return F.nullif(F.concat(plain_id, decoded_id), F.lit(""))


def _hash_to_uuid(text: Column) -> Column:
    return F.regexp_replace(
        F.md5(text), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def _is_csv(entry: fs.FileInfo) -> bool:
    return entry.is_file and entry.base_name.lower().endswith(".csv")


def _is_skipped_by_spark(entry: fs.FileInfo) -> bool:
    return not entry.size or entry.base_name.startswith(("_", "."))


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, text in zip(
            batch["storage_path"].to_pylist(), batch["csv_text"], strict=True
        ):
            filesystem, path = resolve_arrow_path(uri)
            # Files are written atomically, so a retried task can skip those that already exist.
            if not filesystem.get_file_info(path).is_file:
                temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, path)
        yield batch.drop_columns("csv_text")


def _hash_files(uris: pa.Array) -> pa.Array:
    digests = []
    for uri in uris.to_pylist():
        filesystem, path = resolve_arrow_path(uri)
        with filesystem.open_input_stream(path) as stream:
            digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
    return pa.array(digests, pa.string())
