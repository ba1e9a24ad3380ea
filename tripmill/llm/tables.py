"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.folders import get_parquet_stats

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this many documents, task startup overhead exceeds the processing time.
_MIN_DOCUMENTS_PER_TASK = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few row groups to keep the cluster busy."""
    configure_arrow_batch_size(spark)
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if stats := get_parquet_stats(
        spark.sparkContext, f"{data_dir}/documents.parquet", max_files=parallelism
    ):
        num_rows, num_row_groups = stats
        if (
            num_partitions := min(parallelism, num_rows // _MIN_DOCUMENTS_PER_TASK)
        ) >= 2 * max(num_row_groups, 1):
            return documents.repartition(num_partitions, "doc_id")
    return documents


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a size."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
