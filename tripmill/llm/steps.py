"""Shared helpers for multi-pass corpus operators."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.session import configured, release_native_memory, short_lived_steps

ROW_KEY = ["row_id", "row_hash"]

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def corpus_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``short_lived_steps``, but Spark also deletes each step's shuffle files as soon as its table is written.

    Unused native memory is released afterwards so that it does not accumulate across operators.
    """
    with configured(spark, _LOW_DISK_USAGE_CONF), short_lived_steps(spark) as keep:
        yield keep
    release_native_memory(spark)


def row_key() -> list[Column]:
    """Return a document's ``ROW_KEY`` columns: never null, and equal only for rows with the same id and text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias("row_hash"),
    ]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` plus the original columns, nested in a ``document`` struct to avoid name collisions."""
    return documents.select(*row_key(), F.struct("*").alias("document"))


def text_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Embed a small lookup table in the plan as one constant; ``F.lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
