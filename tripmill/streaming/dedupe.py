"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each value of ``keys``, no matter how late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Each Arrow batch is
    therefore deduplicated map-side first to reduce skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {
                    **{key: batch[key] for key in keys},
                    "position": np.arange(batch.num_rows),
                }
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
