"""Replay an archived table in arrival order, to backfill or to simulate a stream."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.session import materialize
from tripmill.sources.folders import Folder

DEFAULT_NUM_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive batches of similar size by the non-null column ``arrival_col``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.select(
            F.percentile_approx(arrival_col, quantiles).cast("array<string>")
        ).first()[0]
        if quantiles
        else None
    )
    bounds = [
        None,
        *(
            F.lit(cutoff).cast(df.schema[arrival_col].dataType)
            for cutoff in cutoffs or []
        ),
        None,
    ]
    batches = []
    for lower, upper in pairwise(bounds):
        batch = df if lower is None else df.filter(F.col(arrival_col) > lower)
        batches.append(
            batch if upper is None else batch.filter(F.col(arrival_col) <= upper)
        )
    return batches


def replay(
    df: DataFrame,
    arrival_col: str,
    stream_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[DataFrame]:
    """Append ``df`` to ``stream_dir`` in batches, yielding a streaming DataFrame over that folder after each batch.

    Rows already written there by an earlier replay are skipped.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession.sparkContext, stream_dir)
    if folder.contains("_SUCCESS"):
        df = materialize(df.exceptAll(spark.read.schema(df.schema).parquet(stream_dir)))
    for batch in split_by_arrival(df, arrival_col, num_batches):
        batch.hint("rebalance").write.mode("append").parquet(stream_dir)
        yield spark.readStream.schema(df.schema).parquet(stream_dir)
