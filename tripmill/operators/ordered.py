"""Running totals, ranks and exact percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.session import materialize

MAX_SORTED_VALUES = 1 << 16
HISTOGRAM_BINS = 1 << 12


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str | Column],
    increments: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each of ``increments`` per key, up to and including the current row.

    ``block_col`` must split the ``order_by`` ordering into contiguous ranges of bounded size. Rows are sorted only
    within their block, and each block is offset by the totals of the preceding blocks.
    """
    total_cols = list(increments)
    block_keys = [*keys, block_col]
    rows = df.withColumns(dict(increments))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in total_cols))
        .select(
            *block_keys,
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in total_cols)
            ).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_offset.{name}")
        for name in total_cols
    }
    return rows.join(offsets, block_keys).withColumns(totals).drop("_offset")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, per key or globally. Range partitioning distributes the sort."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    if len(partitioned.inputFiles()) <= 1:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, "_range").orderBy(*order_by)
        )
        return partitioned.select(
            *df.columns, row_number.cast("long").alias(output_col)
        )
    return with_running_totals(
        partitioned, keys, "_range", order_by, {output_col: F.lit(1)}
    ).select(*df.columns, output_col)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    sums: Sequence[str] = (),
    max_sorted: int = MAX_SORTED_VALUES,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute ``row_count``, totals of the ``sums`` columns and ``p<percent>`` of the integer ``value_col`` per key.

    Percentile p of n values is the one at position ceil(p * n / 100). It is found without shuffling the rows: each
    pass builds a histogram of the candidate range and narrows it to one bin, until few enough values remain to sort.
    """
    total_cols = ["row_count", *sums]
    bin_aggregates = [
        F.count("*").alias("candidates"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]

    # The value range is not known yet, so the first histogram is logarithmic. This avoids extra passes for outliers.
    log_bin = F.expr(
        f"sign({value_col}) * floor(64 * log2(abs(double({value_col})) + 1))"
    )
    key_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, log_bin.alias("bin"))
        .agg(
            *bin_aggregates,
            F.count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .withColumns({name: F.sum(name).over(key_window) for name in total_cols})
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("position", F.expr("(percent * row_count + 99) div 100"))
    )

    linear_bin_sql = f"{value_col} div if(candidates <= {max_sorted}, 1, greatest((high - low) div {bins}, 1)) as bin"
    converged = False
    while not converged:
        target_bins = materialize(_bin_at_position(histogram, keys))
        converged = target_bins.filter(
            f"candidates > {max_sorted} and low < high"
        ).isEmpty()
        in_range = (
            df.select(*keys, value_col)
            .join(target_bins, list(keys))
            .filter(f"{value_col} between low and high")
        )
        histogram = in_range.groupBy(
            *keys, *total_cols, "percent", "position", F.expr(linear_bin_sql)
        ).agg(*bin_aggregates)
    final_bins_by_key = _bin_at_position(histogram, keys).groupBy(*keys, *total_cols)
    return final_bins_by_key.agg(
        *(
            F.expr(f"max(if(percent = {percent}, low, null)) as p{percent}")
            for percent in percents
        )
    )


def _bin_at_position(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bin containing the value at ``position``, and make ``position`` relative to the start of that bin."""
    preceding_count = F.sum("candidates").over(
        Window.partitionBy(*keys, "percent").orderBy("low")
    ) - F.col("candidates")
    rebased_bins = histogram.withColumn("position", F.col("position") - preceding_count)
    return rebased_bins.filter("position between 1 and candidates").drop("bin")
