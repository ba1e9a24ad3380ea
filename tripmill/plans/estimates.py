"""Approximate queries over sketches, summaries and samples, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import sketches
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.sampling import stratified_sample
from tripmill.plans.outputs import save_and_reload
from tripmill.sources.tables import (
    read_trips_with_calendar,
    read_raw_rows,
    read_table,
    read_trips,
)


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a route sketch per region and week, then estimate distinct routes at each rollup level from the sketches."""
    saved_sketches = save_and_reload(
        sketches.route_sketches(read_trips(spark, data_dir)), output, "route_sketches"
    )
    return sketches.estimate_distinct_routes(saved_sketches)


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and approximate percentiles of straight-line trip length per region and time bucket."""
    return sketches.summarize_trip_lengths(read_trips(spark, data_dir))


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar-trip groups with at least 0.1% of all trips, without counting the long tail of rare groups."""
    return sketches.find_heavy_hitter_groups(read_trips(spark, data_dir))


def approx_box_trip_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save trip counts per day and cell pair, then use them to estimate bounding box counts at cell resolution."""
    routes = save_and_reload(
        sketches.daily_routes(read_trips(spark, data_dir)), output, "daily_routes"
    )
    return sketches.estimate_box_counts(
        read_table(spark, data_dir, "average_requests"), routes
    )


def stored_fingerprint_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored row hashes, then use it to flag raw trips that still need an exact lookup."""
    bloom_filter = save_and_reload(
        sketches.fingerprint_summary(read_table(spark, data_dir, "trips")),
        output,
        "fingerprint_summary",
    )
    return sketches.screen_fingerprints(
        clean_trips(read_raw_rows(spark, data_dir)), bloom_filter
    )


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted 10% stratified sample of trips that covers every region and time bucket."""
    return stratified_sample(read_trips_with_calendar(spark, data_dir), seed=seed)
