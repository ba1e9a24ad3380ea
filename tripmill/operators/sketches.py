"""Sketches and summaries for distinct routes, trip lengths, heavy hitters, bounding box counts and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import cell_midpoint
from tripmill.functions.sphere import metres_between
from tripmill.operators.boxes import filter_box_requests, match_boxes
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import with_computed
from tripmill.schemas import TRIP_ENDPOINTS, GROUP_KEYS

# 2**13 registers keep a route sketch at 4 KB, with a standard error near 1%.
ROUTE_SKETCH_BITS = 13

# Five fingerprints per 64-bit word, each setting five bits, give a false positive rate of about 1%.
FINGERPRINTS_PER_WORD = 5
BITS_PER_FINGERPRINT = 5


def route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of origin-destination cell pairs per region and week."""
    sketch = F.hll_sketch_agg(
        F.concat("origin_geohash", "destination_geohash"), ROUTE_SKETCH_BITS
    )
    return (
        filter_located_trips(trips)
        .groupBy("region", "week_start")
        .agg(F.count("*").alias("trip_count"), sketch.alias("sketch"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per region and week, per region and overall, using only ``route_sketches`` output.

    A null grouping key marks a rollup total.
    """
    route_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "route_estimate"
    )
    return sketches.rollup("region", "week_start").agg(
        F.sum("trip_count").alias("trip_count"), route_estimate
    )


def summarize_trip_lengths(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute the mean and approximate percentiles of straight-line trip length per region and time bucket.

    The percentiles have a relative rank error of 1/``accuracy``.
    """
    lengths = with_computed(
        filter_located_trips(trips), {"metres": metres_between(*TRIP_ENDPOINTS)}
    )
    percentiles = F.percentile_approx(
        "metres", [percent / 100 for percent in percents], accuracy
    )
    return lengths.groupBy("region", "time_bucket").agg(
        F.count("*").alias("trip_count"),
        F.avg("metres").alias("mean_metres"),
        *(
            percentiles[index].alias(f"p{percent}_metres")
            for index, percent in enumerate(percents)
        ),
    )


def find_heavy_hitter_groups(
    trips: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Find the similar-trip groups that account for at least 1/``threshold_divisor`` of all trips.

    The first pass counts trips in a fixed number of hash buckets. A group can only reach the threshold if its bucket
    does, and at most ``threshold_divisor`` buckets can, so the second pass computes exact counts for the groups in
    those buckets only.
    """
    groups = filter_located_trips(trips).select(*GROUP_KEYS)
    bucketed = with_computed(
        groups,
        {"bucket": F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(64 * threshold_divisor))},
    )
    # The rollup's grand total sorts first, followed by the largest buckets.
    bucket_counts = (
        bucketed.rollup("bucket")
        .count()
        .orderBy(F.desc("count"), "bucket")
        .limit(threshold_divisor + 1)
        .collect()
    )
    total = bucket_counts[0]["count"] if bucket_counts else 0
    heavy_buckets_sql = ", ".join(
        str(bucket)
        for bucket, count in bucket_counts[1:]
        if count * threshold_divisor >= total
    )
    candidates = bucketed.filter(f"bucket in ({heavy_buckets_sql or 'null'})").groupBy(
        *GROUP_KEYS
    )
    return candidates.agg(F.count("*").alias("trip_estimate")).filter(
        F.col("trip_estimate") * threshold_divisor >= total
    )


def daily_routes(trips: DataFrame) -> DataFrame:
    """Count trips per day and origin-destination cell pair."""
    routes = filter_located_trips(trips).groupBy(
        "day_date", "origin_geohash", "destination_geohash"
    )
    return routes.agg(F.count("*").alias("trip_count"))


def estimate_box_counts(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate the trip count for each bounding box request from ``daily_routes`` or the daily groups.

    Trip endpoints are approximated by their cell midpoints, so only cells crossed by a box's edge can be miscounted.
    """
    boxes = filter_box_requests(requests)
    midpoints = {}
    for endpoint in TRIP_ENDPOINTS:
        midpoints[f"{endpoint}_lon"], midpoints[f"{endpoint}_lat"] = cell_midpoint(
            f"{endpoint}_geohash"
        )
    matches = match_boxes(with_computed(routes, midpoints), boxes).select(
        "request_id", "trip_count"
    )
    with_empty_boxes = matches.union(boxes.selectExpr("request_id", "0L"))
    return with_empty_boxes.groupBy("request_id").agg(
        F.sum("trip_count").alias("trip_estimate")
    )


def fingerprint_summary(stored_trips: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter on ``row_hash``, using under three bytes per trip.

    The filter is a table of 64-bit words rather than a single object, so it is built by an aggregation and probed by
    a join, and no process has to hold all of it in memory.
    """
    word_count = stored_trips.count() // FINGERPRINTS_PER_WORD + 1024
    words = stored_trips.groupBy(_bloom_word_index(word_count)).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    return words.withColumn("word_count", F.lit(word_count).cast("long"))


def screen_fingerprints(trips: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter and return each incoming fingerprint with its row count and a ``maybe_stored`` flag.

    The flag can have false positives but no false negatives.
    """
    first_row = bloom_filter.first()
    word_count = first_row["word_count"] if first_row else 1
    fingerprints = trips.groupBy("row_hash").agg(F.count("*").alias("row_count"))
    probed = fingerprints.select(
        "*", _bloom_word_index(word_count), _bloom_bit_mask().alias("wanted")
    ).join(bloom_filter, "word", "left")
    return probed.selectExpr(
        "row_hash", "row_count", "(bits & wanted) <=> wanted as maybe_stored"
    )


def _bloom_word_index(word_count: int) -> Column:
    return F.expr(f"pmod(xxhash64(row_hash), {word_count}) as word")


def _bloom_bit_mask() -> Column:
    positions = (
        f"int((xxhash64(1, row_hash) >> {6 * bit}) & 63)"
        for bit in range(BITS_PER_FINGERPRINT)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
