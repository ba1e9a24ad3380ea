"""Reports on regions and the datasources that serve them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import epoch_seconds
from tripmill.operators.frames import broadcast_if_small
from tripmill.operators.ordered import with_row_number


def get_busiest_regions(trips: DataFrame, count: int = 2) -> DataFrame:
    """The regions with most trips. Ties go to the region that sorts first."""
    totals = trips.groupBy("region").agg(F.count("*").alias("trip_count"))
    return totals.orderBy(F.desc("trip_count"), "region").limit(count)


def filter_to_busiest_regions(trips: DataFrame, count: int = 2) -> DataFrame:
    """The trips of the regions with most trips."""
    return trips.join(
        broadcast_if_small(get_busiest_regions(trips, count), count),
        "region",
        "left_semi",
    )


def aggregate_activity(trips: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the number of trips, and the time and datasource of the newest."""
    # With the datasource as a key, the pass over the trips keeps only numbers and can hash rather than sort.
    per_source = trips.groupBy(
        *keys, F.col("datasource").alias("latest_datasource")
    ).agg(F.count("*").alias("trip_count"), F.max("trip_ts").alias("latest_trip_ts"))
    return merge_activity(per_source, *keys)


def merge_activity(parts: DataFrame, *keys: str) -> DataFrame:
    """Combine rows of ``activity``, counting them as ``part_count``. On a tie in time, the first datasource wins."""
    newest_first = F.struct(
        -epoch_seconds(F.col("latest_trip_ts")), "latest_datasource"
    )
    return parts.groupBy(*keys).agg(
        F.sum("trip_count").alias("trip_count"),
        F.max("latest_trip_ts").alias("latest_trip_ts"),
        F.min_by("latest_datasource", newest_first).alias("latest_datasource"),
        F.count("*").alias("part_count"),
    )


def latest_datasources(trips: DataFrame, count: int = 2) -> DataFrame:
    """Which datasource delivered the newest trip in each of the busiest regions, from one pass over the trips."""
    busiest = (
        aggregate_activity(trips, "region")
        .orderBy(F.desc("trip_count"), "region")
        .limit(count)
    )
    return busiest.selectExpr(
        "region", "latest_datasource as datasource", "latest_trip_ts"
    ).orderBy("region")


def regions_with_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """The regions in which a datasource appears, each with its place in sorted order."""
    regions = (
        trips.filter(F.col("datasource") == datasource).select("region").distinct()
    )
    return with_row_number(regions, ["region"], "row_rank")


def build_region_leaderboard(weekly_activity: DataFrame) -> DataFrame:
    """Every region's rank, weekly average and newest trip, from its ``activity`` per week."""
    board = with_row_number(
        merge_activity(weekly_activity, "region"),
        [F.desc("trip_count"), "region"],
        "region_rank",
    )
    return board.selectExpr(
        "region",
        "region_rank",
        "trip_count",
        "trip_count / part_count as average_trips_per_week",
        "latest_trip_ts",
        "latest_datasource",
    )
