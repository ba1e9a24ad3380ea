"""Group similar trips by region, origin geohash, destination geohash and time bucket.

Grouping is directional and ignores the datasource. Input trips must include their derived columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.filters import TripFilter
from tripmill.schemas import GROUP_KEYS

DEFAULT_GROUP_LIMIT = 100


def daily_groups(trips: DataFrame) -> DataFrame:
    """Count trips per group and day."""
    return (
        filter_located_trips(trips)
        .groupBy(*GROUP_KEYS, "week_start", "day_date")
        .agg(F.count("*").alias("trip_count"))
    )


def weekly_groups(
    trips: DataFrame, trip_filter: TripFilter = TripFilter()
) -> DataFrame:
    """Count matching trips per group and week. The first and last weeks of a date range may be partial."""
    return (
        trip_filter.apply(filter_located_trips(trips))
        .groupBy(*GROUP_KEYS, "week_start")
        .agg(F.count("*").alias("trip_count"))
    )


def listing_order() -> list[str | Column]:
    """Return the sort order: week ascending, trip count descending, then the group keys as tiebreakers."""
    return ["week_start", F.desc("trip_count"), *GROUP_KEYS]


def list_weekly_groups(
    trips: DataFrame,
    trip_filter: TripFilter = TripFilter(),
    limit: int = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` weekly groups in listing order. The limit is global, so early weeks may exhaust it."""
    limited_groups = (
        weekly_groups(trips, trip_filter).orderBy(*listing_order()).limit(max(limit, 0))
    )
    row_rank = F.row_number().over(Window.orderBy(*listing_order()))
    return limited_groups.select(row_rank.cast("long").alias("row_rank"), "*")


def top_groups(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest groups per region and week, with their share of that region's weekly trips."""
    groups = weekly_groups(trips)
    totals = groups.groupBy("region", "week_start").agg(
        F.sum("trip_count").alias("week_trips")
    )
    rank_window = Window.partitionBy("region", "week_start").orderBy(
        F.desc("trip_count"), *GROUP_KEYS[1:]
    )
    # Spark applies this rank filter before the shuffle, so no single task receives all of a busy region's weekly groups.
    top_ranked = groups.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_ranked.join(totals, ["region", "week_start"]).selectExpr(
        "region",
        "week_start",
        "bigint(place) as group_rank",
        *GROUP_KEYS[1:],
        "trip_count",
        "trip_count / week_trips as trip_share",
    )


def recurring_groups(trips: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Return groups active for at least ``min_weeks`` consecutive weeks, with their longest run (earliest on ties)."""
    week_index = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy("week_start")
    )
    runs = (
        weekly_groups(trips)
        .withColumn("run", F.date_sub("week_start", week_index * 7))
        .groupBy(*GROUP_KEYS, "run")
        .agg(
            F.count("*").alias("weeks"),
            F.min("week_start").alias("start"),
            F.sum("trip_count").alias("trips"),
        )
    )
    groups = runs.groupBy(*GROUP_KEYS).agg(
        F.max("weeks").alias("longest_run"),
        F.min_by("start", F.struct(-F.col("weeks"), "start")).alias("run_start"),
        F.sum("weeks").alias("active_weeks"),
        F.sum("trips").alias("trip_count"),
    )
    return groups.filter(F.col("longest_run") >= min_weeks)
