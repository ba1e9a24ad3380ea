"""Weekly trip counts and averages.

Averages exclude weeks with no trips. A partial week at either end of a date range counts as a full week.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.filters import BoundingBox, TripFilter

SUMMARY_DIMENSIONS = ("region", "datasource", "time_bucket")


def weekly_counts(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips by ``keys`` and week. Weeks with no trips are omitted."""
    return trips.groupBy(*keys, "week_start").agg(F.count("*").alias("trip_count"))


def weekly_average(
    trips: DataFrame,
    region: str | None = None,
    box: BoundingBox | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return one row with the weekly average and weekly counts (oldest first) for either a region or a bounding box.

    If nothing matches, the average is 0.0 and the list is empty.
    """
    region = region or None
    if (region is None) == (box is None):
        raise ValueError("Give either a region or a bounding box, and not both.")
    filtered_trips = TripFilter(
        region=region, box=box, start_date=start_date, end_date=end_date
    ).apply(trips)
    return weekly_counts(filtered_trips).agg(
        F.lit("region" if region else "bounding_box").alias("filter_type"),
        F.lit(region or str(box)).alias("filter_value"),
        F.zeroifnull(F.avg("trip_count")).alias("average_trips_per_week"),
        F.sort_array(F.collect_list(F.struct("week_start", "trip_count"))).alias(
            "weekly_trip_counts"
        ),
    )


def flatten_weekly_average(average: DataFrame) -> DataFrame:
    """Flatten the result of ``weekly_average``. If it has no weeks, return one row with a null week and count 0."""
    weeks = average.select("*", F.inline_outer("weekly_trip_counts")).drop(
        "weekly_trip_counts"
    )
    return weeks.fillna({"trip_count": 0})


def region_averages(trips: DataFrame) -> DataFrame:
    """Return each region's trip count, number of weeks with trips, and average trips per week."""
    return (
        weekly_counts(trips, "region")
        .groupBy("region")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count("*").alias("week_count"),
            F.avg("trip_count").alias("average_trips_per_week"),
        )
    )


def average_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each region's weekly average between two snapshots of an append-only trip table."""
    previous_averages = region_averages(before).toDF(
        "region", "trips_before", "weeks_before", "average_before"
    )
    return (
        region_averages(after)
        .join(previous_averages, "region", "left")
        .selectExpr(
            "region",
            "trip_count - zeroifnull(trips_before) as trips_added",
            "trip_count",
            "week_count",
            "zeroifnull(average_before) as average_before",
            "average_trips_per_week as average_after",
        )
    )


def region_trend(trips: DataFrame) -> DataFrame:
    """Return each region's weekly counts with calendar week-over-week growth and a four-week moving average."""
    region_window = Window.partitionBy("region")
    date_window = region_window.orderBy(F.unix_date("week_start"))
    previous_count = F.sum("trip_count").over(date_window.rangeBetween(-7, -7))
    return weekly_counts(trips, "region").withColumns(
        {
            "previous_count": F.coalesce(previous_count, F.lit(0)),
            "growth": (F.col("trip_count") - previous_count) / previous_count,
            "four_week_average": F.sum("trip_count").over(
                date_window.rangeBetween(-21, 0)
            )
            / 4,
            "average_trips_per_week": F.avg("trip_count").over(region_window),
        }
    )


def build_summary_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip, week and origin cell counts and weekly averages by region, datasource and time bucket.

    A null dimension means "all". Trips are pre-aggregated by week and by cell, so the cube's eight grouping sets
    and exact distinct counts run on the aggregates rather than on individual trips.
    """
    by_week = [*SUMMARY_DIMENSIONS, "week_start"]
    by_cell = [*SUMMARY_DIMENSIONS, "origin_geohash"]
    counts = trips.groupingSets([by_week, by_cell], *by_week, "origin_geohash").agg(
        F.count("*").alias("trips")
    )
    cube = counts.cube(*SUMMARY_DIMENSIONS).agg(
        F.sum(F.when(F.isnotnull("week_start"), F.col("trips"))).alias("trip_count"),
        F.count_distinct("week_start").alias("week_count"),
        F.count_distinct("origin_geohash").alias("origin_cells"),
    )
    return cube.withColumn(
        "average_trips_per_week", F.col("trip_count") / F.col("week_count")
    )
