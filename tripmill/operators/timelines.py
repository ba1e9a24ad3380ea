"""Time series analysis of trips: store growth, late arrivals, outages, anomalies and peaks.

All window functions here run over counts pre-aggregated by day or second, never over individual trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.times import day_of, epoch_seconds, micros_between, week_of
from tripmill.operators.ordered import exact_percentiles


def daily_growth(trips: DataFrame) -> DataFrame:
    """Count added trips, cumulative trips, jobs, and weeks touched and reopened for each load date."""
    # Grouping sets count by week and by job in one pass. Job rows have a null week, so the second aggregation
    # collapses them into one row per day.
    week_keys = ["load_date", "week_start"]
    job_keys = ["load_date", "ingestion_job_id"]
    weekly_counts = (
        trips.withColumn("load_date", day_of(F.col("created_at")))
        .groupingSets([week_keys, job_keys], *week_keys, "ingestion_job_id")
        .agg(F.count("*").alias("trips"))
        .groupBy(*week_keys)
        .agg(F.sum("trips").alias("trips"), F.count("ingestion_job_id").alias("jobs"))
        .withColumn("opened", F.min("load_date").over(Window.partitionBy("week_start")))
    )
    daily_counts = weekly_counts.groupBy("load_date").agg(
        F.expr("sum(trips) filter (where week_start is not null) as trips_added"),
        F.sum("jobs").alias("job_count"),
        F.count("week_start").alias("weeks_touched"),
        F.expr("count(week_start) filter (where opened < load_date) as weeks_reopened"),
    )
    running_total = (
        F.sum("trips_added").over(Window.orderBy("load_date")).alias("trips_total")
    )
    return daily_counts.select(
        "load_date",
        "trips_added",
        "job_count",
        running_total,
        "weeks_touched",
        "weeks_reopened",
    )


def arrival_lags(trips: DataFrame) -> DataFrame:
    """Compute exact ingestion lag percentiles (seconds) per datasource and count trips loaded after their week ended."""
    is_late = F.expr("int(date(created_at) >= date_add(week_start, 7))")
    lags = trips.withColumns(
        {
            "lag": micros_between(F.col("trip_ts"), F.col("created_at")),
            "after_week_end": is_late,
        }
    )
    lag_stats = exact_percentiles(
        lags, ["datasource"], "lag", (50, 90, 99), sums=["after_week_end"]
    )
    lag_seconds_exprs = (
        f"p{percent} / 1e6 as p{percent}_lag" for percent in (50, 90, 99)
    )
    return lag_stats.selectExpr(
        "datasource", "row_count as trip_count", *lag_seconds_exprs, "after_week_end"
    )


def find_outages(trips: DataFrame) -> DataFrame:
    """Find gaps of one or more days with no trips between each datasource's active days."""
    datasource_window = Window.partitionBy("datasource").orderBy("day_date")
    daily_counts = trips.groupBy("datasource", "day_date").agg(
        F.count("*").alias("trips")
    )
    gaps = daily_counts.withColumn(
        "before", F.lag(F.struct("day_date", "trips")).over(datasource_window)
    ).selectExpr(
        "datasource",
        "date_add(before.day_date, 1) as first_silent_day",
        "date_sub(day_date, 1) as last_silent_day",
        "datediff(day_date, before.day_date) - 1L as silent_days",
        "before.trips as trips_before",
        "trips as trips_after",
    )
    return gaps.filter("silent_days > 0")


def find_volume_anomalies(
    trips: DataFrame, factor: float = 2, margin: float = 5
) -> DataFrame:
    """Find spikes and drops in each region's daily trip count.

    The baseline is the median for the same weekday over the previous four weeks, and all four days must have trips.
    A day is anomalous if either its count or its baseline exceeds ``factor`` times the other plus ``margin``.
    Days with no trips in any region are skipped.
    """
    daily_counts = trips.groupBy("region", "day_date").agg(F.count("*").alias("trips"))
    # Explode each count onto the later dates whose baseline uses it. This also creates rows for days with no trips.
    with_baseline = (
        daily_counts.selectExpr("*", "explode(sequence(0, 28, 7)) as days_on")
        .groupBy("region", F.date_add("day_date", "days_on").alias("day_date"))
        .agg(
            F.expr("sum(if(days_on = 0, trips, 0)) as trip_count"),
            F.expr("sort_array(collect_list(if(days_on > 0, trips, null))) as earlier"),
        )
        .withColumn(
            "all_regions", F.sum("trip_count").over(Window.partitionBy("day_date"))
        )
        .filter("size(earlier) = 4 and all_regions > 0")
        .selectExpr(
            "region",
            "day_date",
            "trip_count",
            "(get(earlier, 1) + get(earlier, 2)) / 2 as baseline",
        )
    )
    count = F.col("trip_count")
    baseline = F.col("baseline")
    anomaly_type = F.when(count > baseline * factor + margin, "spike").when(
        baseline > count * factor + margin, "drop"
    )
    return with_baseline.withColumn("kind", anomaly_type).filter("kind is not null")


def find_peak_hours(trips: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per region and week.

    Each window starts at a trip timestamp and may extend into the next week.
    """
    timestamp_counts = trips.groupBy("region", "trip_ts").agg(
        F.count("*").alias("trips")
    )
    # Replicate each day's first hour into the previous day so that every 60-minute range fits in one window partition.
    partition_dates = F.expr(
        "explode(sequence(date(trip_ts - interval 1 hour), date(trip_ts))) as day_date"
    )
    replicated = timestamp_counts.select(
        "*", epoch_seconds(F.col("trip_ts")).alias("second"), partition_dates
    )

    # Subtracting two cumulative sums is O(1) per row, whereas a sliding frame would be re-aggregated for every row.
    day_window = Window.partitionBy("region", "day_date").orderBy("second")
    cumulative_at_end, cumulative_at_start = (
        F.sum("trips").over(day_window.rangeBetween(Window.unboundedPreceding, seconds))
        for seconds in (3599, 0)
    )
    rolling_counts = replicated.withColumn(
        "load", cumulative_at_end - cumulative_at_start + F.col("trips")
    ).filter("day_date = date(trip_ts)")
    return rolling_counts.groupBy(
        "region", week_of(F.col("day_date")).alias("week_start")
    ).agg(
        F.max_by("trip_ts", F.expr("load * 604800 - second")).alias("peak_start"),
        F.max("load").alias("peak_trips"),
        F.sum("trips").alias("trip_count"),
    )
