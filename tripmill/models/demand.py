"""Demand forecasting by region, day and time bucket.

The model is a trip rate for each region and weekly time slot. Observed counts are shrunk towards a prior, the region's
total volume times the weekly seasonality of all regions, with less shrinkage at higher volumes. Trips are weighted by
exponential decay, so recent days count more.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import TIME_BUCKETS
from tripmill.operators.filters import TripFilter
from tripmill.session import materialize

HALF_LIFE_DAYS = 28

# Prior strength: a slot's observed count and its prior have equal weight at this many expected trips.
PRIOR_TRIPS = 400

_TIME_SLOT_KEYS = ["weekday", "time_bucket"]


def fit_demand(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Fit the expected trips (``rate``) per region, weekday and time bucket, using only trips in the date range."""
    weekday_weights = [0.0] * 7
    for age in range((end_date - start_date).days + 1):
        weekday_weights[(end_date - timedelta(days=age)).weekday()] += 0.5 ** (
            age / HALF_LIFE_DAYS
        )

    weight = F.expr(
        f"pow(0.5, datediff(date'{end_date}', day_date) / {HALF_LIFE_DAYS})"
    )
    training_trips = TripFilter(start_date=start_date, end_date=end_date).apply(trips)
    by_slot = training_trips.groupBy(
        "region", F.weekday("day_date").alias("weekday"), "time_bucket"
    )
    observed = materialize(by_slot.agg(F.sum(weight).alias("seen")))
    seasonality = observed.groupBy(*_TIME_SLOT_KEYS).agg(F.sum("seen").alias("in_slot"))
    global_total = observed.select(F.sum("seen")).scalar()
    slots = (
        observed.groupBy("region")
        .agg(F.sum("seen").alias("level"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("time_bucket", F.explode(F.lit(list(TIME_BUCKETS))))
        .join(seasonality, _TIME_SLOT_KEYS, "left")
        .join(observed, ["region", *_TIME_SLOT_KEYS], "left")
        .fillna(0.0)
    )
    expected = F.col("level") * F.col("in_slot") / global_total
    smoothed = expected * (F.col("seen") + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    rate = F.zeroifnull(
        F.try_divide(smoothed, F.get(F.lit(weekday_weights), F.col("weekday")))
    )
    # Floating-point sums depend on summation order, so round to keep the model reproducible.
    return slots.select("region", *_TIME_SLOT_KEYS, F.round(rate, 6).alias("rate"))


def forecast_demand(model: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return ``predicted_trips`` for each region in the model, day in the date range and time bucket."""
    days = model.withColumn(
        "day_date", F.explode(F.expr(f"sequence(date'{start_date}', date'{end_date}')"))
    )
    forecast = days.filter("weekday(day_date) = weekday")
    return forecast.selectExpr(
        "region", "day_date", "time_bucket", "rate as predicted_trips"
    )


def backtest_demand(
    model: DataFrame, trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the forecast for the date range joined with ``actual_trips``."""
    join_keys = ["region", "day_date", "time_bucket"]
    actuals = (
        TripFilter(start_date=start_date, end_date=end_date)
        .apply(trips)
        .groupBy(*join_keys)
        .count()
    )
    joined = forecast_demand(model, start_date, end_date).join(
        actuals, join_keys, "left"
    )
    return joined.selectExpr(
        *join_keys, "zeroifnull(count) as actual_trips", "predicted_trips"
    )
