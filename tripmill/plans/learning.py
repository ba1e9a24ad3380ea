"""Models trained on the stored trips. Plans that save a model reload the saved table to make predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import (
    demand,
    destinations,
    gravity,
    hubs,
    pickup,
    region_map,
    unusual,
    zones,
)
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.filters import TripFilter
from tripmill.plans.outputs import save_and_reload
from tripmill.sources.tables import read_trips_with_calendar, read_raw_rows, read_trips


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_from: date = date(2024, 12, 4),
    train_until: date = date(2025, 3, 16),
    days_ahead: int = 14,
) -> DataFrame:
    """Return forecast and actual trip counts per region, day and time bucket for the days after the training period."""
    trips = read_trips_with_calendar(spark, data_dir)
    model = save_and_reload(
        demand.fit_demand(trips, train_from, train_until), output, "demand_model"
    )
    forecast_start = train_until + timedelta(days=1)
    forecast_end = train_until + timedelta(days=days_ahead)
    return demand.backtest_demand(model, trips, forecast_start, forecast_end)


def destination_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = date(2025, 3, 10),
) -> DataFrame:
    """Train on trips before ``test_from`` and predict destinations for trips on or after that date."""
    trips = filter_located_trips(read_trips(spark, data_dir))
    training_trips = TripFilter(end_date=test_from - timedelta(days=1)).apply(trips)
    model = save_and_reload(
        destinations.fit_destinations(training_trips), output, "destination_model"
    )
    predictions = destinations.predict_destinations(
        model, TripFilter(start_date=test_from).apply(trips)
    )
    return predictions.selectExpr(
        "trip_id", "destination_geohash as actual_geohash", "predicted_geohash"
    )


def missing_region_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored trip origins and predict a region for raw rows whose only error is a missing region."""
    rows = region_map.find_rows_missing_region(read_raw_rows(spark, data_dir))
    predictions = region_map.predict_regions(
        region_map.fit_region_map(read_trips(spark, data_dir)), rows
    )
    return predictions.select("job_id", "row_no", "origin_geohash", "predicted_region")


def unusual_trip_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each trip's anomaly score within its region, with the main reason, so that outliers can be reviewed."""
    trips = read_trips(spark, data_dir)
    return unusual.score_trips(
        save_and_reload(unusual.fit_baseline_distribution(trips), output, "normal_mix"),
        trips,
    )


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eight pickup points per region, close to its trip origins."""
    return pickup.pickup_centres(read_trips(spark, data_dir))


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per region, relating flows between cells to cell size and distance."""
    return gravity.fit_gravity(read_trips(spark, data_dir))


def cell_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's cells by their centrality in the trip graph to identify hubs."""
    return hubs.hub_scores(read_trips(spark, data_dir))


def travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each region's cells into travel zones so that most trips start and end in the same zone."""
    return zones.travel_zones(read_trips(spark, data_dir))
