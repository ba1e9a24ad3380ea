"""Temporary views for querying the tables with ad-hoc SQL."""

from pyspark.sql import DataFrame

from tripmill.operators.groups import daily_groups


def register_views(trips: DataFrame, jobs: DataFrame | None = None) -> None:
    """Register temp views ``trips`` (with derived columns), ``trip_groups_daily`` and optionally ``ingestion_jobs``."""
    trips.createOrReplaceTempView("trips")
    daily_groups(trips).createOrReplaceTempView("trip_groups_daily")
    if jobs is not None:
        jobs.createOrReplaceTempView("ingestion_jobs")
