"""Spatial and temporal analysis of travel patterns."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import nearest, places, proximity, timelines
from tripmill.sources.tables import read_table, read_trips


def cell_flow_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap layers of departures, arrivals and net inflow per cell and time bucket at three geohash precisions."""
    return places.cell_flows(read_trips(spark, data_dir))


def commute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell pairs with outbound trips in the morning and return trips later the same day."""
    return places.find_commutes(read_trips(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-traffic cells into contiguous hotspot areas."""
    return places.find_hotspots(read_trips(spark, data_dir))


def mislabelled_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose region label does not match their location, and suggest a corrected region."""
    return places.find_mislabelled_trips(read_trips(spark, data_dir))


def peak_hour_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window per region and week, not necessarily aligned to the hour."""
    return timelines.find_peak_hours(read_table(spark, data_dir, "trips"))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips from different datasources within one minute and 100 metres of each other.

    Fingerprint-based deduplication cannot detect these near-duplicates.
    """
    return proximity.find_cross_source_pairs(read_trips(spark, data_dir))


def similar_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips linked transitively within 15 minutes and 500 metres, across cell and time bucket boundaries."""
    return proximity.cluster_trips(read_trips(spark, data_dir))


def nearest_similar_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trip's nearest neighbour in the same region, day and time bucket.

    The distance between origins plus the distance between destinations must be at most 1,000 metres.
    """
    return nearest.find_nearest_trips(read_trips(spark, data_dir))
