"""Common analytical queries on stored trips: similar-trip groups, weekly averages, regions and extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import averages, groups, regions, requests
from tripmill.operators.enrich import with_derived_columns
from tripmill.operators.filters import BoundingBox, TripFilter, extract_trips
from tripmill.plans.outputs import save_and_reload
from tripmill.session import materialize
from tripmill.sources.catalog import register_views
from tripmill.sources.tables import read_trips_with_calendar, read_table, read_trips

VELDMARROW_CENTRE = BoundingBox(21.26, 47.87, 21.32, 47.92)
VELDMARROW_MORNINGS = TripFilter(
    region="Veldmarrow",
    time_bucket="morning",
    start_date=date(2025, 1, 1),
    end_date=date(2025, 3, 31),
)
AMBER_CAB_AFTERNOONS = TripFilter(
    datasource="amber_cab",
    time_bucket="afternoon",
    start_date=date(2024, 12, 16),
    end_date=date(2025, 3, 23),
    box=BoundingBox(-0.01, 46.39, 21.31, 47.91),
)

# Pre-aggregate trips per job so that a very large load does not skew the join.
_LINEAGE = """
WITH delivered AS (
    SELECT ingestion_job_id, datasource, region, count(*) AS trips, min(trip_ts) AS first_ts, max(trip_ts) AS last_ts
    FROM trips
    GROUP BY ALL
)
SELECT source_name, execution_mode, datasource, sum(trips) AS trip_count,
       count(DISTINCT ingestion_job_id) AS job_count, count(DISTINCT region) AS region_count,
       min(first_ts) AS first_trip_ts, max(last_ts) AS last_trip_ts
FROM delivered LEFT JOIN ingestion_jobs ON job_id = ingestion_job_id
GROUP BY ALL
"""


def trip_groups_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count similar trips per day and register the result as the temp view ``trip_groups_daily``."""
    groups.daily_groups(read_trips(spark, data_dir)).createOrReplaceTempView(
        "trip_groups_daily"
    )
    return spark.table("trip_groups_daily")


def weekly_trip_groups(
    spark: SparkSession, data_dir: str, only: TripFilter = TripFilter()
) -> DataFrame:
    """Count similar trips per week, with no row limit."""
    return groups.weekly_groups(read_trips(spark, data_dir), only)


def similar_trip_groups(
    spark: SparkSession,
    data_dir: str,
    only: TripFilter = VELDMARROW_MORNINGS,
    limit: int = groups.DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Return up to ``limit`` weekly similar-trip groups matching a filter, ordered by week, then descending size."""
    return groups.list_weekly_groups(read_trips(spark, data_dir), only, limit)


def similar_group_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each request in ``group_requests`` with its own filters and row limit."""
    daily_groups_df = materialize(groups.daily_groups(read_trips(spark, data_dir)))
    return requests.answer_group_requests(
        read_table(spark, data_dir, "group_requests"), daily_groups_df
    )


def top_groups_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest similar-trip groups per region and week, with their share of trips."""
    return groups.top_groups(read_trips(spark, data_dir))


def recurring_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups active for at least three consecutive weeks, as candidates for a scheduled or shared service."""
    return groups.recurring_groups(read_trips(spark, data_dir))


def weekly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per week in chronological order, omitting weeks with no trips."""
    return averages.weekly_counts(read_trips_with_calendar(spark, data_dir)).orderBy(
        "week_start"
    )


def weekly_average_region(
    spark: SparkSession,
    data_dir: str,
    region: str = "Veldmarrow",
    start_date: date | None = date(2024, 12, 11),
    end_date: date | None = date(2025, 3, 20),
) -> DataFrame:
    """Return a region's weekly trip counts, with the weekly average on each row."""
    trips_df = read_trips_with_calendar(spark, data_dir)
    return averages.flatten_weekly_average(
        averages.weekly_average(trips_df, region, None, start_date, end_date)
    )


def weekly_average_bbox(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox = VELDMARROW_CENTRE,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return weekly counts of trips that start or end in a bounding box, with the weekly average on each row."""
    trips_df = read_trips(spark, data_dir)
    return averages.flatten_weekly_average(
        averages.weekly_average(trips_df, None, box, start_date, end_date)
    )


def weekly_average_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result or validation error for each request in ``average_requests``."""
    requests_df = read_table(spark, data_dir, "average_requests")
    return requests.answer_average_requests(
        requests_df,
        read_trips_with_calendar(spark, data_dir),
        read_trips(spark, data_dir),
    )


def weekly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts per region with week-over-week growth, four-week moving average and overall average."""
    return averages.region_trend(read_trips_with_calendar(spark, data_dir))


def trip_summary_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the summary cube over region, datasource and time bucket."""
    return save_and_reload(
        averages.build_summary_cube(read_trips(spark, data_dir)), output, "trip_summary"
    )


def top_regions(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the top regions by trip count."""
    return regions.get_busiest_regions(read_table(spark, data_dir, "trips"), count)


def top_region_trips(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the trips in the top regions by trip count."""
    trips_df = read_table(spark, data_dir, "trips").select(
        "region", "trip_id", "trip_ts", "datasource"
    )
    return regions.filter_to_busiest_regions(trips_df, count)


def latest_datasource_top_regions(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return the datasource of the latest trip in each of the busiest regions."""
    return regions.latest_datasources(read_table(spark, data_dir, "trips"), count)


def regions_for_datasource(
    spark: SparkSession, data_dir: str, datasource: str = "kerb_hop"
) -> DataFrame:
    """Return the regions in which a datasource appears."""
    return regions.regions_with_datasource(
        read_table(spark, data_dir, "trips"), datasource
    )


def filtered_trip_extract(
    spark: SparkSession, data_dir: str, only: TripFilter = AMBER_CAB_AFTERNOONS
) -> DataFrame:
    """Return trips matching a filter, with their coordinates and which endpoints fall in its bounding box."""
    return extract_trips(read_trips(spark, data_dir), only)


def source_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register trips and jobs as SQL views and report the lineage of stored trips by source feed."""
    trips_df = with_derived_columns(
        read_table(spark, data_dir, "trips"), on_demand=True
    )
    register_views(trips_df, read_table(spark, data_dir, "ingestion_jobs"))
    return spark.sql(_LINEAGE)
