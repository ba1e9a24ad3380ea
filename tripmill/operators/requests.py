"""Batch evaluation of request tables using joins instead of one query per request."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.boxes import (
    filter_box_requests,
    has_box,
    has_valid_box,
    match_boxes,
    within_dates,
)
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import broadcast_if_small
from tripmill.operators.groups import DEFAULT_GROUP_LIMIT, listing_order
from tripmill.operators.ordered import with_row_number
from tripmill.schemas import COORDINATE_COLUMNS, GROUP_KEYS
from tripmill.session import materialize


def validate_average_requests(requests: DataFrame) -> DataFrame:
    """Add ``error`` (``no_filter``, ``both_filters`` or ``bad_box``) and, for valid requests, ``filter_type``."""
    has_region = F.expr("coalesce(region, '') != ''")
    error = (
        F.when(~has_region & ~has_box(), "no_filter")
        .when(has_region & has_box(), "both_filters")
        .when(has_box() & ~has_valid_box(), "bad_box")
    )
    filter_type = F.when(
        error.isNull(), F.when(has_region, "region").otherwise("bounding_box")
    )
    return requests.withColumns({"error": error, "filter_type": filter_type})


def answer_average_requests(
    requests: DataFrame, trips: DataFrame, trips_with_coords: DataFrame | None = None
) -> DataFrame:
    """Return each request's trip count, number of weeks with trips and weekly average, or its validation error.

    Only bounding box requests need coordinates. If ``trips`` lacks them, pass the same trips with coordinates as
    ``trips_with_coords``.
    """
    validated_requests = validate_average_requests(requests)
    daily_counts = trips.groupBy("region", "week_start", "day_date").agg(
        F.count("*").alias("trips")
    )
    region_matches = daily_counts.join(
        validated_requests.filter("filter_type = 'region'"), "region"
    ).filter(within_dates())

    located_trips = filter_located_trips(
        trips if trips_with_coords is None else trips_with_coords
    ).select(*COORDINATE_COLUMNS, "week_start", "day_date")
    box_matches = match_boxes(located_trips, filter_box_requests(requests)).selectExpr(
        "request_id", "week_start", "1L as trips"
    )

    totals = (
        region_matches.select(*box_matches.columns)
        .union(box_matches)
        .groupBy("request_id")
        .agg(
            F.sum("trips").alias("trips"), F.count_distinct("week_start").alias("weeks")
        )
    )
    return validated_requests.join(totals, "request_id", "left").selectExpr(
        "request_id",
        "error",
        "filter_type",
        "if(error is null, zeroifnull(trips), null) as trip_count",
        "if(error is null, zeroifnull(weeks), null) as week_count",
        "if(error is null, zeroifnull(trips / weeks), null) as average_trips_per_week",
    )


def answer_group_requests(requests: DataFrame, daily_groups: DataFrame) -> DataFrame:
    """Return the first ``row_limit`` weekly groups for each request, in listing order.

    ``daily_groups`` is scanned twice, so it should be materialized. The first pass prunes weeks that cannot fall
    within a request's limit, and only the remaining weeks are aggregated and ranked.
    """
    request_filters = requests.selectExpr(
        "request_id",
        "region as asked_region",
        "time_bucket as asked_bucket",
        "start_date",
        "end_date",
        f"coalesce(row_limit, {DEFAULT_GROUP_LIMIT}) as row_limit",
    ).filter("row_limit > 0")
    candidate_weeks = materialize(_weeks_within_limit(request_filters, daily_groups))
    weekly_groups = (
        _join_matching_requests(
            daily_groups, candidate_weeks.withColumnRenamed("week_start", "asked_week")
        )
        .filter("week_start = asked_week")
        .groupBy("request_id", "row_limit", *GROUP_KEYS, "week_start")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    ranked_groups = with_row_number(
        weekly_groups, listing_order(), "row_rank", keys=["request_id"]
    ).filter("row_rank <= row_limit")
    return ranked_groups.select(
        "request_id", "row_rank", *GROUP_KEYS, "week_start", "trip_count"
    )


def _weeks_within_limit(
    request_filters: DataFrame, daily_groups: DataFrame
) -> DataFrame:
    # For each region and time bucket, the largest daily group count is a lower bound on the weekly group count.
    daily_counts = daily_groups.groupBy(
        "region", "time_bucket", "week_start", "day_date"
    ).agg(F.count("*").alias("at_least"))
    weekly_bounds = (
        _join_matching_requests(
            daily_counts, broadcast_if_small(request_filters, request_filters.count())
        )
        .groupBy(*request_filters.columns, "week_start", "region", "time_bucket")
        .agg(F.max("at_least").alias("at_least"))
        .groupBy(*request_filters.columns, "week_start")
        .agg(F.sum("at_least").alias("at_least"))
    )
    min_preceding = F.sum("at_least").over(
        Window.partitionBy("request_id").orderBy("week_start")
    ) - F.col("at_least")
    return (
        weekly_bounds.withColumn("ahead", min_preceding)
        .filter("ahead < row_limit")
        .select(*request_filters.columns, "week_start")
    )


def _join_matching_requests(
    daily_rows: DataFrame, request_filters: DataFrame
) -> DataFrame:
    # A null region or time bucket in a request is a wildcard, so expand each row into its four possible join keys.
    join_keys_sql = "stack(4, region, time_bucket, region, null, null, time_bucket, null, null) as (as_region, as_bucket)"
    keys_match = F.expr("as_region <=> asked_region and as_bucket <=> asked_bucket")
    return daily_rows.selectExpr("*", join_keys_sql).join(
        request_filters, keys_match & within_dates()
    )
