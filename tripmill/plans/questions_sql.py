"""DuckDB reference queries for ``plans.questions``."""

from tripmill.plans.shared_sql import (
    AVERAGE_REQUESTS_CTES,
    COORDINATE_COLUMNS_SQL,
    GROUP,
    BBOX_PREDICATE,
    DATE_RANGE_PREDICATE,
    STORED_CTES,
    statement,
)

TRIP_GROUPS_DAILY = statement(
    f"SELECT {GROUP}, week_start, day_date, count(*) AS trip_count FROM placed GROUP BY ALL",
    STORED_CTES,
)

WEEKLY_TRIP_GROUPS = statement(
    f"SELECT {GROUP}, week_start, count(*) AS trip_count FROM placed GROUP BY ALL",
    STORED_CTES,
)

SIMILAR_TRIP_GROUPS = statement(
    f"""
    SELECT row_number() OVER (ORDER BY week_start, count(*) DESC, {GROUP}) AS row_rank, {GROUP}, week_start,
        count(*) AS trip_count
    FROM placed
    WHERE region = 'Veldmarrow' AND time_bucket = 'morning' AND day_date BETWEEN '2025-01-01' AND '2025-03-31'
    GROUP BY {GROUP}, week_start QUALIFY row_rank <= 100""",
    STORED_CTES,
)

SIMILAR_GROUP_REQUESTS = statement(
    f"""
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY week_start, count(*) DESC, {GROUP}) AS row_rank,
        {GROUP}, week_start, count(*) AS trip_count
    FROM placed JOIN (SELECT * RENAME (region AS r, time_bucket AS b) FROM group_requests)
        ON (r IS NULL OR r = region) AND (b IS NULL OR b = time_bucket) AND {DATE_RANGE_PREDICATE}
    GROUP BY request_id, row_limit, {GROUP}, week_start QUALIFY row_rank <= coalesce(row_limit, 100)""",
    STORED_CTES,
)

TOP_GROUPS_PER_WEEK = statement(
    f"""
    SELECT region, week_start,
        row_number() OVER (PARTITION BY region, week_start ORDER BY count(*) DESC, {GROUP}) AS group_rank,
        origin_geohash, destination_geohash, time_bucket, count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY region, week_start) AS trip_share
    FROM placed GROUP BY {GROUP}, week_start QUALIFY group_rank <= 5""",
    STORED_CTES,
)

RECURRING_TRIP_GROUPS = statement(
    f"""
    SELECT {GROUP}, max(weeks) AS longest_run, first(monday ORDER BY weeks DESC, monday) AS run_start,
        sum(weeks)::BIGINT AS active_weeks, sum(n)::BIGINT AS trip_count
    FROM (SELECT {GROUP}, count(*) AS weeks, min(week_start) AS monday, sum(n) AS n FROM active GROUP BY {GROUP}, run)
    GROUP BY {GROUP} HAVING longest_run >= 3""",
    STORED_CTES,
    f"""active AS (
        SELECT {GROUP}, week_start, count(*) AS n,
            week_start - 7 * (row_number() OVER (PARTITION BY {GROUP} ORDER BY week_start))::INT AS run
        FROM placed GROUP BY {GROUP}, week_start)""",
)

WEEKLY_TRIP_COUNTS = statement(
    "SELECT week_start, count(*) AS trip_count FROM stored GROUP BY ALL", STORED_CTES
)


def _weekly_average_sql(filter_type: str, filter_value: str, source_sql: str) -> str:
    return statement(
        f"""
        SELECT '{filter_type}' AS filter_type, '{filter_value}' AS filter_value,
            coalesce(avg(n) OVER (), 0) AS average_trips_per_week, week_start, coalesce(n, 0) AS trip_count
        FROM (SELECT 1) LEFT JOIN (SELECT week_start, count(*) AS n FROM {source_sql} GROUP BY ALL) ON true""",
        STORED_CTES,
    )


WEEKLY_AVERAGE_REGION = _weekly_average_sql(
    "region",
    "Veldmarrow",
    "stored WHERE region = 'Veldmarrow' AND day_date BETWEEN '2024-12-11' AND '2025-03-20'",
)

WEEKLY_AVERAGE_BBOX = _weekly_average_sql(
    "bounding_box",
    "21.26,47.87,21.32,47.92",
    f"placed, (SELECT 21.26e0 AS min_lon, 47.87e0 AS min_lat, 21.32e0 AS max_lon, 47.92e0 AS max_lat) WHERE {BBOX_PREDICATE}",
)

WEEKLY_AVERAGE_REQUESTS = statement(
    """
    SELECT request_id, error, filter_type, if(error IS NULL, count(week_start), NULL) AS trip_count,
        if(error IS NULL, count(DISTINCT week_start), NULL) AS week_count,
        trip_count / greatest(week_count, 1) AS average_trips_per_week
    FROM asked LEFT JOIN matches USING (request_id) GROUP BY 1, 2, 3""",
    STORED_CTES,
    AVERAGE_REQUESTS_CTES,
    f"""matches AS (
        SELECT request_id, week_start FROM asked, stored WHERE region = asked_region AND {DATE_RANGE_PREDICATE}
        UNION ALL
        SELECT request_id, week_start FROM asked, placed
        WHERE filter_type = 'bounding_box' AND {BBOX_PREDICATE} AND {DATE_RANGE_PREDICATE})""",
)

WEEKLY_REGION_TREND = statement(
    """
    SELECT w.region, w.week_start, w.n AS trip_count, coalesce(p.n, 0) AS previous_count, (w.n - p.n) / p.n AS growth,
        (SELECT sum(n) / 4 FROM weeks x WHERE x.region = w.region AND w.week_start - x.week_start BETWEEN 0 AND 21)
            AS four_week_average,
        avg(w.n) OVER (PARTITION BY w.region) AS average_trips_per_week
    FROM weeks w LEFT JOIN weeks p ON p.region = w.region AND p.week_start = w.week_start - 7""",
    STORED_CTES,
    "weeks AS (SELECT region, week_start, count(*) AS n FROM stored GROUP BY ALL)",
)

TRIP_SUMMARY_LEVELS = statement(
    """
    SELECT region, datasource, time_bucket, count(*) AS trip_count, count(DISTINCT week_start) AS week_count,
        count(DISTINCT origin_geohash) AS origin_cells, trip_count / week_count AS average_trips_per_week
    FROM stored GROUP BY CUBE (region, datasource, time_bucket) HAVING count(*) > 0""",
    STORED_CTES,
)

TOP_REGIONS = "SELECT region, count(*) AS trip_count FROM trips GROUP BY region ORDER BY 2 DESC, 1 LIMIT 2"

TOP_REGION_TRIPS = f"SELECT region, trip_id, trip_ts, datasource FROM trips SEMI JOIN ({TOP_REGIONS}) USING (region)"

LATEST_DATASOURCE_TOP_REGIONS = f"""
    SELECT region, first(datasource ORDER BY trip_ts DESC, datasource) AS datasource, max(trip_ts) AS latest_trip_ts
    FROM ({TOP_REGION_TRIPS}) GROUP BY region"""

REGIONS_FOR_DATASOURCE = """
    SELECT region, row_number() OVER (ORDER BY region) AS row_rank
    FROM trips WHERE datasource = 'kerb_hop' GROUP BY region"""

FILTERED_TRIP_EXTRACT = statement(
    f"""
    SELECT trip_id, region, trip_ts, {COORDINATE_COLUMNS_SQL},
        CASE WHEN starts AND ends THEN 'both' WHEN starts THEN 'origin' ELSE 'destination' END AS matched_end
    FROM (SELECT *, origin_lon BETWEEN -0.01e0 AND 21.31e0 AND origin_lat BETWEEN 46.39e0 AND 47.91e0 AS starts,
              destination_lon BETWEEN -0.01e0 AND 21.31e0 AND destination_lat BETWEEN 46.39e0 AND 47.91e0 AS ends
          FROM placed)
    WHERE (starts OR ends) AND datasource = 'amber_cab' AND time_bucket = 'afternoon'
        AND day_date BETWEEN '2024-12-16' AND '2025-03-23'""",
    STORED_CTES,
)

SOURCE_LINEAGE_REPORT = """
    SELECT source_name, execution_mode, datasource, count(*) AS trip_count,
        count(DISTINCT ingestion_job_id) AS job_count,
        count(DISTINCT region) AS region_count, min(trip_ts) AS first_trip_ts, max(trip_ts) AS last_trip_ts
    FROM trips LEFT JOIN ingestion_jobs ON job_id = ingestion_job_id GROUP BY ALL"""
