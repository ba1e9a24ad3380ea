"""DuckDB reference queries for the deterministic parts of the ``plans.learning`` results."""

from tripmill.plans.shared_sql import RAW_TRIPS_CTES, statement

ROWS_LACKING_REGION = statement(
    "SELECT job_id, row_no FROM judged WHERE region_fault = 'missing' AND list_count(faults) = 1",
    RAW_TRIPS_CTES,
)
