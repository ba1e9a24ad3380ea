"""Deduplicate trips within a load, against the store, and among stored rows that differ only in formatting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.points import canonical_point
from tripmill.functions.text import strip
from tripmill.operators.cleaning import fingerprint
from tripmill.operators.frames import first_per_key, with_computed
from tripmill.schemas import TRIP_ENDPOINTS
from tripmill.session import materialize

LOAD_ORDER = ("received_at", "job_id", "row_no")

# Maximum number of incoming rows for which the eight-byte digests are broadcast.
MAX_PREFILTER_ROWS = 2_000_000


def deduplicate_trips(
    trips: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Keep the first row per ``row_hash``, sorted by ``order_by``, so a trip is always attributed to the same job."""
    return first_per_key(trips, ["row_hash"], order_by)


def exclude_stored_trips(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the trips whose ``row_hash`` is not in ``stored``."""
    return trips.join(stored.select("row_hash"), "row_hash", "left_anti")


def get_new_trips(
    trips: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str] = LOAD_ORDER,
    row_count: int | None = None,
) -> DataFrame:
    """Return the first occurrence of each trip that is not already stored.

    Deduplicating before the join avoids key skew. If ``row_count``, the actual size of ``trips``, is small enough,
    a broadcast semi-join prefilters the stored hashes during the scan, so only likely matches are shuffled.
    """
    if row_count is not None and row_count <= MAX_PREFILTER_ROWS:
        digest = F.xxhash64("row_hash").alias("digest")
        stored = stored.select("row_hash", digest).join(
            F.broadcast(trips.select(digest)), "digest", "left_semi"
        )
    return exclude_stored_trips(deduplicate_trips(trips, order_by), stored)


def rehashed(trips: DataFrame) -> DataFrame:
    """Normalize stored trips and recompute ``row_hash``. The input must include the coordinate columns.

    The stored hash moves to ``old_hash``. A trip with an unparseable point keeps its hash and that point's text.
    """
    canonical = {label: strip(F.col(label)) for label in ("region", "datasource")}
    for endpoint in TRIP_ENDPOINTS:
        canonical[f"{endpoint}_wkt"] = F.coalesce(
            canonical_point(F.col(f"{endpoint}_lon"), F.col(f"{endpoint}_lat")),
            f"{endpoint}_wkt",
        )
    hash_columns = map(
        F.col, ("region", "origin_wkt", "destination_wkt", "trip_ts", "datasource")
    )
    has_invalid_point = F.isnull("origin_lon") | F.isnull("destination_lon")
    normalized = trips.withColumns(canonical).withColumnRenamed("row_hash", "old_hash")
    return with_computed(
        normalized,
        {
            "row_hash": F.when(has_invalid_point, F.col("old_hash")).otherwise(
                fingerprint(*hash_columns)
            )
        },
    )


def get_repair_actions(normalized: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Mark rows from ``rehashed`` as ``dropped`` (later duplicates) or ``rehashed`` (kept with a new hash).

    Unchanged rows are omitted. ``order_by`` ranks duplicates and must include ``trip_id`` and ``old_hash``.
    """
    hash_groups = normalized.groupBy("row_hash").agg(
        F.min(F.struct(*order_by)).alias("kept"), F.count("*").alias("copies")
    )
    changes = normalized.join(
        materialize(hash_groups.filter("copies > 1")), "row_hash", "left"
    ).selectExpr(
        "trip_id",
        "old_hash",
        "case when old_hash != kept.old_hash then 'dropped' when old_hash != row_hash then 'rehashed' end as action",
        "row_hash as new_hash",
        "if(copies > 1, kept.trip_id, trip_id) as kept_trip_id",
    )
    return changes.filter("action is not null")
