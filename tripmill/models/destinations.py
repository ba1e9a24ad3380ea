"""Destination cell prediction by weighted voting.

Each trip matches several contexts, from the most specific (region, origin cell and time bucket) to a global fallback.
Each context votes for its most frequent destination, weighted by the trips that support it. The broader contexts
provide a prediction even for unseen regions and origins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import cell_position
from tripmill.operators.enrich import filter_located_trips
from tripmill.operators.frames import first_per_key, with_computed
from tripmill.session import materialize

# Smoothing: a vote uses the destination's share of the context's trips, with this pseudocount added to the denominator.
PRIOR_TRIPS = 10

_FEATURE_COLUMNS = ["region", "origin_geohash", "time_bucket"]

# Neighbourhoods of about 1, 2.5 and 5 km, in terms of the origin cell's column x and row y.
_NEIGHBOURHOODS = ("x, y", "x >> 1, y >> 2", "x >> 2, y >> 3")
_CONTEXT_WEIGHTS = {
    **{
        f"region, {neighbourhood}, time_bucket": 1000
        for neighbourhood in _NEIGHBOURHOODS
    },
    **{f"region, {neighbourhood}": 1000 for neighbourhood in _NEIGHBOURHOODS},
    "region, time_bucket": 1000,
    "region": 500,
    "x >> 5, y >> 5": 100,
    "true": 0,
}


def fit_destinations(trips: DataFrame) -> DataFrame:
    """Return the most frequent ``destination`` and its ``vote`` weight for each ``context`` in the trips."""
    counts = (
        filter_located_trips(trips)
        .groupBy(*_FEATURE_COLUMNS, F.col("destination_geohash").alias("destination"))
        .count()
    )
    return (
        _explode_contexts(counts)
        .groupBy("context", "weight", "destination")
        .agg(F.sum("count").alias("trips"))
        .groupBy("context", "weight")
        .agg(
            F.min_by("destination", F.struct(-F.col("trips"), "destination")).alias(
                "destination"
            ),
            F.expr(f"weight * max(trips) div (sum(trips) + {PRIOR_TRIPS}) as vote"),
        )
        .drop("weight")
    )


def predict_destinations(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_geohash`` to trips, using only region, origin cell and time bucket as features."""
    votes = (
        _explode_contexts(trips.select(*_FEATURE_COLUMNS).distinct())
        .join(model, "context")
        .groupBy(*_FEATURE_COLUMNS, F.col("destination").alias("predicted_geohash"))
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = first_per_key(
        votes, _FEATURE_COLUMNS, [-F.col("votes"), "predicted_geohash"]
    ).drop("votes")
    return trips.join(materialize(predictions), _FEATURE_COLUMNS, "left")


def _explode_contexts(features: DataFrame) -> DataFrame:
    with_position = with_computed(
        features, dict(zip("xy", cell_position("origin_geohash"), strict=True))
    )
    contexts = (
        f"xxhash64({i}, {key_sql}), {weight}"
        for i, (key_sql, weight) in enumerate(_CONTEXT_WEIGHTS.items())
    )
    return with_position.selectExpr(
        "*",
        f"stack({len(_CONTEXT_WEIGHTS)}, {', '.join(contexts)}) as (context, weight)",
    )
