"""Deterministic stratified sampling with exact sample sizes per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.ordered import exact_percentiles
from tripmill.session import materialize


def stratified_sample(
    trips: DataFrame,
    strata: Sequence[str] = ("region", "time_bucket"),
    percent: int = 10,
    seed: int = 0,
    key: str = "trip_id",
) -> DataFrame:
    """Sample exactly ceil(n * ``percent`` / 100) trips from each stratum of size n, with weights that sum to n.

    Trips are selected by a hash of their unique ``key``, so the sample does not depend on input order or partitioning.
    Each stratum keeps the hashes up to its percentile cutoff; the trips themselves are neither sorted nor collected.
    """
    hashed_trips = trips.select(key, *strata, F.xxhash64(F.lit(seed), key).alias("lot"))
    cutoffs = materialize(exact_percentiles(hashed_trips, strata, "lot", [percent]))
    sampled_trips = hashed_trips.join(cutoffs, list(strata)).filter(
        f"lot <= p{percent}"
    )
    weight_sql = f"row_count / ((row_count * {percent} + 99) div 100) as weight"
    return sampled_trips.selectExpr(
        key, *strata, "row_count as stratum_size", weight_sql
    )
