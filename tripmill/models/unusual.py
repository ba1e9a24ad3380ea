"""Anomaly scoring of trips against a per-region baseline.

For each region, the model counts the frequency of each origin area, destination area, length, hour (weekday or
weekend), year and datasource. A value's ``surprise`` is its surprisal in bits above the mean for that feature and
region, so scores are comparable across regions of any size and spread. The region feature is scored against all
trips, so a mislabelled region stands out instead of forming its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import parent_cell
from tripmill.functions.sphere import metres_between
from tripmill.operators.frames import MAX_BROADCAST_ROWS, with_computed
from tripmill.schemas import TRIP_ENDPOINTS
from tripmill.session import materialize

FEATURES = ("origin", "destination", "length", "hour", "year", "datasource", "region")

_SALT_BUCKETS = 16


def fit_baseline_distribution(trips: DataFrame) -> DataFrame:
    """Compute ``surprise`` per feature (``aspect``), hashed ``value`` and ``scope`` (region hash, or 0 for global)."""
    stack_args = ", ".join(
        f"'{feature}', {feature}_scope, {feature}_value" for feature in FEATURES
    )
    stacked = _with_hashed_features(trips).selectExpr(
        f"stack({len(FEATURES)}, {stack_args}) as (aspect, scope, value)"
    )
    counts = materialize(stacked.groupBy("aspect", "scope", "value").count())
    baseline = counts.groupBy("aspect", "scope").agg(
        F.expr("sum(count * log2(count)) / sum(count) as usual_bits")
    )
    return counts.join(baseline, ["aspect", "scope"]).selectExpr(
        "aspect",
        "scope",
        "value",
        "round(greatest(usual_bits - log2(count), 0), 6) as surprise",
    )


def score_trips(
    model: DataFrame,
    trips: DataFrame,
    id_column: str = "trip_id",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each trip's per-feature surprise, the total as ``score``, and the top feature as ``main_reason``.

    Unseen values get the model's maximum surprise plus one bit.
    Each feature's lookup table is broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise the join is
    salted to reduce skew.
    """
    stats = model.groupBy("aspect").agg(F.count("*"), F.max("surprise")).collect()
    row_counts = {row[0]: row[1] for row in stats}
    unseen_surprise = max((row[2] for row in stats), default=0.0) + 1
    scored = _with_hashed_features(trips).withColumn(
        "salt", F.pmod(F.xxhash64(id_column), F.lit(_SALT_BUCKETS))
    )
    for feature in FEATURES:
        join_keys = [f"{feature}_scope", f"{feature}_value"]
        lookup = model.filter(F.col("aspect") == feature).select(
            "scope", "value", "surprise"
        )
        lookup = lookup.toDF(*join_keys, f"{feature}_surprise")
        if row_counts.get(feature, 0) <= max_broadcast_rows:
            scored = scored.join(F.broadcast(lookup), join_keys, "left")
        else:
            salted_lookup = lookup.withColumn(
                "salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))
            )
            scored = scored.join(salted_lookup, [*join_keys, "salt"], "left")

    surprise_columns = [f"{feature}_surprise" for feature in FEATURES]
    score = " + ".join(surprise_columns)
    reasons = ", ".join(
        f"named_struct('bits', {feature}_surprise, 'aspect', '{feature}')"
        for feature in FEATURES
    )
    main_reason = f"if({score} > 0, greatest({reasons}).aspect, null) as main_reason"
    return scored.fillna(unseen_surprise, surprise_columns).selectExpr(
        id_column, "region", f"{score} as score", main_reason, *surprise_columns
    )


def _with_hashed_features(trips: DataFrame) -> DataFrame:
    feature_exprs: dict[str, Column] = {
        **{
            endpoint: parent_cell(f"{endpoint}_geohash", 5)
            for endpoint in TRIP_ENDPOINTS
        },
        "length": F.floor(F.log2(metres_between(*TRIP_ENDPOINTS) + 1)),
        "hour": F.expr("hour(trip_ts) + if(weekday(day_date) >= 5, 24, 0)"),
        "year": F.year("day_date"),
        "datasource": F.col("datasource"),
        "region": F.col("region"),
    }
    hashed = with_computed(
        trips,
        {
            f"{feature}_value": F.xxhash64(feature_exprs[feature])
            for feature in FEATURES
        },
    )
    scopes = {f"{feature}_scope": F.col("region_value") for feature in FEATURES}
    return hashed.withColumns({**scopes, "region_scope": F.lit(0).cast("long")})
