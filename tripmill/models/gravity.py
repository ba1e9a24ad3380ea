"""Gravity model of trip flows: ln F = intercept + a ln O + b ln D + c ln L, fitted per region by least squares.

F is the trip count between two cells, O the origin's total outflow, D the destination's total inflow, and L the
distance between them. Spark aggregates the covariances and solves the three normal equations with column expressions.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import cell_midpoint
from tripmill.functions.sphere import metres_between
from tripmill.operators.frames import with_computed
from tripmill.operators.places import cell_links
from tripmill.schemas import TRIP_ENDPOINTS
from tripmill.session import materialize

_PREDICTORS = ("origin", "destination", "distance")

# Thresholds below which a predictor is treated as constant, or as collinear with the other two.
_MIN_VARIANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-12


def fit_gravity(trips: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Return coefficients and R-squared per region with at least ``min_pairs`` cell pairs; null for a singular fit."""
    variables = (*_PREDICTORS, "flow")
    moments = [f"avg(ln_{name}) as mean_{name}" for name in variables]
    for a, b in combinations_with_replacement(variables, 2):
        moments.append(f"covar_pop(ln_{a}, ln_{b}) as {_covariance_column_name(a, b)}")
    region_stats = (
        _build_observations(trips)
        .groupBy("region")
        .agg(F.count("*").alias("pair_count"), *map(F.expr, moments))
    )

    variances = [_covariance_column_name(name, name) for name in _PREDICTORS]
    is_full_rank = (
        f"least({', '.join(variances)}) > {_MIN_VARIANCE} "
        f"and {_determinant_sql(_PREDICTORS)} > {_COLLINEARITY_TOLERANCE} * {' * '.join(variances)}"
    )
    coefficients = {}
    for name in _PREDICTORS:
        numerator_columns = [
            "flow" if predictor == name else predictor for predictor in _PREDICTORS
        ]
        coefficient_sql = f"try_divide({_determinant_sql(numerator_columns)}, {_determinant_sql(_PREDICTORS)})"
        coefficients[f"{name}_weight"] = F.expr(
            f"if({is_full_rank}, {coefficient_sql}, null)"
        )

    explained_variance = " + ".join(
        f"{name}_weight * {_covariance_column_name(name, 'flow')}"
        for name in _PREDICTORS
    )
    return with_computed(
        region_stats.filter(F.col("pair_count") >= min_pairs), coefficients
    ).selectExpr(
        "region",
        "pair_count",
        f"mean_flow - {' - '.join(f'{name}_weight * mean_{name}' for name in _PREDICTORS)} as intercept",
        *coefficients,
        f"if(flow_by_flow > {_MIN_VARIANCE}, ({explained_variance}) / flow_by_flow, null) as r_squared",
    )


def _build_observations(trips: DataFrame) -> DataFrame:
    links = pairs = materialize(cell_links(trips).filter("origin != destination"))
    for endpoint in TRIP_ENDPOINTS:
        lon, lat = cell_midpoint(endpoint)
        totals = links.groupBy("region", endpoint).agg(
            F.ln(F.sum("trips")).alias(f"ln_{endpoint}")
        )
        pairs = pairs.join(
            totals.withColumns({f"{endpoint}_lon": lon, f"{endpoint}_lat": lat}),
            ["region", endpoint],
        )
    return with_computed(
        pairs,
        {
            "ln_flow": F.ln("trips"),
            "ln_distance": F.ln(metres_between(*TRIP_ENDPOINTS)),
        },
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _determinant_sql(columns: Sequence[str]) -> str:
    """Build SQL for the determinant of the 3x3 covariance matrix of predictors and ``columns``, for Cramer's rule."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _PREDICTORS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
