"""Minimum covariance determinant (MCD) estimation for any number of groups at once, without sampling.

Each concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits a group's mean and covariance to the
fraction of its rows closest to the previous fit, lowering the determinant until convergence. A step is a single
aggregation: moments are summed into narrow distance buckets (shells), and the innermost shells produce the next fit.
No task has to hold an entire group.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.frames import broadcast_if_small, first_per_key
from tripmill.session import release_materialized, materialize

# Number of shells per doubling of the squared distance. The outermost shell in a fit gets a fractional weight.
SHELLS_PER_DOUBLING = 16

# Convergence tolerance: a fit has converged when a step lowers its log determinant by less than this.
MIN_GAIN = 0.01

# Size of one estimate in narrow-row equivalents, for comparison with the broadcast threshold.
_ESTIMATE_ROWS = 10

_FIT_SCHEMA = "scope string, start string, centre array<double>, whitening array<double>, log_det double, settled boolean"


def fit_mcd(vectors: DataFrame, floors: Sequence[float], support: float) -> DataFrame:
    """Estimate ``centre``, ``whitening`` and ``log_det`` per ``scope``. Every ``vector`` must be finite.

    Each fit uses the ``support`` fraction of the rows. The squared ``floors`` are added to the variances to keep the
    covariance non-singular when most rows share a coordinate value. C-steps are initialized from both the medians
    and the means, and the fit with the lower determinant is returned.
    """
    n_dims = len(floors)
    coordinates = [f"vector[{i}]" for i in range(len(floors))]
    # Rounding bounds the number of distinct values held in the median's aggregation buffer.
    rounded = (
        f"rint({value} / {floor / 20}D) * {floor / 20}D"
        for value, floor in zip(coordinates, floors)
    )
    medians = ", ".join(f"median({value})" for value in rounded)
    means = ", ".join(f"avg({value})" for value in coordinates)
    initial_centres = vectors.groupBy("scope").agg(
        F.expr(f"map('median', array({medians}), 'mean', array({means})) as starts")
    )
    fits = materialize(
        initial_centres.select(
            "scope",
            F.explode("starts").alias("start", "centre"),
            F.lit(np.diag(1 / np.array(floors)).ravel().tolist()).alias("whitening"),
            F.lit(float("inf")).alias("log_det"),
            F.lit(False).alias("settled"),
        )
    )

    moment_sums = ", ".join(
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement(["1D", *coordinates], 2)
    )
    shell = F.floor(
        SHELLS_PER_DOUBLING * F.log2(squared_distance(n_dims) + 0.01)
    ).alias("shell")
    while n_unconverged := fits.filter("not settled").count():
        refitted = (
            vectors.join(
                broadcast_if_small(
                    fits.filter("not settled"), _ESTIMATE_ROWS * n_unconverged
                ),
                "scope",
            )
            .groupBy("scope", "start", "log_det", shell)
            .agg(F.expr(f"array({moment_sums}) as moments"))
            .groupBy("scope", "start", "log_det")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments")))[
                    "moments"
                ].alias("shells")
            )
            .mapInArrow(partial(_refit, floors=floors, support=support), _FIT_SCHEMA)
        )
        previous_fits = fits
        fits = materialize(refitted.unionByName(fits.filter("settled")))
        release_materialized(previous_fits)
    return first_per_key(fits, ["scope"], ["log_det", "start"]).drop("start", "settled")


def with_distances(vectors: DataFrame, fits: DataFrame, n_dims: int) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each ``vector`` from the fit for its ``scope``, or null if it has no fit."""
    joined = vectors.join(
        broadcast_if_small(fits, _ESTIMATE_ROWS * fits.count()), "scope", "left"
    )
    return joined.select(
        *vectors.columns, F.sqrt(squared_distance(n_dims)).alias("distance")
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared norm of ``whitening @ (vector - centre)``. ``whitening`` is lower triangular and row-major."""
    rows = (
        " + ".join(
            f"whitening[{row * n_dims + col}] * (vector[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({row}, 2)" for row in rows))


def _refit(
    batches: Iterator[pa.RecordBatch], floors: Sequence[float], support: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = [
            _fit_inner_shells(shells.values.flatten().to_numpy(), floors, support)
            for shells in batch["shells"]
        ]
        centres, whitenings, log_dets = map(list, zip(*fits))
        yield pa.record_batch(
            {
                "scope": batch["scope"],
                "start": batch["start"],
                "centre": centres,
                "whitening": whitenings,
                "log_det": log_dets,
                "settled": batch["log_det"].to_numpy() - log_dets < MIN_GAIN,
            }
        )


def _fit_inner_shells(
    moments: np.ndarray, floors: Sequence[float], support: float
) -> tuple[np.ndarray, np.ndarray, float]:
    upper_indices = np.triu_indices(len(floors) + 1)
    shell_moments = moments.reshape(-1, len(upper_indices[0]))
    counts = shell_moments[:, 0]
    support_size = np.ceil(support * counts.sum())
    shell_weights = np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)
    means = np.zeros((len(floors) + 1,) * 2)
    means[upper_indices] = means.T[upper_indices] = (
        shell_weights @ shell_moments / support_size
    )
    centre = means[0, 1:]
    cholesky_factor = np.linalg.cholesky(
        means[1:, 1:] - np.outer(centre, centre) + np.diag(np.square(floors))
    )
    return (
        centre,
        np.linalg.inv(cholesky_factor).ravel(),
        2 * float(np.log(cholesky_factor.diagonal()).sum()),
    )
