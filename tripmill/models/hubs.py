"""Hub detection: weighted PageRank over each region's cells, with trips as links.

Dangling nodes use the same uniform distribution as teleportation, so the scores are proportional to the solution of
``visits = 1 + damping * (contributions from incoming links)``. This is solved iteratively, then normalized to sum to 1.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.models.cell_graph import MAX_TASK_LINKS, split_by_size
from tripmill.operators.places import cell_links
from tripmill.session import release_materialized, materialize

_STEPS_PER_CHECK = 8


def hub_scores(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Compute the PageRank ``score`` per region and cell, iterating until no relative change exceeds ``tolerance``."""

    def score_region(links: pd.DataFrame) -> pd.DataFrame:
        return _score_in_task(links, damping, tolerance)

    small, large = split_by_size(materialize(cell_links(trips)), max_task_links)
    scores = small.groupBy("region").applyInPandas(
        score_region, "region string, cell string, score double"
    )
    return (
        scores
        if large is None
        else scores.unionByName(_score_with_joins(large, damping, tolerance))
    )


def _score_in_task(
    links: pd.DataFrame, damping: float, tolerance: float
) -> pd.DataFrame:
    cell_indices, cells = pd.factorize(
        pd.concat([links["origin"], links["destination"]])
    )
    origin, destination = cell_indices.reshape(2, -1)
    trips = links["trips"].to_numpy()
    transition_weights = damping * trips / np.bincount(origin, trips)[origin]
    ranks = np.ones(len(cells))
    deltas = np.ones(len(cells))
    while (deltas > tolerance * ranks).any():
        deltas = np.bincount(
            destination, deltas[origin] * transition_weights, len(cells)
        )
        ranks += deltas
    return pd.DataFrame(
        {"region": links["region"].iloc[0], "cell": cells, "score": ranks / ranks.sum()}
    )


def _score_with_joins(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    node_keys = ["region", "cell"]
    outflows = materialize(
        links.groupBy("region", "origin").agg(F.sum("trips").alias("leaving"))
    )
    transitions = materialize(
        links.join(outflows, ["region", "origin"]).selectExpr(
            "region",
            "origin as cell",
            "destination",
            f"{damping}D * trips / leaving as passed_on",
        )
    )
    cells = links.selectExpr(
        "region", "stack(2, origin, destination) as cell"
    ).distinct()
    ranks = initial_ranks = materialize(cells.selectExpr(*node_keys, "1D as visits"))
    converged = False
    while not converged:
        previous_ranks = ranks
        baseline = ranks.withColumnRenamed("visits", "before")
        for _ in range(_STEPS_PER_CHECK):
            contributions = transitions.join(ranks, node_keys).selectExpr(
                "region", "destination", "visits * passed_on"
            )
            ranks = (
                initial_ranks.union(contributions)
                .groupBy(*node_keys)
                .agg(F.sum("visits").alias("visits"))
            )
        ranks = materialize(ranks)
        changed = ranks.join(baseline, node_keys).where(
            f"visits - before > visits * {tolerance * _STEPS_PER_CHECK}"
        )
        converged = changed.isEmpty()
        if previous_ranks is not initial_ranks:
            release_materialized(previous_ranks)
    totals = materialize(ranks.groupBy("region").agg(F.sum("visits").alias("total")))
    return ranks.join(totals, "region").selectExpr(
        *node_keys, "visits / total as score"
    )
