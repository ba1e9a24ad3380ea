"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.session import materialize

# Maximum number of edges a task processes at a time (16 MB).
MAX_TASK_EDGES = 1_000_000

_EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by one of its member nodes.

    In each iteration, tasks reduce their edges to a spanning forest, and every node then merges into a randomly
    ranked neighbour. The graph shrinks by a constant factor each time, regardless of its diameter.
    The remaining graph is solved in a single task only once it has at most ``max_task_edges`` edges.
    """
    to_forest = partial(_spanning_forests, chunk_edges=max_task_edges)
    leader_maps: list[DataFrame] = []
    while True:
        edges = materialize(edges.select("a", "b").mapInArrow(to_forest, _EDGE_SCHEMA))
        if edges.count() <= max_task_edges:
            break
        leader_maps.append(
            materialize(_lowest_ranked_neighbours(edges, seed=len(leader_maps)))
        )
        contracted = edges.join(leader_maps[-1].toDF("a", "new_a"), "a").join(
            leader_maps[-1].toDF("b", "new_b"), "b"
        )
        edges = contracted.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) as a", "greatest(new_a, new_b) as b"
        )
        edges = edges.distinct()

    components = materialize(
        edges.coalesce(1).mapInArrow(to_forest, _EDGE_SCHEMA).toDF("node", "component")
    )
    for leader_map in reversed(leader_maps):
        labelled = leader_map.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = materialize(
            labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def _lowest_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) as (node, leader)")
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        edge_count += batch.num_rows
        if edge_count > chunk_edges:
            yield link_to_min_node(np.hstack(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield link_to_min_node(np.hstack(chunk))


def link_to_min_node(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node in its connected component within ``edges``."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"a": nodes, "b": nodes[root]})
