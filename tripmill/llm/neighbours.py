"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

The index is sharded by id, so duplicate vectors do not cause skew. Each task takes one shard and one block of queries,
retrieves every code within a Hamming radius of each query, and reranks the candidates by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.binary_codes import (
    CODE_BITS,
    BinaryQuantizer,
    MultiIndexHashTables,
    fit_quantizer,
)
from tripmill.llm.steps import corpus_steps
from tripmill.operators.frames import spread
from tripmill.session import materialize

SHARD_ROWS = 1 << 14

_ENCODED_SCHEMA = "vec_id long, vector array<double>, code long"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, bits_apart long"


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` vectors, stored in ``rows`` with columns ``vec_id``, ``vector`` and ``code``."""

    rows: DataFrame
    size: int
    coder: BinaryQuantizer

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.97,
        radius: int | None = None,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        Queries use the same schema and validation as the indexed table. A query never matches its own id, and ties
        go to the smaller id. If ``radius`` is not given, it is calibrated to reach the target ``recall``.
        Queries with fewer than ``k`` results are retried with a larger radius until they have ``k`` results or
        have scanned the whole index.
        """
        with corpus_steps(queries_df.sparkSession) as materialize_result:
            pending_df = (
                materialize(_encode_vectors(_get_valid_vectors(queries_df), self.coder))
                if self.size
                else self.rows
            )
            radius = (
                self.radius_for(pending_df, k, recall) if radius is None else radius
            )
            result_dfs, radius_step = [], 4
            while True:
                neighbours_df = materialize(
                    _top_k_per_query(self._probe(pending_df, k, radius, shard_rows), k)
                )
                completed_ids_df = neighbours_df.filter(F.col("rank") == k).select(
                    F.col("query_id").alias("vec_id")
                )
                pending_df = materialize(
                    pending_df.join(completed_ids_df, "vec_id", "left_anti")
                )
                if radius >= CODE_BITS or pending_df.isEmpty():
                    break
                result_dfs.append(
                    neighbours_df.join(completed_ids_df.toDF("query_id"), "query_id")
                )
                radius, radius_step = (
                    min(radius + radius_step, CODE_BITS),
                    4 * radius_step,
                )
            for result_df in result_dfs:
                neighbours_df = neighbours_df.unionByName(result_df)
            return materialize_result(
                neighbours_df.select("query_id", "rank", "vec_id", "score")
            )

    def radius_for(
        self,
        encoded_queries_df: DataFrame,
        k: int,
        recall: float,
        max_queries: int = 256,
    ) -> int:
        """Return the smallest Hamming radius that reaches ``recall`` on a sample of at most ``max_queries`` queries.

        Ground-truth neighbours are computed by brute force over all rows.
        """
        sample = (
            encoded_queries_df.orderBy(F.xxhash64("vec_id"))
            .limit(max_queries)
            .toArrow()
        )
        if not len(sample) or self.size <= k:
            return CODE_BITS
        queries = _VectorBatch(sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _VectorBatch(pa.table(batch))
                cosines = queries.units() @ rows.units().T
                thresholds = np.sort(cosines, axis=1)[:, -min(k + 1, len(batch))] - 1e-9
                yield from _rerank_candidates(
                    queries,
                    rows,
                    map(np.flatnonzero, cosines >= thresholds[:, None]),
                    k,
                ).to_batches()

        hamming_distances = (
            _top_k_per_query(
                self.rows.mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA), k
            )
            .toArrow()["bits_apart"]
            .to_numpy()
        )
        return int(np.quantile(hamming_distances, recall, method="inverted_cdf"))

    def _probe(
        self, queries_df: DataFrame, k: int, radius: int, shard_rows: int
    ) -> DataFrame:
        def search_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
            rows = _VectorBatch(shard_table)
            queries = _VectorBatch(query_table)
            hash_tables = MultiIndexHashTables(rows.codes)
            return _rerank_candidates(
                queries,
                rows,
                (hash_tables.within(code, radius) for code in queries.codes),
                k,
            )

        bucket_counts = {
            "shard": max(ceil(self.size / shard_rows), 1),
            "block": max(ceil(queries_df.count() / shard_rows), 1),
        }

        def partition_and_replicate(
            rows: DataFrame, partition_col: str, replica_col: str
        ):
            rows = rows.withColumn(
                partition_col,
                F.pmod(F.hash("vec_id"), F.lit(bucket_counts[partition_col])),
            )
            rows = rows.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
            )
            return spread(rows, "shard", "block").groupBy("shard", "block")

        cogrouped = partition_and_replicate(self.rows, "shard", "block").cogroup(
            partition_and_replicate(
                queries_df.toDF(*queries_df.columns), "block", "shard"
            )
        )
        return cogrouped.applyInArrow(search_shard, _NEIGHBOURS_SCHEMA)


def build_index(embeddings_df: DataFrame, max_sample: int = 10_000) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, fitting the quantizer on at most ``max_sample`` hash-sampled rows.

    Rows are dropped if their id is null, or their vector is null, all zeros, or has a null or non-finite component.
    Ids are deduplicated by keeping the smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    with corpus_steps(embeddings_df.sparkSession) as materialize_result:
        vectors_df = materialize(_get_valid_vectors(embeddings_df))
        num_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = (
            vectors_df.orderBy(F.xxhash64("vec_id"))
            .limit(max_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )
        quantizer = fit_quantizer(
            _normalize_rows(_to_matrix(sample, dim)) if num_vectors else np.ones((1, 1))
        )
        return VectorIndex(
            materialize_result(_encode_vectors(vectors_df, quantizer)),
            num_vectors,
            quantizer,
        )


def _get_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    vectors_df = embeddings_df.selectExpr(
        "cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as vector"
    )
    is_valid = "vec_id is not null and forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    return (
        vectors_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _encode_vectors(vectors_df: DataFrame, quantizer: BinaryQuantizer) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], len(quantizer.centre))
            padded = pa.FixedSizeListArray.from_arrays(
                matrix.ravel(), matrix.shape[1]
            ).cast(pa.list_(pa.float64()))
            codes = quantizer(_normalize_rows(matrix)).view(np.int64)
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": padded, "code": codes}
            )

    return vectors_df.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > dim:
        raise ValueError(
            f"A query has more than the {dim} components of the indexed vectors."
        )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to prevent overflow when squaring. Using powers of two preserves cosine similarities exactly."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _VectorBatch:
    """A batch of encoded vectors as NumPy arrays."""

    def __init__(self, rows: pa.Table):
        vectors = rows["vector"].combine_chunks()
        self.ids = rows["vec_id"].to_numpy()
        self.codes = rows["code"].to_numpy().view(np.uint64)
        self.values = _rescale_rows(
            _to_matrix(vectors, len(vectors[0]) if len(rows) else 1)
        )
        self.norms = np.linalg.norm(self.values, axis=1)

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _rerank_candidates(
    queries: _VectorBatch, rows: _VectorBatch, candidates: Iterator[np.ndarray], k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates by cosine similarity. Identical vectors get bit-identical scores."""
    top_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for query_index, row_indices in enumerate(candidates):
        row_indices = row_indices[rows.ids[row_indices] != queries.ids[query_index]]
        dot_products = (rows.values[row_indices] * queries.values[query_index]).sum(
            axis=1
        )
        cosines = dot_products / (rows.norms[row_indices] * queries.norms[query_index])
        top_k = np.lexsort((rows.ids[row_indices], -cosines))[:k]
        top_indices.append(row_indices[top_k])
        scores.append(cosines[top_k])
    query_indices = np.repeat(
        np.arange(-1, len(queries.ids)), list(map(len, top_indices))
    )
    top_indices = np.concatenate(top_indices)
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": rows.ids[top_indices],
            "score": np.concatenate(scores),
            "bits_apart": np.bitwise_count(
                queries.codes[query_indices] ^ rows.codes[top_indices]
            ).astype(np.int64),
        }
    )
