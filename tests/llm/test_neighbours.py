import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute
from tripmill.llm import plans
from tripmill.llm.binary_codes import MultiIndexHashTables
from tripmill.llm.neighbours import build_index


def embeddings(spark, rows):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": list(vectors), "code": ids, "vector": ids}
        )
    )


def recall(actual, expected):
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    assert len(actual) == len(scores) == sum(map(len, expected.values()))
    true_scores = {
        (query_id, vec_id): score
        for query_id in expected
        for vec_id, score in expected[query_id]
    }
    assert all(
        scores[pair] == pytest.approx(true_scores[pair], abs=1e-12)
        for pair in scores.keys() & true_scores
    )
    return len(scores.keys() & true_scores) / len(true_scores)


@pytest.mark.parametrize("size", [0, 1, 300, 5000])
def test_probing_retrieves_all_codes_within_hamming_radius(size):
    rng = np.random.default_rng(size)
    query = rng.integers(0, 2**64, dtype=np.uint64)
    codes = (
        query
        ^ np.packbits(rng.random((size, 64)) < rng.random((size, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    tables = MultiIndexHashTables(codes)
    for radius in range(65):
        assert np.array_equal(
            tables.within(query, radius),
            np.flatnonzero(np.bitwise_count(codes ^ query) <= radius),
        )


def test_recall_on_embeddings_table(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = brute.nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert (
        recall(plans.nearest_embeddings(spark, medium_dir).collect(), expected) >= 0.9
    )


def test_recall_across_shards_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 100))[rng.integers(30, size=900)] + 0.4 * rng.normal(
        size=(900, 100)
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors))
    actual = (
        build_index(df, max_sample=300)
        .search(df.filter("vec_id < 400"), 5, shard_rows=250)
        .collect()
    )
    assert (
        recall(
            actual, brute.nearest_neighbours(dict(enumerate(vectors)), range(400), 5)
        )
        >= 0.9
    )
    assert [row.vec_id for row in sorted(actual) if row.query_id == 6] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_search_ignores_invalid_vectors_and_expands_small_radius(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [-1e-300]),
        (3, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 50), (None, [1.0, 0.0])]
    )
    actual = (
        build_index(df)
        .search(df.filter("vec_id % 50 = 0"), 5, radius=44)
        .orderBy("rank")
        .collect()
    )
    assert actual == [
        (0, 1, 3, 1.0),
        (0, 2, 1, pytest.approx(0.5**0.5)),
        (0, 3, 2, -1.0),
    ]
