import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import brute, corpus
from tripmill import session
from tripmill.llm import simhash

NEAR_DUPLICATES = [
    (doc_id, corpus.generate_text("base", 3000) + "tail " * doc_id)
    for doc_id in (3, 1, 2)
]
ROWS = [
    *corpus.EDGE_CASE_ROWS,
    *NEAR_DUPLICATES,
    (None, NEAR_DUPLICATES[0][1]),
    (7, corpus.generate_text(7)),
    (8, corpus.generate_text(7).upper()),
]


def test_fingerprints_and_groups_match_brute_force(spark):
    fingerprints = [brute.simhash(text) for _, text in ROWS]
    groups = brute.fingerprint_groups(fingerprints, 2)
    expected = Counter()
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if other in groups[fingerprint] and row[0] is not None
        ]
        expected[doc_id, fingerprint, min(member_ids, default=None)] += 1
    actual = simhash.find_near_duplicate_groups(
        corpus.create_dataframe(spark, ROWS)
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    documents_df = corpus.create_dataframe(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [1, 7, 9000, *range(9003, 9011), 9010, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_each_step_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    plans, original_write = [], session._written

    def capture_plan_and_write(df, parent):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, parent)

    monkeypatch.setattr(session, "_written", capture_plan_and_write)
    simhash.find_near_duplicate_groups(corpus.create_dataframe(spark, NEAR_DUPLICATES))
    assert (
        max(plan.count("MapInArrow") + plan.count("ArrowEvalPython") for plan in plans)
        == 1
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_rows"), [(2, 2, 8), (3, 8, 2048), (1, 4, 2048)]
)
def test_spanning_edges_preserve_components_with_skewed_grid_cells(
    spark, distance, segment_bits, tile_rows
):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([*fingerprints, rng.getrandbits(64)]) ^ flip_mask
        )
    same_cell_masks = (
        sum(3 << 2 * bit for bit in range(7) if pattern >> bit & 1)
        for pattern in rng.sample(range(128), 40)
    )
    fingerprints += [0x5555555555555555 ^ mask for mask in same_cell_masks]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": pa.array(fingerprints, pa.uint64()).view(pa.int64())})
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df, distance, segment_bits, tile_rows
    ).collect()
    components = brute.components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    )
    assert components == brute.fingerprint_groups(fingerprints, distance)
