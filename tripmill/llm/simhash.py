"""SimHash near-duplicate detection using a grid range join on segment popcounts.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. Each point is replicated to the grid cells within half the maximum distance, so every matching pair
shares at least one cell, where the fingerprints are compared exactly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmill.llm.steps import ROW_KEY, corpus_steps, with_row_key, row_key
from tripmill.llm.texts import to_bytes_list, apply_text_udf
from tripmill.operators.components import connected_components, link_to_min_node
from tripmill.operators.frames import first_per_key, spread
from tripmill.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Cells with more fingerprints than this are split into tiles and compared across several tasks.
TILE_ROWS = 2048

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle,
    and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(doc.lower().split(), shingle_words)
                for doc in to_bytes_list(texts)
            ],
            pa.int64(),
        )

    return apply_text_udf(fingerprint_batch, "long", text)


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    majority_bits = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE > len(hashes) / 2
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are matched like any other. ``component_id`` is null only if every id in the group is null.
    """
    with corpus_steps(documents.sparkSession) as persist_result:
        members = _assign_components(documents, shingle_words, max_distance)
        component_ids = materialize(
            members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        return persist_result(
            members.join(component_ids, "component").select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id (nulls last), with all its columns."""
    with corpus_steps(documents.sparkSession) as persist_result:
        row_counts = (
            _assign_components(documents, shingle_words, max_distance)
            .groupBy("component", "doc_id", *ROW_KEY)
            .count()
        )
        canonical_keys = persist_result(
            first_per_key(
                row_counts, ["component"], [F.isnull("doc_id"), *ROW_KEY]
            ).select(*ROW_KEY, "count")
        )
    deduplicated = with_row_key(documents).join(
        canonical_keys.filter("count = 1"), ROW_KEY, "left_semi"
    )
    if not (duplicate_keys := canonical_keys.filter("count > 1")).isEmpty():
        duplicates = with_row_key(documents).join(duplicate_keys, ROW_KEY, "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(duplicates, ROW_KEY, [F.xxhash64(F.to_json("document"))])
        )
    return deduplicated.select("document.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row its ``component``. Exact duplicates share a fingerprint, so they count once in the edge search."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", *row_key(), fingerprint_col))
    # Two Python operators in one task would double each executor's workers, which persist and grow in later jobs.
    edges = materialize(find_spanning_edges(fingerprints, max_distance))
    components = connected_components(edges).toDF("fingerprint", "component")
    joined = fingerprints.join(components, "fingerprint", "left")
    return materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def find_spanning_edges(
    df: DataFrame, max_distance: int, segment_bits: int = 2, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    At distance 2, two-bit segments leave one in 10^10 unrelated pairs as candidates, using about 49 cells per
    fingerprint. Wider segments (4, 8 or 16 bits) need fewer cells but more comparisons.
    """
    points = (
        df.select("fingerprint")
        .distinct()
        .withColumn("point", _popcounts(F.col("fingerprint"), segment_bits))
    )
    points = materialize(points)
    cells = F.explode(
        _cells_within_radius(F.col("point"), (max_distance + 1) // 2, segment_bits)
    ).alias("cell")

    # A cell has a fixed number of neighbours, so only points shared by several fingerprints can cause skew.
    shared_points = points.groupBy("point").count().filter("count > 1")
    tile_counts = (
        shared_points.select(cells, "count")
        .groupBy("cell")
        .agg(F.ceil(F.sum("count") / tile_rows).alias("tiles"))
    )
    cell_members = spread(points, "fingerprint").select("fingerprint", cells)
    cell_members = cell_members.join(
        materialize(tile_counts.filter("tiles > 1")), "cell", "left"
    ).fillna({"tiles": 1})
    tiled = cell_members.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), tiles) as own",
        "explode(sequence(0, tiles - 1)) as to",
    )
    buckets = tiled.selectExpr(
        "xxhash64(cell, least(own, to), greatest(own, to)) as meeting", "fingerprint"
    )
    sorted_buckets = buckets.repartition("meeting").sortWithinPartitions("meeting")
    return sorted_buckets.mapInArrow(
        partial(_verify_candidate_edges, max_distance=max_distance), "a long, b long"
    )


def _popcounts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment of ``bits`` with its popcount, packing all coordinates into one long."""
    # Count the top segment separately, because summing it in place could overflow.
    low_bit_mask = sum(
        1 << offset for offset in range(0, 64 - segment_bits, segment_bits)
    )
    counts = sum(
        F.shiftrightunsigned(bits, shift).bitwiseAND(low_bit_mask)
        for shift in range(segment_bits)
    )
    top_count = F.bit_count(F.shiftrightunsigned(bits, 64 - segment_bits)).cast("long")
    return counts.bitwiseOR(F.shiftleft(top_count, 64 - segment_bits))


def _cells_within_radius(point: Column, radius: int, segment_bits: int) -> Column:
    """Return the grid cells within Manhattan distance ``radius`` of ``point``."""

    def get_neighbourhood(cell: Column) -> Column:
        neighbourhood = [cell]
        for offset in range(0, 64, segment_bits):
            count = F.shiftrightunsigned(cell, offset).bitwiseAND(
                (1 << segment_bits) - 1
            )
            for delta, in_bounds in ((-1, count > 0), (1, count < segment_bits)):
                neighbourhood.append(
                    F.when(
                        in_bounds,
                        cell.bitwiseXOR(
                            F.shiftleft(count.bitwiseXOR(count + delta), offset)
                        ),
                    )
                )
        return F.array_compact(F.array(*neighbourhood))

    cells = get_neighbourhood(point) if radius else F.array(point)
    for _ in range(radius - 1):
        cells = F.array_distinct(F.flatten(F.transform(cells, get_neighbourhood)))
    return cells


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each ``meeting`` bucket and yield a spanning forest of the matching pairs.

    The rows of each bucket must be contiguous.
    """
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        carryover_mask = buckets == batch["meeting"][0].as_py()
        buckets = np.concatenate([buckets[carryover_mask], batch["meeting"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[carryover_mask], batch["fingerprint"].to_numpy()]
        )
        edges = np.empty((2, 0), np.int64)
        indices = np.arange(len(fingerprints) - 1)
        offset = 1
        while len(indices := indices[buckets[indices] == buckets[indices + offset]]):
            matches = indices[
                np.bitwise_count(
                    (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                        np.uint64
                    )
                )
                <= max_distance
            ]
            edges = np.hstack(
                [edges, [fingerprints[matches], fingerprints[matches + offset]]]
            )
            if edges.shape[1] > 4 * len(fingerprints):
                edges = np.stack(link_to_min_node(edges).columns)
            offset += 1
            indices = indices[indices + offset < len(fingerprints)]
        yield link_to_min_node(edges)
