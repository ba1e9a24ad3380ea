"""Best-fit packing of documents into fixed-length sequences, splitting only documents longer than a sequence.

Best-fit decreasing treats chunks of equal length as interchangeable, so it only needs the histogram of chunk lengths.
It runs on that histogram, whose size is independent of the corpus, and Spark then assigns each chunk its position.
The result matches a single sequential pass over the corpus, avoiding the wasted space of per-partition packing.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.byte_pairs import TextEncoder
from tripmill.llm.steps import text_bytes
from tripmill.llm.texts import (
    iter_chunk_slices,
    unflatten_bytes,
    sizes_to_offsets,
    owners,
)
from tripmill.llm.word_cache import cache_per_worker
from tripmill.operators.frames import broadcast_if_small
from tripmill.operators.ordered import with_running_totals
from tripmill.session import materialize

# Chunks of equal length are numbered in blocks of about this size, spreading common lengths over tasks to avoid skew.
PIECES_PER_BLOCK = 1000

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    documents_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and pack documents, returning the ``tokenize_and_chunk`` columns plus ``sequence_id`` and ``offset``."""
    return pack(
        tokenize_and_chunk(documents_df, tokenizer_path, capacity, end_id), capacity
    )


def tokenize_and_chunk(
    documents_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. The output columns are ``doc_id``, ``piece`` (0-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). Each row is a
    separate document regardless of its id; a null or empty text yields only ``end_id``. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        documents_df.sparkSession, TextEncoder, tokenizer_path
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"]):
                yield _chunk_tokens(
                    batch["doc_id"][row_slice],
                    get_encoder()(batch["text"][row_slice]),
                    capacity,
                    end_id,
                )

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), text_bytes(F.col("text")).alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECES)


def _chunk_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_offsets = tokens.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(tokens.values.to_numpy(), token_offsets[1:], end_id).astype(
        "<u4"
    )
    num_full_chunks, remainders = np.divmod(np.diff(token_offsets), capacity)
    first_chunk_indices = sizes_to_offsets(num_full_chunks + 1)
    doc_indices = owners(first_chunk_indices)
    chunk_indices = (
        np.arange(len(doc_indices)) - first_chunk_indices[doc_indices]
    ).astype(np.int32)
    chunk_lengths = np.where(chunk_indices == 0, remainders[doc_indices] + 1, capacity)
    chunk_offsets = sizes_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_offsets[:-1]
            - chunk_offsets[first_chunk_indices[doc_indices]],
            "length": chunk_lengths,
            "ids": unflatten_bytes(token_ids.view(np.uint8), 4 * chunk_offsets).cast(
                pa.binary()
            ),
        }
    )


def pack(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a 0-based ``sequence_id`` and an ``offset`` within it, using best-fit decreasing on ``length``.

    Existing columns with those two names are overwritten; all others are preserved. Rows of equal length, including
    duplicates, are placed in hash order. Raises ``ValueError`` if a length is null or outside 1..capacity.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    placements = np.array(best_fit_decreasing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements_df = chunks_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    block_counts_sql = ", ".join(
        str(1 + histogram.get(length, 0) // PIECES_PER_BLOCK)
        for length in range(capacity + 1)
    )
    hashed_df = chunks_df.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
    )
    hashed_df = hashed_df.withColumn(
        "block", F.expr(f"pmod(draw, array({block_counts_sql})[length])")
    )
    numbered_df = with_running_totals(
        hashed_df, ["length"], "block", ["draw"], {"turn": F.lit(1)}
    )
    joined_df = numbered_df.join(
        broadcast_if_small(placements_df, len(placements)), "length"
    )
    return (
        joined_df.withColumn("place", F.expr("turn - 1 - placed_before"))
        .filter("place >= 0 and place < sequences * per_sequence")
        .selectExpr(
            "row.*",
            "first_sequence + place div per_sequence as sequence_id",
            "first_offset + place % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """An assignment of the next chunks of one length to a range of equally full sequences, ``per_sequence`` each."""

    length: int
    placed_before: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place ``histogram[length]`` chunks of each length, longest first, each in the fullest sequence that fits it.

    A sequence that just received a chunk remains the best fit until the next chunk no longer fits, so runs of
    chunks and sequences are assigned in one step. Each length adds at most two sequence ranges.
    """
    open_bins = OpenBins(capacity)
    num_sequences = 0
    placements = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_remaining := count - num_placed:
            free_space = open_bins.tightest(length) or capacity
            per_sequence = min(free_space // length, num_remaining)
            if free_space == capacity:
                sequences = range(
                    num_sequences,
                    num_sequences := num_sequences + num_remaining // per_sequence,
                )
            else:
                sequences = open_bins.take(free_space, num_remaining // per_sequence)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    sequences.start,
                    len(sequences),
                    per_sequence,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_sequence * length, sequences)
            num_placed += per_sequence * len(sequences)
    return placements


class OpenBins:
    """Sequence ranges keyed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if there is none. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, sequences: range) -> None:
        """Register sequences that have ``free_space`` remaining."""
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._refresh(free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` sequences that have ``free_space`` remaining."""
        sequences = self._ranges[free_space].pop()
        self._refresh(free_space)
        self.add(free_space, sequences[max_count:])
        return sequences[:max_count]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
