"""A log-structured index of sparse suffix arrays, each sorted across the cluster.

A *window* is a substring of the minimum length that counts as a duplicate. Each window selects one of its first
suffixes by content alone (a minimizer), so equal windows select equal suffixes, and only selected suffixes are
indexed. An entry represents the consecutive windows that selected its suffix:

- ``prefix``: the suffix's first bytes, used as the sort key;
- ``digest``: a 128-bit hash of all the text its windows cover, used as the tie-breaker;
- ``ROW_KEY`` and ``origin``: the source text chunk;
- ``start`` and ``stop``: the range of document positions where its windows begin;
- ``run_stop``: greater than ``stop`` in periodic text, where the entry also represents the equal ones that follow.

Comparing adjacent sorted entries is sufficient. Equal digests indicate a long match, and the windows are ``repeated``.
If only the prefixes are equal, some windows may be duplicates, so they are ``undecided``. All other windows are unique.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from tripmill.llm.steps import ROW_KEY
from tripmill.llm.texts import iter_chunk_slices, flatten_bytes
from tripmill.session import release_materialized, materialize

PREFIX_BYTES = 32
CHUNK_BYTES = 1 << 16
CHUNK_KEY = [*ROW_KEY, "origin"]

_SORT_COLUMNS = ["prefix", "digest"]
_POSITION_COLUMNS = [*CHUNK_KEY, "start", "stop", "run_stop"]
_ENTRY_SCHEMA = "prefix binary, digest binary, " + ", ".join(
    f"{name} long" for name in _POSITION_COLUMNS
)
_FLAG_COLUMNS = ["repeated", "undecided", "at_edge"]

_HASH_MULTIPLIER = 0x9E3779B1

# Chunks are sampled in groups totalling less than four times the chunk size limit.
_POSITION_MASK = np.uint32(4 * CHUNK_BYTES - 1)

# Levels are merged unless the older one is larger by more than this factor.
_LEVEL_GROWTH_FACTOR = 1.5


class SuffixIndex:
    """The suffix arrays of all indexed batches, stored in ``levels`` of geometrically decreasing size.

    To resume in another application, write the levels as tables and pass them back in.
    """

    def __init__(self, levels: Sequence[DataFrame] = ()):
        self.levels = list(levels)

    def add(self, entries: DataFrame) -> DataFrame:
        """Index a batch from ``build_suffix_entries`` and return the resulting matches in both new and existing text.

        The batch is sorted into a suffix array and merge-scanned against every level. Levels of similar or smaller
        size are compacted with it, so each entry is rewritten a logarithmic number of times.
        """
        batch = materialize(scan_sorted(entries))
        size, levels_to_merge = batch.count(), []
        while (
            self.levels
            and (level_size := self.levels[-1].count()) <= _LEVEL_GROWTH_FACTOR * size
        ):
            size += level_size
            levels_to_merge.append(self.levels.pop())

        scans = [batch]
        if self.levels:
            scans.append(
                materialize(filter_match_candidates(scan_sorted(batch, self.levels)))
            )
        if levels_to_merge:
            scans.append(materialize(scan_sorted(batch, levels_to_merge)))
        new_matches = materialize(reduce(DataFrame.union, map(matches, scans)))
        self.levels.append(scans.pop(-1 if levels_to_merge else 0))
        release_materialized(*scans, *levels_to_merge)
        return new_matches


def build_suffix_entries(
    chunks: DataFrame, window: int, depth: int = PREFIX_BYTES, width: int = 1
) -> DataFrame:
    """Build index entries from text chunks, each with ``CHUNK_KEY`` and at least one window of ``data``.

    Text consists of symbols of ``width`` bytes; ``window``, ``depth`` and all positions are measured in symbols.
    A window selects among the suffixes that have ``depth`` symbols inside it, so a greater depth gives more entries.
    Prefixes longer than ``PREFIX_BYTES`` are hashed.
    """

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slices in batched(iter_chunk_slices(batch["data"], CHUNK_BYTES), 16):
                yield pa.concat_batches(
                    [
                        _build_entry_batch(batch[rows], window, depth, width)
                        for rows in slices
                    ]
                )

    return chunks.mapInArrow(sample_suffixes, _ENTRY_SCHEMA)


def scan_sorted(entries: DataFrame, levels: Sequence[DataFrame] = ()) -> DataFrame:
    """Merge ``entries`` with any ``levels`` in suffix order and flag matches between adjacent entries.

    With levels, only matches between an entry and a level are reported. Skewed keys are salted with their source
    partition id to split them across range partitions. Entries flagged ``at_edge`` have a neighbour in another partition.
    """
    inputs = [
        df.select(*_SORT_COLUMNS, *_POSITION_COLUMNS, F.lit(df is entries).alias("new"))
        for df in (entries, *levels)
    ]
    merged = reduce(DataFrame.union, inputs).withColumn("task", F.spark_partition_id())
    sorted_entries = (
        merged.repartitionByRange(*_SORT_COLUMNS, "task")
        .drop("task")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    schema = _ENTRY_SCHEMA + "".join(f", {name} boolean" for name in _FLAG_COLUMNS)
    return sorted_entries.mapInArrow(
        partial(_compare_neighbours, across_only=bool(levels)), schema
    )


def filter_match_candidates(scanned: DataFrame) -> DataFrame:
    """Filter a scan to the entries that ``matches`` needs."""
    return scanned.filter(" or ".join(_FLAG_COLUMNS))


def matches(scanned: DataFrame) -> DataFrame:
    """Return a materialized scan's ``repeated`` and ``undecided`` positions, including cross-partition matches."""
    prefix_window = Window.partitionBy("prefix")
    boundary_entries = scanned.filter("at_edge").withColumns(
        {
            "repeated": F.count("*").over(
                prefix_window.orderBy("digest").rangeBetween(0, 0)
            )
            > 1,
            "undecided": F.min("digest").over(prefix_window)
            != F.max("digest").over(prefix_window),
        }
    )
    return (
        scanned.union(boundary_entries)
        .filter("repeated or undecided")
        .select(*_POSITION_COLUMNS, "repeated", "undecided")
    )


def _build_entry_batch(
    chunks: pa.RecordBatch, window: int, depth: int, width: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(chunks["data"])
    offsets //= width
    text = data.tobytes()
    ends = offsets[1:] - window + 1
    minimizers = _minimizers(text, window - depth + 1, depth, width)[: ends[-1]]
    segment_lengths = np.diff(np.stack([offsets[:-1], ends], axis=1).ravel())
    is_entry_start = np.repeat(
        np.resize([True, False], len(segment_lengths)), segment_lengths
    )
    is_entry_start[1:] &= minimizers[1:] != minimizers[:-1]
    is_entry_start[offsets[:-1]] = True
    start = np.flatnonzero(is_entry_start)
    chunk_idx = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.append(start[1:], len(text)), ends[chunk_idx])

    bounds = zip((start * width).tolist(), ((stop + window - 1) * width).tolist())
    digests = pa.array(
        [xxh3_128_digest(text[first:last]) for first, last in bounds], pa.binary()
    )
    run_starts = np.flatnonzero(
        np.append(True, ~_equals_next(digests) | (chunk_idx[:-1] != chunk_idx[1:]))
    )
    run_stop = stop[np.append(run_starts[1:], len(stop)) - 1]
    chunk_idx, start, stop = chunk_idx[run_starts], start[run_starts], stop[run_starts]

    prefixes = (
        text[suffix : suffix + depth * width]
        for suffix in (minimizers[start] * width).tolist()
    )
    prefixes = list(
        map(xxh3_64_digest, prefixes) if depth * width > PREFIX_BYTES else prefixes
    )
    shift = (chunks["origin"].to_numpy() - offsets[:-1])[chunk_idx]
    return pa.record_batch(
        {"prefix": pa.array(prefixes, pa.binary()), "digest": digests.take(run_starts)}
        | {name: chunks[name].take(chunk_idx) for name in CHUNK_KEY}
        | {"start": start + shift, "stop": stop + shift, "run_stop": run_stop + shift}
    )


def _minimizers(text: bytes, num_candidates: int, depth: int, width: int) -> np.ndarray:
    """For each position, locate the first of the next ``num_candidates`` suffixes with the minimum prefix hash.

    Hashing as much of ``depth`` as doubling allows stops runs with a short period from yielding a suffix per period.
    """
    ranks = np.ndarray(
        (len(text) - 4) // width + 1, "<u4", text, strides=width
    ) * np.uint32(_HASH_MULTIPLIER)
    ranks ^= ranks >> 15
    scratch = np.empty_like(ranks)
    span = -(-4 // width)
    while 2 * span <= depth:
        combined = np.multiply(
            ranks[:-span],
            np.uint32(pow(_HASH_MULTIPLIER, span, 1 << 32)),
            out=scratch[:-span],
        )
        combined += ranks[span:]
        ranks, scratch, span = combined, ranks[:-span], 2 * span

    # Pack the position into the low bits of each rank, so the minimum also gives the argmin.
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint32)
    span = 1
    while step := min(span, num_candidates - span):
        ranks, scratch = (
            np.minimum(ranks[:-step], ranks[step:], out=scratch[:-step]),
            ranks[:-step],
        )
        span += step
    return ranks & _POSITION_MASK


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], across_only: bool
) -> Iterator[pa.RecordBatch]:
    """Flag matches between adjacent entries, carrying each batch's last entry and its flags over to the next batch."""
    pending_rows = []
    pending_flags = np.array([False, False, True])
    for batch in batches:
        rows = pa.concat_batches([*pending_rows, batch])
        is_candidate = _equals_next(rows["prefix"])
        same_digest = _equals_next(rows["digest"])
        flags = np.zeros((len(_FLAG_COLUMNS), len(rows)), bool)
        if across_only:
            is_candidate = is_candidate & ~_equals_next(rows["new"])
        else:
            flags[0] = rows["run_stop"].to_numpy() > rows["stop"].to_numpy()
        pair_flags = np.stack([is_candidate & same_digest, is_candidate & ~same_digest])
        flags[:2, :-1] |= pair_flags
        flags[:2, 1:] |= pair_flags
        flags[:, 0] |= pending_flags
        yield _with_flags(rows[:-1], flags[:, :-1])
        pending_rows = [rows.take([len(rows) - 1])]
        pending_flags = flags[:, -1]
    for last_row in pending_rows:
        yield _with_flags(last_row, (pending_flags | [False, False, True])[:, None])


def _with_flags(rows: pa.RecordBatch, flags: np.ndarray) -> pa.RecordBatch:
    entries = rows.drop_columns("new")
    return pa.record_batch(
        [*entries.columns, *flags], names=[*entries.column_names, *_FLAG_COLUMNS]
    )


def _equals_next(values: pa.Array) -> np.ndarray:
    return pc.equal(values[:-1], values[1:]).to_numpy(zero_copy_only=False)
