"""Byte-exact substring deduplication: remove every passage that occurs more than once in a corpus.

The suffix index resolves the interior of long matches and rules out unique text. Unresolved regions, mostly match
boundaries, are re-sorted with denser suffix sampling and greater sort depth, ending with one suffix per window.
Word-level matching uses an additional suffix array in which each word's hash is one symbol.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripmill.llm.steps import ROW_KEY, corpus_steps, with_row_key, row_key, text_bytes
from tripmill.llm.suffix_index import (
    PREFIX_BYTES,
    CHUNK_BYTES,
    CHUNK_KEY,
    SuffixIndex,
    matches,
    filter_match_candidates,
    scan_sorted,
    build_suffix_entries,
)
from tripmill.llm.texts import (
    NOT_SPACE,
    WordBatch,
    to_bytes_list,
    unflatten_bytes,
    apply_text_udf,
)
from tripmill.session import configured, release_materialized, materialize

MIN_BYTES = 400

# Candidate suffixes per window in each refinement pass. Fewer candidates mean denser sampling and a deeper sort.
_REFINEMENT_FACTORS = (64, 8, 1)

_CODE_BYTES = 8

# Initial sort depth for word suffixes. Unrelated texts rarely share a prefix of this many words.
_PREFIX_WORDS = 8

# Hashes and positions have high cardinality, so Parquet dictionary encoding only adds overhead.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def find_repeats(
    documents_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    num_batches: int = 3,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct, with its duplicate ``spans`` and the remaining bytes in ``kept``.

    A byte of UTF-8 text is a duplicate if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in any row, overlapping or not. Spans are the sorted, maximal ``(start, stop)`` runs of such bytes.
    Null and short texts have no spans. Each row is a separate occurrence, so identical rows duplicate each other.
    The corpus is indexed in ``num_batches`` batches; the batch count does not affect the result.

    If ``min_words`` is set, runs of that many words that also occur elsewhere count as duplicates too, regardless of
    byte length. Words are split on ASCII whitespace and compared by 64-bit hash.
    ``byte_spans`` and ``byte_kept`` hold the results for ``min_bytes`` alone.
    """
    spans = byte_spans = F.coalesce("spans", F.array())
    texts_df = documents_df.select(*row_key(), text_bytes(F.col("text")).alias("data"))
    spans_df = with_row_key(documents_df).join(
        _find_repeated_spans(texts_df, min_bytes, PREFIX_BYTES, num_batches),
        ROW_KEY,
        "left",
    )
    if min_words is not None:
        word_spans_df = _find_repeated_word_spans(documents_df, min_words)
        spans_df = spans_df.join(
            word_spans_df.withColumnRenamed("spans", "coded"), ROW_KEY, "left"
        )
        data = F.when(F.isnotnull("coded"), text_bytes(F.col("document.text")))
        spans = F.arrow_udf(
            _merge_word_spans, "array<struct<start: bigint, stop: bigint>>"
        )(spans, "coded", data)
    spans_df = spans_df.select(
        "document", spans.alias("spans"), byte_spans.alias("byte_spans")
    )
    deduped, byte_deduped = (
        F.array_join(_text_outside_spans(name), "").cast("binary")
        for name in ("spans", "byte_spans")
    )
    return spans_df.select(
        "document",
        "spans",
        deduped.alias("kept"),
        "byte_spans",
        byte_deduped.alias("byte_kept"),
    )


def remove_repeats(
    documents_df: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove duplicate spans from each document's text. Other columns and rows without spans are unchanged.

    Partially removed UTF-8 characters are dropped entirely, as are documents reduced to whitespace.
    """
    valid_segments = F.transform(
        _text_outside_spans(),
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
    )
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(
        F.array_join(valid_segments, "")
    )
    deduped_df = find_repeats(documents_df, min_bytes, min_words=min_words).select(
        "document", "spans", text.alias("text")
    )
    filtered_df = deduped_df.filter((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _text_outside_spans(spans: str = "spans") -> Column:
    """Return the segments of ``document.text`` outside ``spans``, as strings that may start or end mid-character."""

    def extract_segments(data: Column) -> Column:
        starts = F.array_prepend(f"{spans}.stop", 0)
        stops = F.array_append(f"{spans}.start", F.length(data).cast("long"))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    # Wrap the text in a single-element array so it is converted to bytes once rather than once per span.
    return F.transform(F.array(text_bytes(F.col("document.text"))), extract_segments)[0]


def _find_repeated_word_spans(documents_df: DataFrame, window_size: int) -> DataFrame:
    """Return the ``spans``, as word offsets, covered by duplicate runs of ``window_size`` words."""
    with corpus_steps(documents_df.sparkSession) as materialize_result, configured(
        documents_df.sparkSession, _NO_DICTIONARY_ENCODING
    ):
        # Materialize the word hashes because they are read twice. This also avoids a second Python worker per task.
        hashed_df = materialize_result(
            documents_df.select(
                *row_key(),
                apply_text_udf(_hash_words, "binary", F.col("text")).alias("data"),
            )
        )
    spans_df = _find_repeated_spans(
        hashed_df, window_size, min(_PREFIX_WORDS, window_size), width=_CODE_BYTES
    )
    release_materialized(hashed_df)
    return spans_df


def _hash_words(texts: pa.Array) -> pa.Array:
    """Return the concatenated word hashes of each text."""
    words = WordBatch(texts, NOT_SPACE)
    hashes = np.fromiter(map(xxh3_64_intdigest, to_bytes_list(words.distinct)), "<u8")
    return unflatten_bytes(hashes[words.ids], words.offsets * _CODE_BYTES).cast(
        pa.binary()
    )


def _merge_word_spans(spans: pa.Array, coded: pa.Array, texts: pa.Array) -> pa.Array:
    """Convert each text's word spans (``coded``) to byte offsets and merge them with its byte ``spans``."""
    merged_spans = spans.to_pylist()
    for row_index, word_spans in enumerate(coded.to_pylist()):
        if word_spans:
            in_word = np.frombuffer(texts[row_index].as_py().translate(NOT_SPACE), bool)
            word_bounds, is_duplicate = _find_true_runs(in_word), np.zeros(
                len(in_word), bool
            )
            for word_span in word_spans:
                is_duplicate[
                    word_bounds[word_span["start"], 0] : word_bounds[
                        word_span["stop"] - 1, 1
                    ]
                ] = True
            for span in merged_spans[row_index]:
                is_duplicate[span["start"] : span["stop"]] = True
            merged_spans[row_index] = [
                {"start": start, "stop": stop}
                for start, stop in _find_true_runs(is_duplicate).tolist()
            ]
    return pa.array(
        merged_spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _find_repeated_spans(
    texts: DataFrame,
    window_size: int,
    initial_depth: int,
    num_batches: int = 1,
    width: int = 1,
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows. Spans and windows are measured in ``width``-byte symbols."""
    if not PREFIX_BYTES <= window_size * width <= CHUNK_BYTES:
        raise ValueError(
            f"The least length of a repeat must be from {PREFIX_BYTES} to {CHUNK_BYTES} bytes."
        )
    with corpus_steps(texts.sparkSession) as materialize_result, configured(
        texts.sparkSession, _NO_DICTIONARY_ENCODING
    ):
        chunks_df = _chunk_texts(texts, window_size, width)
        match_dfs = [
            _find_matches_with_index(
                build_suffix_entries(chunks_df, window_size, initial_depth, width),
                num_batches,
            )
        ]
        for depth in [
            window_size + 1 - factor
            for factor in _REFINEMENT_FACTORS
            if window_size + 1 - factor > initial_depth
        ]:
            chunks_df = materialize(
                _get_unresolved_chunks(chunks_df, match_dfs[-1], window_size, width)
            )
            match_dfs.append(
                _find_matches_in_suffix_array(
                    build_suffix_entries(chunks_df, window_size, depth, width)
                )
            )

        duplicates_df = reduce(DataFrame.union, match_dfs).filter("repeated")
        ranges_df = duplicates_df.select(
            *ROW_KEY, "start", (F.col("run_stop") + window_size - 1).alias("stop")
        )
        return materialize_result(_merge_ranges(ranges_df, ROW_KEY))


def _chunk_texts(texts: DataFrame, window_size: int, width: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so that each window lies in exactly one chunk."""
    texts = texts.filter(F.length("data") >= window_size * width)
    chunk_offsets = F.expr(
        f"explode(sequence(0L, length(data) div {width} - {window_size}, {CHUNK_BYTES // width}))"
    )
    chunk = F.expr(
        f"substring(data, origin * {width} + 1, {CHUNK_BYTES + (window_size - 1) * width})"
    )
    return texts.withColumn("origin", chunk_offsets).select(
        *CHUNK_KEY, chunk.alias("data")
    )


def _find_matches_with_index(entries_df: DataFrame, num_batches: int) -> DataFrame:
    entries_df, index = materialize(entries_df), SuffixIndex()
    if num_batches == 1:
        match_dfs = [_find_matches_in_suffix_array(entries_df)]
    else:
        batch_col = F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_batches))
        match_dfs = [
            index.add(entries_df.filter(batch_col == batch_id))
            for batch_id in range(num_batches)
        ]
    release_materialized(entries_df, *index.levels)
    return reduce(DataFrame.union, match_dfs)


def _find_matches_in_suffix_array(entries_df: DataFrame) -> DataFrame:
    """Find matches within one suffix array. No later batch needs it, so only match candidates are materialized."""
    return matches(materialize(filter_match_candidates(scan_sorted(entries_df))))


def _get_unresolved_chunks(
    chunks_df: DataFrame, matches_df: DataFrame, window_size: int, width: int
) -> DataFrame:
    unresolved_df = _merge_ranges(matches_df.filter("undecided"), CHUNK_KEY)
    chunk_sql = f"substring(data, (start - origin) * {width} + 1, (stop - start + {window_size - 1}) * {width})"
    return (
        chunks_df.join(unresolved_df, CHUNK_KEY)
        .selectExpr("*", "inline(spans)")
        .selectExpr(*ROW_KEY, "start as origin", f"{chunk_sql} as data")
    )


def _merge_ranges(ranges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``(start, stop)`` ranges into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.select(*keys, "start", "stop")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn(
            "run",
            F.count_if("after_gap").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
