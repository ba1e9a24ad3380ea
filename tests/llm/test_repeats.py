import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import brute, corpus
from tripmill.llm.plans import repeated_passages
from tripmill.llm.repeats import find_repeats, remove_repeats
from tripmill.llm.steps import row_key
from tripmill.llm.suffix_index import SuffixIndex, build_suffix_entries
from tripmill.session import configured


def overlapping_excerpts(length):
    """Generate rows with overlapping excerpts of one source, roughly ``length`` long, plus periodic texts."""
    rng = random.Random(length)
    source = corpus.generate_text("source", 3 * length, "de")
    starts = [rng.randrange(len(source)) for _ in range(60)]
    texts = [
        corpus.generate_text(i, 9)
        + source[i : i + rng.randint(length // 2, 2 * length)]
        for i in starts
    ]
    texts += [
        "".join(
            rng.choice(["ab", "abc", "é"]) * rng.randint(1, length) for _ in range(5)
        )
        for _ in range(8)
    ]
    for size in (length - 1, length):
        texts += [
            f"{delimiter}{corpus.generate_text(size)[:size]}{delimiter}"
            for delimiter in "12"
        ]
    return [
        *enumerate(texts),
        (99, corpus.LONG_TEXT[65_300:66_200]),
        (98, "z" * length),
        (97, "y" * (length + 1)),
    ]


@pytest.mark.parametrize(("length", "batches"), [(400, 3), (45, 4)])
def test_repeated_byte_spans_match_reference(spark, length, batches):
    rows = corpus.EDGE_CASE_ROWS + overlapping_excerpts(length)
    # Small range partitions and Arrow batches force many adjacent suffixes to fall across a boundary.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with configured(spark, small_partition_conf):
        actual = find_repeats(
            corpus.create_dataframe(spark, rows), length, batches
        ).collect()
    all_spans = brute.repeated_spans([text for _, text in rows], length)
    expected = Counter(
        (row[0], brute.remove_spans(row[1], spans), *spans)
        for row, spans in zip(rows, all_spans)
    )
    assert (
        Counter(
            (row.document.doc_id, bytes(row.kept), *map(tuple, row.spans))
            for row in actual
        )
        == expected
    )


def test_removes_union_of_repeated_word_and_byte_spans(spark):
    rows = corpus.EDGE_CASE_ROWS + overlapping_excerpts(400)
    texts = [(text or "").encode() for _, text in rows]
    windows = []
    for text in texts:
        words = list(re.finditer(rb"\S+", text))
        ngrams = (words[i : i + 51] for i in range(len(words) - 50))
        windows.append(
            [
                (
                    b" ".join(word[0] for word in ngram),
                    ngram[0].start(),
                    ngram[-1].end(),
                )
                for ngram in ngrams
            ]
        )
    counts = Counter(window[0] for doc_windows in windows for window in doc_windows)
    expected = Counter()
    for row, text, doc_windows, spans in zip(
        rows, texts, windows, brute.repeated_spans([row[1] for row in rows], 400)
    ):
        mask = bytearray(len(text))
        for start, stop in [
            *spans,
            *(window[1:] for window in doc_windows if counts[window[0]] > 1),
        ]:
            mask[start:stop] = b"x" * (stop - start)
        merged_spans = [match.span() for match in re.finditer(b"x+", mask)]
        expected[row[0], brute.remove_spans(row[1], merged_spans), *merged_spans] += 1

    actual = find_repeats(corpus.create_dataframe(spark, rows), min_words=51).collect()
    assert (
        Counter(
            (row.document.doc_id, bytes(row.kept), *map(tuple, row.spans))
            for row in actual
        )
        == expected
    )


def test_report_includes_metrics_with_and_without_word_matching(spark, tmp_path):
    longer, shorter = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("é", 51), ("s", 50))
    )
    block = "-".join(map(str, range(200)))
    wrapped = longer.replace(" ", "\n")
    assert len(longer.encode()) < 400 <= len(block)
    # Each case is (text, passages removed by byte matching only, passages removed by byte and word matching).
    cases = [
        (f"one {longer} two({block})", [block], [longer, block]),
        (f"three\n{wrapped}", [], [wrapped]),
        (f"four {shorter} five[{block}]", [block], [block]),
        (f"six {shorter}", [], []),
        (None, [], []),
    ]
    pq.write_table(
        corpus.table([(i, case[0]) for i, case in enumerate(cases)]),
        tmp_path / "documents.parquet",
    )

    def compute_metrics(text, passages):
        for passage in passages:
            text = text.replace(passage, "")
        return (
            len("".join(passages).encode()),
            len(passages),
            sha256(text.encode()).hexdigest(),
        )

    report_df = repeated_passages(spark, tmp_path)
    metric_cols = ["n_removed", "n_spans", "kept_sha256"]
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        *metric_cols,
        *(f"{name}_with_words" for name in metric_cols),
    ]
    assert sorted(report_df.collect()) == [
        (
            i,
            len((text or "").encode()),
            *compute_metrics(text or "", by_bytes),
            *compute_metrics(text or "", by_both),
        )
        for i, (text, by_bytes, by_both) in enumerate(cases)
    ]


def test_finds_repeated_words_across_chunk_boundaries(spark):
    words = [f"w{i}" for i in range(17_000)]
    excerpts = [words[8191:8242], words[16_360:16_430], words[-51:]]
    texts = [" ".join(words), *map("\t".join, excerpts)]
    actual = (
        find_repeats(
            corpus.create_dataframe(spark, list(enumerate(texts))), min_words=51
        )
        .orderBy("document.doc_id")
        .collect()
    )
    removed_words = [
        [row.document.text[start:stop].split() for start, stop in row.spans]
        for row in actual
    ]
    assert removed_words == [excerpts, *([excerpt] for excerpt in excerpts)]
    assert [(row.byte_spans, bytes(row.byte_kept)) for row in actual] == [
        ([], text.encode()) for text in texts
    ]


def test_remove_repeats_respects_utf8_boundaries_and_preserves_clean_rows(spark):
    shared = corpus.generate_text("shared")
    rows = list(
        enumerate(
            [
                f"one ä{shared}ä end",
                f"two Ĥ{shared}ö end",
                shared,
                None,
                "",
                "\ufffd clean",
            ],
            1,
        )
    )
    documents = corpus.create_dataframe(spark, rows)
    result_df = remove_repeats(documents)
    assert result_df.dtypes == documents.dtypes
    assert sorted(row[:2] for row in result_df.collect()) == [
        (1, "one  end"),
        (2, "two  end"),
        *rows[3:],
    ]


def test_suffix_index_merges_levels_logarithmically_and_matches_across_batches(spark):
    index = SuffixIndex()
    level_counts = []
    matched_ids = []
    for i in range(4):
        batch_df = corpus.create_dataframe(
            spark, [(i, corpus.generate_text(i % 3, 2000))]
        )
        chunks_df = batch_df.select(
            *row_key(), F.expr("0L as origin"), F.expr("binary(text) as data")
        )
        result_df = index.add(build_suffix_entries(chunks_df, 400))
        matched_ids.append(
            {row.row_id for row in result_df.filter("repeated").collect()}
        )
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1]
    assert matched_ids == [set(), set(), set(), {0, 3}]
