import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.brute import group_by_key
from tests.llm import brute, corpus
from tripmill.llm import packing, plans
from tripmill.llm.byte_pairs import TextEncoder
from tripmill.llm.tables import get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(plans.PACKING_VOCABULARY_FILE)


@pytest.mark.parametrize("seed", range(40))
def test_histogram_packing_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))],
        k=rng.randint(0, 300),
    )
    sequence_lengths = Counter()
    for step in packing.best_fit_decreasing(Counter(lengths), capacity):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert sequence_lengths[sequence_id] == step.first_offset
            sequence_lengths[sequence_id] += step.per_sequence * step.length
    assert sorted(sequence_lengths.values()) == brute.best_fit_fills(lengths, capacity)


def test_cached_word_encoding_matches_full_text_tokenization(vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \n\t'sA1.é\u00a0\u2003\x85\x1c語🙂я",
        "  ",
        " ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [
        f"x a{chr(code_point)}1 {chr(code_point)}." for code_point in range(0x800)
    ]
    with open(vocabulary, "rb") as file:
        actual = TextEncoder(file.read())(
            corpus.table(list(enumerate(texts)))["text"].combine_chunks()
        )
    expected = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path, vocabulary):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *((i, corpus.generate_text(i, 9 * i)) for i in range(60)),
    ]
    rows += [(100 + n_words, " a" * n_words) for n_words in (1022, 1023, 1024, 2047)]
    pq.write_table(corpus.table(rows), tmp_path / "documents.parquet")
    actual = plans.packed_pieces(spark, tmp_path).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    assert Counter(row[:5] for row in actual) == Counter(expected)

    sequences = group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in actual
    ).values()
    for pieces in sequences:
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    sequence_lengths = sorted(
        sum(length for _, length in pieces) for pieces in sequences
    )
    assert sequence_lengths == brute.best_fit_fills(
        [row.length for row in actual], 1024
    )


def test_assemble_sequences_concatenates_pieces_in_order(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 3)
    documents = corpus.create_dataframe(
        spark, [(i, " a" * (2 + 2 * (i % 2))) for i in range(20)]
    )
    sequences = packing.assemble_sequences(
        packing.pack_documents(documents, vocabulary, 8, end_id=2)
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(20)
    )
    assert {(*np.frombuffer(row.ids, "<u4"), *row.offsets) for row in sequences} == {
        (*[257] * 4, 2, 257, 257, 2, 0, 5)
    }


def test_pack_rejects_oversized_or_null_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(spark.sql("SELECT explode(array(1, 9, null)) AS length"), 8)
