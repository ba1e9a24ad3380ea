import gc
import weakref
from array import array

import numpy as np
import pyarrow as pa
import pytest

from tripmill.llm.byte_pairs import TextEncoder
from tripmill.llm.plans import PACKING_VOCABULARY_FILE, SENTENCEPIECE_MODEL_FILE
from tripmill.llm.sentence_pieces import PieceEncoder
from tripmill.llm.tables import get_tokenizer_path
from tripmill.llm.texts import flatten_bytes
from tripmill.llm.word_cache import MAX_CACHED_WORD_BYTES, WordCache


class ByteTokenizer:
    """Test tokenizer that uses byte values as token IDs and records cache misses."""

    def __init__(self, max_words):
        self.cache, self.asked = WordCache(max_words), []

    def __call__(self, *texts):
        data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
        return self.cache.ids(
            data, offsets, np.flatnonzero(data == 32), self.encode
        ).to_pylist()

    def encode(self, words):
        self.asked.append(words)
        return (array("i", list(word)).tobytes() for word in words)


@pytest.mark.parametrize("max_words", [0, 7, 10_000])
def test_token_ids_are_independent_of_cache_state(max_words):
    rng = np.random.default_rng(1)
    tokenizer = ByteTokenizer(max_words)
    for _ in range(30):
        texts = [
            bytes(rng.choice(list(b"ab\0\xff "), size).tolist())
            for size in rng.integers(0, 80, 6)
        ]
        assert tokenizer(*texts) == list(map(list, texts))


def test_encodes_only_uncached_and_oversized_words_in_sorted_order():
    tokenizer = ByteTokenizer(10)
    long_word = b" " + b"x" * MAX_CACHED_WORD_BYTES
    tokenizer(b" pear fig pear" + long_word)
    tokenizer(b" plum fig" + long_word, b" pear")
    assert tokenizer.asked == [[b" fig", b" pear", long_word], [b" plum", long_word]]


def test_full_cache_does_not_store_new_words():
    tokenizer = ByteTokenizer(2)
    tokenizer(b" a b c")
    tokenizer(b" a b c")
    assert tokenizer.asked[-1] == [b" c"]


def test_hash_collisions_do_not_affect_token_ids():
    tokenizer = ByteTokenizer(10)
    colliding_words = [b"a", b"a\0", b"\0", b"\0\0"]
    for _ in range(3):
        assert tokenizer(*colliding_words) == list(map(list, colliding_words))


def test_empty_texts_have_no_token_ids():
    assert ByteTokenizer(10)(b"", b"") == [[], []]


@pytest.mark.parametrize(
    ("build", "name"),
    [(TextEncoder, PACKING_VOCABULARY_FILE), (PieceEncoder, SENTENCEPIECE_MODEL_FILE)],
)
def test_encoder_is_freed_without_cyclic_gc(build, name):
    with open(get_tokenizer_path(name), "rb") as file:
        encoder = build(file.read())
    encoder(pa.array([b"a few words"]))
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()
