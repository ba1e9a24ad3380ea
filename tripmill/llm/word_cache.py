"""A cache that tokenizes each distinct word once per Python worker, for tokenizers whose tokens never span words."""

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tripmill.llm.texts import (
    to_bytes_list,
    unflatten_bytes,
    flatten_bytes,
    reduce_segments,
)

MAX_CACHED_WORD_BYTES = 24

# Takes sorted words and returns each word's token ids as packed 32-bit integers.
WordEncoder = Callable[[list[bytes]], Iterable[bytes]]

_BYTE_WEIGHTS = np.random.default_rng(0).integers(
    1 << 64, size=MAX_CACHED_WORD_BYTES, dtype=np.uint64
)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Any], vocabulary_path: str
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily builds ``factory(vocabulary)`` once per Python worker.

    The vocabulary file is only a few megabytes and is broadcast, so executors do not need a local copy.
    """
    with open(vocabulary_path, "rb") as file:
        broadcast = spark.sparkContext.broadcast({"vocabulary": file.read()})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["vocabulary"])
        return cache["built"]

    return get_or_create


class WordCache:
    """Caches the token ids of words in flat arrays (about 50 bytes per word) for vectorized batch lookups.

    Words are looked up by hash and then compared, so a collision only causes a word to be tokenized again. Long
    words and words beyond the ``max_words`` limit are not cached, so they are also tokenized again.
    """

    def __init__(self, max_words: int):
        self._room = max_words
        # The empty word is a sentinel with the minimum hash and no ids, so every binary search finds an entry.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_points: np.ndarray,
        encode: WordEncoder,
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``, delimited by ``offsets`` and split into words at ``split_points``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[split_points] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary, encode).take(words.indices)
        )
        text_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), ids.view(np.int32)
        )

    def _look_up(self, words: pa.Array, encode: WordEncoder) -> pa.Array:
        hashes = _hash_words(words)
        hash_order = hashes.argsort()
        cache_idx = np.empty(len(words), np.int32)
        cache_idx[hash_order] = self._places[
            np.searchsorted(self._sorted_hashes, hashes[hash_order], "right") - 1
        ]
        misses = pc.indices_nonzero(pc.not_equal(self._words.take(cache_idx), words))
        misses = misses.take(pc.sort_indices(words.take(misses))).to_numpy()

        new_words = words.take(misses)
        new_ids = pa.array(list(encode(to_bytes_list(new_words))), pa.large_binary())
        self._remember(new_words, new_ids, hashes[misses])
        source_idx = np.arange(len(words))
        source_idx[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([self._ids.take(cache_idx), new_ids]).take(source_idx)

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        to_cache = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )[: self._room]
        if not len(to_cache):
            return
        to_cache = to_cache[hashes[to_cache].argsort()]
        insert_idx = np.searchsorted(self._sorted_hashes, hashes[to_cache], "right")
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_idx, hashes[to_cache]
        )
        self._places = np.insert(
            self._places, insert_idx, len(self._words) + np.arange(len(to_cache))
        )
        self._words = pa.concat_arrays([self._words, words.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        self._room -= len(to_cache)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    position_in_word = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return reduce_segments(
        _BYTE_WEIGHTS.take(position_in_word, mode="clip") * data, offsets
    )
