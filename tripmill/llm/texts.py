"""Array views of a text batch for use in Python workers: bytes, words and normalized characters."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm.steps import text_bytes

CHUNK_BYTES = 1 << 20

# Lookup tables of word bytes: everything except ASCII whitespace, or only alphanumeric and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_PUNCTUATION = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_BASE = 0x9E3779B97F4A7C15


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of ``text`` in chunks of about 1 MB, without splitting any text."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return apply_in_chunks(text_bytes(text))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` bytes plus one text, then release unused Arrow memory."""
    starts = np.flatnonzero(
        np.diff(flatten_bytes(texts)[1][:-1] // chunk_bytes, prepend=-1)
    )
    yield from (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert the texts to a list of Python ``bytes``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce ``values`` within each segment, returning zero for empty segments."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=0)
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that their high bits depend on all input bits."""
    return (values ^ (values >> 32)) * np.uint64(_BASE)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordBatch:
    """The dictionary-encoded words of a text batch, so each ``distinct`` word is processed only once.

    Word ``i`` is ``distinct[ids[i]]``, located at ``data[starts[i]:stops[i]]``; ``offsets`` delimits each text's words.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        self.data, self.byte_offsets = flatten_bytes(texts)
        in_word = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        encoded = unflatten_bytes(
            self.data[in_word], sizes_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary


class NormalizedWords:
    """Lowercased words, filtered to letters, marks and digits and padded with a space on each side.

    ``offsets`` delimits each word's characters, including padding. Input words must not contain whitespace.
    """

    def __init__(self, words: pa.Array):
        padded = b"  ".join([b"", *to_bytes_list(words), b""])[1:-1].decode(
            errors="replace"
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        lowercase_map, is_letter = np.zeros(
            (2, code_points.max(initial=32) + 1), np.uint32
        )
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            major_category = category(chr(code_point))[0]
            lowercase_map[code_point] = (
                ord(chr(code_point).lower()[0])
                if major_category in "LMN" or code_point == 32
                else 0
            )
            is_letter[code_point] = major_category == "L"
        code_points = code_points[lowercase_map[code_points] > 0]
        self.offsets = np.append(
            np.flatnonzero(code_points == 32)[::2], len(code_points)
        )
        self.letters = reduce_segments(is_letter[code_points], self.offsets).astype(
            np.int64
        )
        self.points = lowercase_map[code_points].astype(np.uint64)

    def gram_hashes(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_n``, yield the n-gram hash at each character and whether it ends within that word."""
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.points)
        )
        hashes = np.zeros_like(self.points)
        for n in range(1, max_n + 1):
            hashes = mix_hash_bits(hashes + np.roll(self.points, 1 - n))
            yield hashes, remaining >= n if n > 1 else self.points != 32

    def part_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of each substring ``[start, stop)``."""
        powers = np.full(len(self.points), _BASE, np.uint64).cumprod()
        inverses = np.full(
            len(self.points), pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self.points * powers).cumsum()]
        )
        return mix_hash_bits(
            (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
        )
