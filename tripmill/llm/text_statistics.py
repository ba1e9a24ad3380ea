"""Word, character, line and repetition counts for texts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripmill.llm.texts import (
    NOT_SPACE,
    WordBatch,
    to_bytes_list,
    owners,
    apply_text_udf,
    reduce_segments,
    to_struct_array,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# The byte values included in each count. Values 128 to 191 are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        value for value in range(256) if NOT_SPACE[value] and not 128 <= value < 192
    ),
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[value in members for members in _BYTE_CLASSES.values()] for value in range(256)],
    float,
)

COUNT_FIELDS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def text_statistics(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text, all zero for null. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words; capitals and punctuation are ASCII only. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any word trigram that occurs more than once in the text, including its first occurrence.
    """
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in COUNT_FIELDS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, NOT_SPACE)
    counts = [
        np.diff(words.offsets),
        *np.array(
            [_byte_and_line_counts(text) for text in to_bytes_list(texts)], np.int64
        ).T,
    ]
    return to_struct_array(
        **dict(zip(COUNT_FIELDS, [*counts, _count_repeated_words(words)]))
    )


def _byte_and_line_counts(text: bytes) -> list:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [*class_counts.tolist(), len(lines), len(lines) - len(set(lines))]


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    text_idx = owners(words.offsets)
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_idx[:-last_offset] == text_idx[last_offset:])
    keys = np.stack(
        [
            text_idx[starts],
            *(words.ids[starts + step] for step in range(REPEAT_WINDOW)),
        ],
        axis=1,
    )
    key_type = pa.binary(keys.itemsize * keys.shape[1])
    ngrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(text_idx), np.int64)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = 1
    return reduce_segments(is_repeated, words.offsets)
