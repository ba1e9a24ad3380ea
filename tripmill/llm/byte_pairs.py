"""Encoding text to token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tripmill.llm.texts import flatten_bytes, sizes_to_offsets
from tripmill.llm.word_cache import WordCache

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((value for value in range(256) if value not in _PRINTABLE), 0x100)
)

# Byte values that cannot start a UTF-8 whitespace or control character.
_IS_WORD_START = np.array(
    [value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3) for value in range(256)]
)

# A short, space-prefixed word in scripts below U+0800, where all Unicode versions in use classify letters identically.
_PLAIN_WORD_PATTERN = rb" [!-~\xC3-\xDF][\x00-\xDF]{0,63}"


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A byte-level tokenizer always starts a new token at the space before a word, so its output is cached per word.
    If its ids also equal its merge ranks, plain words use ``tiktoken``, which gives the same ids several times faster.
    """

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        config = json.loads(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _splits_before_words(config)
        self._ranks = (
            _BatchBpeEncoder(config)
            if self._by_word and _ids_are_ranks(config["model"])
            else None
        )
        self._cache = WordCache(max_words=340_000)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        space_offsets = (
            np.flatnonzero(data[:-1] == 32) if self._by_word else offsets[:0]
        )
        encode = self._encode_mostly_by_rank if self._ranks else self._encode
        return self._cache.ids(
            data,
            offsets,
            space_offsets[_IS_WORD_START[data[space_offsets + 1]]],
            encode,
        )

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(words, 512):
            texts = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield array("i", encoding.ids).tobytes()

    def _encode_mostly_by_rank(self, words: list[bytes]) -> Iterator[bytes]:
        plain_mask = list(map(bool, map(self._ranks.accepts, words)))
        plain_ids = self._ranks.encode(list(compress(words, plain_mask)))
        fallback_ids = self._encode(
            [word for word, is_plain in zip(words, plain_mask) if not is_plain]
        )
        return (
            next(plain_ids if is_plain else fallback_ids) for is_plain in plain_mask
        )


class _BatchBpeEncoder:
    """Encodes a batch of plain words in a single ``tiktoken`` call."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        tokens = sorted(vocabulary, key=vocabulary.get)[
            : 256 + len(config["model"]["merges"])
        ]
        ranks = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): rank
            for rank, token in enumerate(tokens)
        }
        self._merger = Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.array(list(map(len, tokens)))
        lookaheads = (
            b"(?!.*%s)" % re.escape(token["content"].encode())
            for token in config["added_tokens"]
        )
        self.accepts = re.compile(
            b"".join([*lookaheads, _PLAIN_WORD_PATTERN]), re.DOTALL
        ).fullmatch

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        ids = np.array(
            self._merger.encode_ordinary(b"".join(words).decode("utf-8", "replace")),
            np.int32,
        )
        sizes = [
            len(word if word.isascii() else word.decode("utf-8", "replace").encode())
            for word in words
        ]
        offsets = 4 * np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        packed = ids.tobytes()
        return (packed[start:stop] for start, stop in pairwise(offsets.tolist()))


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _ids_are_ranks(model: dict) -> bool:
    merged = ("".join(pair).replace(" ", "") for pair in model.get("merges", ()))
    return model["type"] == "BPE" and all(
        model["vocab"].get(token) == rank for rank, token in enumerate(merged, 256)
    )
