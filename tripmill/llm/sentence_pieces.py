"""SentencePiece encoding, using a streaming Viterbi search, and decoding.

For a unigram model, the encoding is the highest-scoring path of pieces. For a BPE model, it is the unique path on
which every adjacent pair of pieces re-encodes to the same pair in isolation. One search handles both, by scoring
pieces for unigram and rejecting invalid transitions for BPE. The ids match those of the ``sentencepiece`` library,
which is used only to load the model and normalize text.
"""

from array import array
from collections.abc import Iterator
from itertools import repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmill.llm.texts import (
    to_bytes_list,
    flatten_bytes,
    apply_text_udf,
    to_struct_array,
)
from tripmill.llm.word_cache import WordCache, cache_per_worker

# The symbol that SentencePiece uses to represent a space.
SPACE_SYMBOL = "▁"

# Maximum number of transition checks between adjacent pieces cached per worker (about 40 MB).
MAX_CACHED_TRANSITIONS = 1_000_000

_START = -1

# Viterbi state at a position: the best path's score, its last piece id, that piece's length (the backpointer), and
# the longest suffix of the preceding text that is a prefix of some piece.
Step = tuple[float, int, int, str]

_FIRST_STEP = (0.0, _START, 0, "")


class SentencePieceTokenizer:
    """Provides column expressions for encoding and decoding with a SentencePiece model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._encoder = cache_per_worker(spark, PieceEncoder, model_path)
        self._decoder = cache_per_worker(spark, PieceDecoder, model_path)

    def encode(self, text: Column) -> Column:
        """Encode ``text`` to token ids without truncation. Null or empty text yields an empty array."""
        encoder = self._encoder
        return apply_text_udf(lambda texts: encoder()(texts), "array<int>", text)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to text. Null arrays and null, control or out-of-vocabulary ids decode to an empty string."""
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decoder()(id_lists)

        return decode_batch(F.coalesce(ids, F.array()).cast("array<int>"))

    def encode_and_verify(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and a ``restores_text`` round-trip flag, computed in one Python worker."""
        encoder, decoder = self._encoder, self._decoder

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder()(texts)
            return to_struct_array(
                ids=ids, restores_text=pc.equal(decoder()(ids).cast(texts.type), texts)
            )

        return apply_text_udf(round_trip, "ids array<int>, restores_text boolean", text)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids``, the ``restores_text`` round-trip flag and ``n_tokens``.

    Null text is treated as empty. A text does not round-trip if normalization changes it, if the model cannot
    represent one of its characters, or if it contains a literal ``SPACE_SYMBOL``. Other columns are ignored.
    """
    tokenizer = SentencePieceTokenizer(documents.sparkSession, model_path)
    encoded = documents.select(
        "doc_id", tokenizer.encode_and_verify(F.col("text")).alias("found")
    )
    return encoded.select("doc_id", "found.*").withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


class StreamingViterbi:
    """Segments text using ``pieces``, a map of piece to (id, score). Each character of a piece must also be a piece.

    ``window`` holds one step per position since the last committed id. Lookback is bounded by the longest piece, so
    only paths to the last few positions survive. When the window is full and their backpointers converge on one
    boundary, the ids before it are committed and their steps are discarded.

    Out-of-vocabulary characters fall back to ``byte_ids``. If that is empty, each run of them becomes ``unknown_id``.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        is_bpe: bool,
        byte_ids: list[int],
        unknown_id: int,
    ):
        self._merging = is_bpe
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._texts = {piece_id: piece for piece, (piece_id, _) in pieces.items()} | {
            _START: ""
        }
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._longest = max(map(len, pieces))
        self._transitions_left = MAX_CACHED_TRANSITIONS

        # Map each piece prefix to the pieces that are suffixes of it, longest first so that longer pieces win ties.
        # Each entry also caches which pieces are valid predecessors.
        entries = {
            piece: (len(piece), piece_id, score, {})
            for piece, (piece_id, score) in pieces.items()
        }
        self._endings = {
            prefix: tuple(
                filter(
                    None, (entries.get(prefix[start:]) for start in range(len(prefix)))
                )
            )
            for prefix in {
                piece[:length] for piece in pieces for length in range(len(piece) + 1)
            }
        }
        self.window: list[Step] = []
        self._in_window = ""

    def __call__(self, text: str) -> array:
        """Encode ``text`` to ids. Steps for a prefix shared with the previous text are reused, so sort texts first."""
        common_prefix = self._in_window
        window = self.window
        suffix_pieces = self._endings
        is_bpe = self._merging
        while not text.startswith(common_prefix):
            common_prefix = common_prefix[:-1]
        window[:] = window[: len(common_prefix) + 1] if common_prefix else [_FIRST_STEP]
        ids = array("i")
        piece_prefix = window[-1][3]
        capacity = 2 * self._longest

        for character in text[len(common_prefix) :]:
            piece_prefix += character
            while (candidates := suffix_pieces.get(piece_prefix)) is None:
                piece_prefix = piece_prefix[1:]
            best = None
            for length, piece_id, score, transition_cache in candidates:
                previous = window[-length]
                if is_bpe:
                    if (allowed := transition_cache.get(previous[1])) is None:
                        allowed = self._learn_transition(
                            previous[1], piece_id, transition_cache
                        )
                    if allowed:
                        best = (0.0, piece_id, length, piece_prefix)
                        break
                elif best is None or previous[0] + score > best[0]:
                    best = (previous[0] + score, piece_id, length, piece_prefix)

            if best is None:
                self._commit(ids, len(window) - 1)
                self._spell_out(ids, character)
                window[:] = [_FIRST_STEP]
                continue
            window.append(best)
            if len(window) > capacity:
                self._commit(ids, boundary := self._meeting_point())
                del window[:boundary]
                capacity = 2 * max(self._longest, len(window))

        self._in_window = "" if ids else text
        self._commit(ids, len(window) - 1)
        return ids

    def _meeting_point(self) -> int:
        """Return the last window position shared by all surviving paths."""
        heads = set(
            range(len(self.window) - 1 - len(self.window[-1][3]), len(self.window))
        )
        while len(heads) > 1:
            heads.remove(furthest := max(heads))
            heads.add(furthest - self.window[furthest][2])
        return heads.pop()

    def _commit(self, ids: array, position: int) -> None:
        path, window = [], self.window
        while position:
            _, piece_id, length, _ = window[position]
            path.append(piece_id)
            position -= length
        ids.fromlist(path[::-1])

    def _spell_out(self, ids: array, character: str) -> None:
        if self._byte_ids:
            ids.fromlist([self._byte_ids[byte] for byte in character.encode()])
        elif not ids or ids[-1] != self._unknown_id:
            ids.append(self._unknown_id)

    def _learn_transition(
        self, left: int, right: int, transition_cache: dict[int, bool]
    ) -> bool:
        allowed = self._stay_apart(left, right)
        if self._transitions_left:
            transition_cache[left], self._transitions_left = (
                allowed,
                self._transitions_left - 1,
            )
        return allowed

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE merges (highest score first, then leftmost) rebuild both pieces from their characters."""
        symbols = [*self._texts[left], *self._texts[right]]
        n_left_symbols = len(self._texts[left])
        while scores := list(
            map(self._scores.get, map(add, symbols, symbols[1:]), repeat(-inf))
        ):
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            if merge_index + 1 == n_left_symbols:
                return False
            n_left_symbols -= merge_index < n_left_symbols
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return n_left_symbols <= 1 and len(symbols) == n_left_symbols + 1


class PieceEncoder:
    """Encodes batches of texts. Out-of-vocabulary characters use byte fallback if available, or else the unknown id.

    A model is treated as BPE if all of its scores are integers (negated merge ranks).
    """

    def __init__(self, model_file: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_SYMBOL, " "): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._search = StreamingViterbi(
            pieces,
            is_bpe,
            list(filter(model.is_byte, range(len(model)))),
            model.unk_id(),
        )
        # If no piece spans a word boundary, all paths converge there and words can be encoded independently.
        self._by_word = not any(" " in piece.lstrip(" ") for piece in pieces)
        self._cache = WordCache(max_words=690_000)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._model.normalize(text.decode(errors="replace")).replace(
                SPACE_SYMBOL, " "
            )
            for text in to_bytes_list(texts)
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_space = data == 32
        split_offsets = (
            np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            if self._by_word
            else offsets
        )
        return self._cache.ids(data, offsets, split_offsets, self._encode)

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        return (self._search(word.decode()).tobytes() for word in words)


class PieceDecoder:
    """Decodes batches of id lists. Invalid UTF-8 sequences are replaced with U+FFFD."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._prefix = model.normalize("a").removesuffix("a").replace(SPACE_SYMBOL, " ")
        self._surfaces = pa.array(
            [
                *(_piece_to_bytes(model, piece_id) for piece_id in range(len(model))),
                b"",
            ],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.values.fill_null(-1).to_numpy().view(np.uint32),
            len(self._surfaces) - 1,
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, self._surfaces.take(ids)), b""
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in to_bytes_list(joined)
        ]
        return pa.array(texts, pa.string())


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE_SYMBOL, " ").encode()
