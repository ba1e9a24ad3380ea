"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside tokens, plus ``coupling`` for each pair of
adjacent inside tokens. Any two-tag linear-chain CRF whose sequences start and end outside can be written this way.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.texts import NormalizedWords, WordBatch, sizes_to_offsets, owners

# Token features: the whole token, its five- and three-letter prefixes, and its three-letter suffix.
WORD, STEM, BEGINNING, ENDING = range(4)

_REGULARIZATION = 0.05
_TRAINING_STEPS = 60
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF. ``weights`` aligns with the sorted hashes in ``features``; unseen features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its whole text."""
        hashes = token_features(words.distinct)
        indices = np.searchsorted(self.features, hashes)
        is_known = np.append(self.features, np.uint64(0))[indices] == hashes
        scores = self.bias + (np.append(self.weights, 0)[indices] * is_known).sum(
            axis=0
        )
        return forward_backward(scores[words.ids], words.offsets, self.coupling)[0]


def token_features(tokens: pa.Array) -> np.ndarray:
    """Return the feature hashes of ``tokens``, with one row per feature type."""
    normalized = NormalizedWords(tokens)
    word_starts = normalized.offsets[:-1]
    word_ends = normalized.offsets[1:]
    starts = np.stack(
        [word_starts, word_starts, word_starts, np.maximum(word_ends - 4, word_starts)]
    )
    ends = np.stack(
        [
            word_ends,
            np.minimum(word_starts + 6, word_ends),
            np.minimum(word_starts + 4, word_ends),
            word_ends,
        ]
    )
    return (
        normalized.part_hashes(starts, ends)
        + np.arange(len(starts), dtype=np.uint64)[:, None]
    )


def fit_tagger(sequences: DataFrame, max_sequences: int = 20_000) -> SpanTagger:
    """Fit the CRF to rows of ``tokens`` and boolean ``tags`` by L2-regularized maximum likelihood.

    Trains on at most ``max_sequences`` rows, sampled by hash. Each row should be about sentence length.
    Null tags are treated as outside, and rows whose arrays are null or differ in length are dropped.
    """
    valid_sequences = sequences.filter(F.size("tokens") == F.size("tags")).select(
        F.transform(
            "tokens",
            lambda token: F.regexp_replace(F.coalesce(token, F.lit("")), r"\s", ""),
        ).alias("tokens"),
        "tags",
    )
    sample = (
        valid_sequences.orderBy(F.xxhash64("tokens", "tags"))
        .limit(max_sequences)
        .toArrow()
    )
    tokens = sample["tokens"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    if not labels.any():
        return SpanTagger(np.empty(0, np.uint64), np.empty(0), -_MAX_SCORE, 0.0)

    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    word_ids, (features, feature_ids) = words.indices.to_numpy(), np.unique(
        token_features(words.dictionary), return_inverse=True
    )
    observed_pairs = (labels[:-1] & labels[1:] & (np.diff(owners(offsets)) == 0)).sum()

    # Minimize the negative log-likelihood with Adagrad. Its gradient is expected minus observed feature counts.
    params = np.zeros(len(features) + 2)
    grad_sq_sum = np.full(len(features) + 2, 1.0)
    params[-2] = np.log(labels.mean()) - 3
    for _ in range(_TRAINING_STEPS):
        scores = params[-2] + params[feature_ids].sum(axis=0)
        marginals, pair_marginals = forward_backward(
            scores[word_ids], offsets, params[-1]
        )
        residuals = np.bincount(word_ids, marginals - labels)
        feature_grad = np.bincount(
            feature_ids.ravel(), np.tile(residuals, len(feature_ids))
        )
        grad = (
            np.append(
                feature_grad, [residuals.sum(), pair_marginals.sum() - observed_pairs]
            )
            + _REGULARIZATION * params
        )
        grad_sq_sum += grad**2
        params -= grad / np.sqrt(grad_sq_sum)
    return SpanTagger(features, params[:-2], float(params[-2]), float(params[-1]))


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token marginals: P(token is inside) and P(token and next token are both inside).

    The texts, delimited by ``offsets``, are concatenated into one chain. Each is followed by a separator token that
    is always outside, which keeps them independent.
    """
    positions = np.arange(len(scores)) + owners(offsets)
    odds = np.zeros(len(scores) + len(offsets))
    transition_factor = np.exp(coupling)
    odds[positions] = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    forward = _forward(odds, transition_factor)[positions]
    backward = _forward(odds[::-1], transition_factor)[::-1][positions + 1]
    in_in = forward * transition_factor * backward
    in_out = forward
    outside = 1 + backward
    return (in_in + in_out) / (in_in + in_out + outside), in_in / (
        in_in + in_out + outside
    )


def _forward(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute the forward messages: each token's odds of being inside, given the tokens up to it.

    The chain is split into blocks, and each pass is vectorized across them. The first pass multiplies each block's
    transition matrices to derive the incoming message for every block. The second then computes the exact messages.
    """
    block_size = isqrt(len(odds) // 16) + 1
    steps = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    outside, inside = np.eye(2)[:, :, None]
    for step in steps:
        outside, inside = (
            outside + inside,
            (outside + transition_factor * inside) * step,
        )
        outside, inside = outside / outside[0], inside / outside[0]
    incoming = [0.0]
    for out_out, in_out, out_in, in_in in zip(
        *np.broadcast_to(outside, inside.shape).tolist(), *inside.tolist()
    ):
        incoming.append(
            (out_in + in_in * incoming[-1]) / (out_out + in_out * incoming[-1])
        )
    message = np.array(incoming[:-1])
    for step in steps:
        step *= (1 + transition_factor * message) / (1 + message)
        message = step
    return steps.T.ravel()[: len(odds)]
