"""Toxic span detection and document scoring using a conditional random field (CRF) over tokens.

The CRF is trained on labelled tokens. When only documents are labelled, ``label_tokens`` derives weak labels: it tags
tokens in toxic documents whose word or stem is a *cue*, one that occurs significantly and mostly in toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.span_tagger import STEM, WORD, SpanTagger, fit_tagger, token_features
from tripmill.llm.steps import corpus_steps, text_bytes
from tripmill.llm.texts import (
    NOT_PUNCTUATION,
    WordBatch,
    iter_chunk_slices,
    sizes_to_offsets,
    owners,
    apply_text_udf,
    reduce_segments,
    mix_hash_bits,
    to_struct_array,
)
from tripmill.operators.frames import first_per_key, spread
from tripmill.session import materialize

# Cue thresholds: log-likelihood ratio against the base rate, and the fraction of documents with the cue that are toxic.
MIN_CUE_EVIDENCE = 7.0
MIN_CUE_PRECISION = 0.7
MAX_CUES = 100_000

# Number of context tokens on each side of a training sequence's centre token.
_CONTEXT_WINDOW = 4

# Under the prior, a text is about as likely to be toxic as its most toxic token.
_PRIOR_WEIGHTS = np.array([-3.0, 6.0, 0.0, 0.0])

_PREDICTION_SCHEMA = "score double, toxic_tokens double, spans array<struct<start long, stop long, probability double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression ``weights`` that score a text from its aggregated token marginals."""

    tagger: SpanTagger
    weights: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of the full text's ``score`` (0 to 1), expected number of ``toxic_tokens``, and toxic ``spans``.

        A span ``(start, stop, probability)`` is a run of tokens that each have a toxicity probability above 0.5, with
        zero-based code point offsets. Null or empty text has no spans and scores 0.
        """
        return apply_text_udf(self._verdicts, _PREDICTION_SCHEMA, text)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, NOT_PUNCTUATION)
        marginals = self.tagger.marginals(words)
        return to_struct_array(
            score=_sigmoid(_summarize_marginals(words, marginals) @ self.weights)
            * (np.diff(words.offsets) > 0),
            toxic_tokens=reduce_segments(marginals, words.offsets),
            spans=_extract_spans(words, marginals),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    tagger: SpanTagger | None = None,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` full texts, sampled by hash, whose ``doc_id`` has ``toxic`` 0 or 1.

    Null ids and labels are dropped, and conflicting labels resolve to toxic. Without toxic examples every score is low.
    Pass a ``tagger`` trained on hand-labelled tokens to fit only the document score.
    """
    with corpus_steps(documents.sparkSession):
        sample = materialize(
            _sample_training_documents(documents, labels, max_documents)
        )
        tagger = tagger or fit_tagger(label_tokens(sample))

        def extract_features(texts: pa.Array) -> pa.Array:
            words = WordBatch(texts, NOT_PUNCTUATION)
            return pa.array(list(_summarize_marginals(words, tagger.marginals(words))))

        rows = sample.select(
            "family",
            "toxic",
            apply_text_udf(extract_features, "array<double>", F.col("text")).alias(
                "summary"
            ),
        )
        rows = (
            materialize(rows).orderBy("family", "toxic").limit(max_documents).toArrow()
        )
    features = (
        rows["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_WEIGHTS))
    )
    return ToxicityModel(tagger, _fit_logistic(features, rows["toxic"].to_numpy()))


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample texts, keeping one per label and near-duplicate ``family`` so shared words are not mistaken for cues."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.select(
        "text",
        "toxic",
        apply_text_udf(_min_shingle_hashes, "long", F.col("text")).alias("family"),
    )
    return spread(
        first_per_key(texts, ["family", "toxic"], [F.xxhash64("text")]), "family"
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, NOT_PUNCTUATION)
    hashes = token_features(words.distinct)[WORD][words.ids]
    text_idx = owners(words.offsets)
    shingles = np.zeros_like(hashes)
    positions = np.arange(len(hashes))
    last = words.offsets[1:][text_idx] - 1
    for step in range(5):
        shingles = mix_hash_bits(shingles + hashes[np.minimum(positions + step, last)])
    return pa.array(reduce_segments(shingles, words.offsets, np.minimum).view(np.int64))


def label_tokens(labelled: DataFrame) -> DataFrame:
    """Build short training sequences of ``tokens`` and ``tags`` from rows with ``text`` and a ``toxic`` label.

    Sequences are centred on every cue and on a few other positions in each text. Cues are tagged only in toxic documents.
    """
    texts = labelled.select(text_bytes(F.col("text")).alias("text"), "toxic")
    base_rate = labelled.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
    cue_stats = texts.mapInArrow(_count_cues, "cue long, hits long, uses long").groupBy(
        "cue"
    )
    cue_stats = cue_stats.agg(
        F.sum("uses").alias("uses"), (F.sum("hits") / F.sum("uses")).alias("precision")
    )
    precision = F.col("precision")
    kl_divergence = precision * F.log(precision / base_rate) + (
        1 - precision
    ) * F.zeroifnull(F.log((1 - precision) / (1 - base_rate)))
    cues = cue_stats.withColumn("evidence", F.col("uses") * kl_divergence).filter(
        (precision >= max(MIN_CUE_PRECISION, base_rate))
        & (F.col("evidence") >= MIN_CUE_EVIDENCE)
    )
    cues = (
        cues.orderBy(F.desc("evidence"), "cue")
        .limit(MAX_CUES)
        .toArrow()["cue"]
        .to_numpy()
    )
    return texts.mapInArrow(
        partial(_build_tagged_sequences, cues=cues),
        "tokens array<binary>, tags array<boolean>",
    ).select(
        F.transform(
            "tokens", lambda token: F.make_valid_utf8(token.cast("string"))
        ).alias("tokens"),
        "tags",
    )


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[WordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk's words, the candidate cues of its distinct words, and the label of each text."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            words = WordBatch(batch["text"][rows], NOT_PUNCTUATION)
            cues = token_features(words.distinct)[[WORD, STEM]].view(np.int64)
            yield words, cues, batch["toxic"][rows].to_numpy(zero_copy_only=False)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, word_cues, toxic in _iter_labelled_words(batches):
        cues, inverse = np.unique(word_cues, return_inverse=True)
        pairs = np.sort(
            (inverse[:, words.ids] * len(toxic) + owners(words.offsets)).ravel()
        )
        cue_idx, text_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(toxic))
        toxic_counts = np.bincount(cue_idx[toxic[text_idx]], minlength=len(cues))
        yield pa.record_batch(
            {"cue": cues, "hits": toxic_counts, "uses": np.bincount(cue_idx)}
        )


def _build_tagged_sequences(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for words, word_cues, toxic in _iter_labelled_words(batches):
        is_cue = np.isin(word_cues, cues).any(axis=0)[words.ids]
        text_idx = owners(words.offsets)
        sizes = np.diff(words.offsets)
        extra_centres = (words.offsets[:-1] + sizes * np.array([[1], [2]]) // 3)[
            :, sizes > 0
        ]
        centres = np.union1d(np.flatnonzero(is_cue), extra_centres)
        positions = centres[:, None] + np.arange(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1)
        in_text = (positions >= words.offsets[text_idx[centres], None]) & (
            positions < words.offsets[text_idx[centres] + 1, None]
        )
        positions = positions[in_text]
        offsets = pa.array(sizes_to_offsets(in_text.sum(axis=1)), pa.int32())
        tokens = words.distinct.take(words.ids[positions]).cast(pa.binary())
        tags = is_cue[positions] & toxic[text_idx[positions]]
        yield pa.record_batch(
            {
                "tokens": pa.ListArray.from_arrays(offsets, tokens),
                "tags": pa.ListArray.from_arrays(offsets, tags),
            }
        )


def _summarize_marginals(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, and the log-scaled sum and density of squared marginals."""
    sum_squares = reduce_segments(marginals**2, words.offsets)
    sizes = np.maximum(np.diff(words.offsets), 1)
    max_marginal = reduce_segments(marginals, words.offsets, np.maximum)
    return np.stack(
        [
            np.ones(len(sizes)),
            max_marginal,
            np.log1p(sum_squares),
            np.log1p(200 * sum_squares / sizes),
        ],
        axis=1,
    )


def _extract_spans(words: WordBatch, marginals: np.ndarray) -> pa.ListArray:
    token_idx = np.flatnonzero(marginals > 0.5)
    text_idx = np.searchsorted(words.offsets, token_idx, "right") - 1
    bounds = np.append(
        np.flatnonzero(np.diff(token_idx + text_idx, prepend=-2) > 1), len(token_idx)
    )
    text_idx = text_idx[bounds[:-1]]
    continuation_positions = np.flatnonzero(words.data >> 6 == 2)
    first = token_idx[bounds[:-1]]
    last = token_idx[bounds[1:] - 1]
    byte_positions = np.stack(
        [words.byte_offsets[text_idx], words.starts[first], words.stops[last]]
    )
    origin, start, stop = byte_positions - np.searchsorted(
        continuation_positions, byte_positions
    )
    probability = reduce_segments(marginals[token_idx], bounds) / np.diff(bounds)
    spans = to_struct_array(
        start=start - origin, stop=stop - origin, probability=probability
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text_idx, np.arange(len(words.offsets))), pa.int32()),
        spans,
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior weights."""
    weights = np.zeros(len(_PRIOR_WEIGHTS))
    for _ in range(60):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + weights - _PRIOR_WEIGHTS
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
