"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit has a binary character n-gram classifier that separates languages
with that bit set from the rest. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) then selects the codeword
with the lowest loss on the classifier margins, weighting each bit by its accuracy for that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.steps import corpus_steps, text_bytes
from tripmill.llm.texts import (
    NOT_PUNCTUATION,
    NormalizedWords,
    WordBatch,
    iter_chunk_slices,
    apply_text_udf,
    reduce_segments,
    to_struct_array,
)
from tripmill.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17

# Weight of the uniform distribution added to the n-gram frequencies, so that no single n-gram dominates.
_SMOOTHING = 0.02

# A margin is the mean log odds of a text's n-grams, shrunk towards zero by this pseudo-count of neutral n-grams.
_PRIOR_NGRAMS = 20

_NGRAM_COUNTS_SCHEMA = "lang string, bucket long, n double"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``code`` (+1/-1 codewords) and ``trust`` (bit weights) have shape (languages, bits). ``log_odds`` has shape
    (n-gram hash buckets, bits).
    """

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    log_odds: np.ndarray

    def identify(self, text: Column, min_score: float = 0.8) -> Column:
        """Classify the full text into a struct of ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

        A text is ambiguous if competing codewords push its score below ``min_score``; ties are broken by language
        name. Null texts and texts without letters get ``und`` with score 0. Both cases are flagged as rejected.
        A model with no languages predicts ``und`` for every text and rejects only those without letters.
        """
        return apply_text_udf(
            lambda texts: self._verdicts(texts, min_score), _PREDICTION_SCHEMA, text
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per row, the language index with the lowest weighted logistic loss and its normalized likelihood."""
        positive_weights = self.trust * (self.code > 0)
        negative_weights = self.trust * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        return losses.argmin(axis=1), 1 / np.exp(
            losses.min(axis=1, keepdims=True) - losses
        ).sum(axis=1)

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit classifier margins and whether it contains a letter."""
        words = WordBatch(texts, NOT_PUNCTUATION)
        normalized = NormalizedWords(words.distinct)
        ngram_buckets = list(_hash_ngrams(normalized))

        def sum_per_document(char_values: np.ndarray) -> np.ndarray:
            return reduce_segments(
                reduce_segments(char_values, normalized.offsets).take(
                    words.ids, axis=0
                ),
                words.offsets,
            )

        # Process a few bits at a time to limit memory usage for long codes.
        tables = np.array_split(
            np.pad(self.log_odds, ((0, 1), (0, 0))), 1 + self.code.shape[1] // 9, axis=1
        )
        sums = [
            sum_per_document(
                sum(table.take(buckets, axis=0) for buckets in ngram_buckets)
            )
            for table in tables
        ]
        ngram_counts = sum_per_document(
            sum(buckets < len(self.log_odds) for buckets in ngram_buckets)
        )
        has_letter = reduce_segments(normalized.letters[words.ids], words.offsets) > 0
        return np.hstack(sums) / (ngram_counts[:, None] + _PRIOR_NGRAMS), has_letter

    def _verdicts(self, texts: pa.Array, min_score: float) -> pa.Array:
        margins, has_letter = self.margins(texts)
        scorable = has_letter & bool(self.languages)
        language_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if scorable.any():
            language_indices[scorable], score[scorable] = self.decode(margins[scorable])
        ambiguous = scorable & (score < min_score)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(language_indices)
        return to_struct_array(
            lang_pred=predictions,
            score=score,
            ambiguous=ambiguous,
            rejected=ambiguous | ~has_letter,
        )


def fit_language_model(
    labelled_df: DataFrame, max_per_language: int = 2000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, hash-sampling at most ``max_per_language`` distinct full texts per language.

    Rows with a null language or text are dropped, and other columns are ignored. The classifiers are naive Bayes,
    with all languages weighted equally.
    """
    with corpus_steps(labelled_df.sparkSession):
        sample_df = materialize(
            _sample_per_language(
                labelled_df.select("lang", "text").dropna(), max_per_language
            )
        )
        counts = sample_df.select(
            "lang", text_bytes(F.col("text")).alias("text")
        ).mapInArrow(_count_ngrams, _NGRAM_COUNTS_SCHEMA)
        counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()

        languages = sorted(counts["lang"].unique().to_pylist())
        frequencies = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
        language_indices = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
        frequencies[counts["bucket"].to_numpy(), language_indices.to_numpy()] = counts[
            "n"
        ].to_numpy()
        frequencies = frequencies / frequencies.sum(axis=0) + _SMOOTHING / len(
            frequencies
        )
        code = generate_codewords(len(languages))
        positive_probs, negative_probs = (
            frequencies @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
        )
        model = LanguageModel(
            languages,
            code,
            np.ones(code.shape),
            np.log(positive_probs / negative_probs).astype(np.float32),
        )
        return (
            replace(model, trust=_compute_bit_weights(model, sample_df))
            if code.size
            else model
        )


def filter_identified_documents(
    documents_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Return the rows whose ``text`` the model does not reject, preserving all columns."""
    return documents_df.filter(~model.identify(F.col("text"))["rejected"])


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for up to six, else the best of many random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_signs = np.resize([1, -1], num_languages)
    codes = (
        rng.permuted(
            np.tile(balanced_signs[:, None], ceil(10 * log2(num_languages))), axis=0
        )
        for _ in range(200)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _sample_per_language(labelled_df: DataFrame, max_per_language: int) -> DataFrame:
    counts_df = materialize(labelled_df.groupBy("lang").count())
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name over {MAX_LANGUAGES} languages.")
    hashed_df = labelled_df.join(F.broadcast(counts_df), "lang").withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    candidates_df = hashed_df.filter(
        F.col("draw") * F.col("count") < 1.5 * max_per_language
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= max_per_language)
        .repartition("draw")
    )


def _hash_ngrams(words: NormalizedWords) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram at each character position.

    N-grams that do not fit within the word get a sentinel index one past the last bucket.
    """
    for hashes, within_word in words.gram_hashes(MAX_NGRAM_LENGTH):
        yield np.where(
            within_word, (hashes >> (64 - BUCKET_BITS)).view(np.int64), 1 << BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts, counts = batch["text"].filter(
                pc.equal(batch["lang"], language)
            ), np.zeros((1 << BUCKET_BITS) + 1)
            for row_slice in iter_chunk_slices(texts):
                words = WordBatch(texts[row_slice], NOT_PUNCTUATION)
                normalized = NormalizedWords(words.distinct)
                weights = np.repeat(np.bincount(words.ids), np.diff(normalized.offsets))
                counts += sum(
                    np.bincount(buckets, weights, len(counts))
                    for buckets in _hash_ngrams(normalized)
                )
            nonzero = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )


def _compute_bit_weights(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return each bit classifier's accuracy per language, normalized to a mean of one within each language."""
    margins = apply_text_udf(
        lambda texts: pa.array(list(model.margins(texts)[0])),
        "array<double>",
        F.col("text"),
    )
    margins_df = sample_df.select("lang", margins.alias("margins")).select(
        "lang", F.posexplode_outer("margins")
    )
    positive_rates_df = margins_df.groupBy("lang", "pos").agg(
        (F.count_if(F.col("col") > 0) + 1) / (F.count("*") + 2)
    )
    rate_lookup = {
        (language, bit): rate for language, bit, rate in positive_rates_df.collect()
    }
    positive_rates = np.array(
        [
            [rate_lookup[language, bit] for bit in range(model.code.shape[1])]
            for language in model.languages
        ]
    )
    accuracy = np.where(model.code > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
