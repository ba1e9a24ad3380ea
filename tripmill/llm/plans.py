"""Pipelines that run the corpus operators with production settings on a directory of tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Vocabularies are read from ``tokenizer_dir``, which defaults to the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.languages import fit_language_model
from tripmill.llm.neighbours import build_index
from tripmill.llm.packing import pack, tokenize_and_chunk
from tripmill.llm.quality import evaluate_quality
from tripmill.llm.repeats import find_repeats
from tripmill.llm.secret_scan import find_secrets, fit_secret_filter
from tripmill.llm.sentence_pieces import encode_documents
from tripmill.llm.simhash import find_near_duplicate_groups
from tripmill.llm.starter_findings import generate_synthetic_findings
from tripmill.llm.tables import read_documents, read_table, get_tokenizer_path
from tripmill.llm.toxicity import fit_toxicity

PACKING_VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY_FILE, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        read_documents(spark, data_dir),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and the results of the base rules and the outlier check by language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate spans of at least 400 bytes, and hash the remaining text.

    The ``_with_words`` columns also account for duplicate passages of over 50 words, regardless of byte length.
    """
    return find_repeats(read_documents(spark, data_dir), min_words=51).selectExpr(
        "document.doc_id",
        "bigint(coalesce(octet_length(document.text), 0)) as n_bytes",
        "aggregate(byte_spans, 0L, (total, span) -> total + span.stop - span.start) as n_removed",
        "bigint(size(byte_spans)) as n_spans",
        "sha2(byte_kept, 256) as kept_sha256",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) as n_removed_with_words",
        "bigint(size(spans)) as n_spans_with_words",
        "sha2(kept, 256) as kept_sha256_with_words",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(
        read_documents(spark, data_dir),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in the documents, after filtering out false positives."""
    return find_secrets(
        read_documents(spark, data_dir),
        fit_secret_filter(generate_synthetic_findings(spark)),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the labels are held out for evaluation."""
    documents_df = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = documents_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.assess(F.col("text")).alias("found"),
    )
    predicted = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted,
        "found.toxic_tokens",
        "found.spans",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone. A third of the labels are held out for evaluation."""
    documents_df = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = fit_language_model(documents_df.filter(~is_held_out))
    predictions_df = documents_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.identify(F.col("text")).alias("found"),
    )
    return predictions_df.select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
