"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``docs``, with ``n_chars`` recomputed if the stage modifies the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.languages import fit_language_model, filter_identified_documents
from tripmill.llm.packing import pack_documents
from tripmill.llm.plans import END_OF_DOCUMENT, PACKING_VOCABULARY_FILE, SEQUENCE_TOKENS
from tripmill.llm.repeats import remove_repeats
from tripmill.llm.secret_scan import fit_secret_filter, redact_secrets
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.llm.starter_findings import generate_synthetic_findings
from tripmill.llm.steps import corpus_steps
from tripmill.llm.tables import (
    read_documents,
    get_tokenizer_path,
    configure_arrow_batch_size,
)
from tripmill.session import release_materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be assigned to a single corpus language."""
    configure_arrow_batch_size(spark)
    return filter_identified_documents(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash on three-word shingles, Hamming distance <= 2)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of over 50 words or at least 400 bytes, and drop documents that become blank."""
    configure_arrow_batch_size(spark)
    return _recompute_n_chars(remove_repeats(docs, min_bytes=400, min_words=51))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker. No documents are dropped."""
    return _recompute_n_chars(
        redact_secrets(docs, fit_secret_filter(generate_synthetic_findings(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece's token IDs and position in a 1,024-token sequence."""
    configure_arrow_batch_size(spark)
    return pack_documents(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with corpus_steps(spark) as materialize_step:
            previous_docs, docs = docs, materialize_step(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )
