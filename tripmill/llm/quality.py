"""Document quality filtering: two fixed rules, followed by outlier detection per language and source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.robust_covariance import fit_mcd, with_distances
from tripmill.llm.steps import corpus_steps
from tripmill.llm.text_statistics import COUNT_FIELDS, text_statistics
from tripmill.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Document features, transformed to be roughly normal, each mapped to the spread that is always tolerated.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_punctuation / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}

# A document's grouping scopes, narrowest first. A null language or source is treated as a regular value.
_SCOPES_SQL = "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"


def evaluate_quality(
    documents_df: DataFrame,
    max_distance: float = 8.0,
    support: float = 0.6,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or over half of its
    words are in repeated windows. Other texts are kept unless their Mahalanobis distance from the minimum covariance
    determinant (MCD) estimate for their ``lang`` and ``source`` exceeds ``max_distance``. The estimate is fitted on
    all rows in the group that pass the base rules, including duplicates, with ``support`` as the support fraction.

    Groups with fewer than ``min_group_size`` such rows fall back to the language-level estimate, then the corpus-level
    one. If the corpus is also too small, the distance is null and only the base rules apply. Other columns are ignored.
    """
    with corpus_steps(documents_df.sparkSession) as materialize_result:
        counts_df = documents_df.select(
            "doc_id",
            F.expr(_SCOPES_SQL).alias("scopes"),
            text_statistics(F.col("text")).alias("n"),
        )
        base_failed = F.expr(
            f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        )
        feature_vector = F.when(~base_failed, F.array(*map(F.expr, STATISTICS)))
        features_df = counts_df.select("doc_id", "scopes", "n.*")
        features_df = materialize(
            features_df.withColumns(
                {"base_failed": base_failed, "vector": feature_vector}
            )
        )

        valid_df = features_df.filter("not base_failed")
        group_scopes_df = materialize(_select_group_scopes(valid_df, min_group_size))
        training_df = valid_df.select(
            F.explode("scopes").alias("scope"), "vector"
        ).join(group_scopes_df, "scope", "left_semi")
        estimates_df = materialize(
            fit_mcd(materialize(training_df), list(STATISTICS.values()), support)
        )

        scoped_df = features_df.withColumn("group", F.col("scopes")[0]).join(
            group_scopes_df, "group", "left"
        )
        passes_checks = ~F.col("base_failed") & F.coalesce(
            F.col("distance") <= max_distance, F.lit(True)
        )
        scored_df = with_distances(scoped_df, estimates_df, len(STATISTICS))
        return materialize_result(
            scored_df.select(
                "doc_id",
                *COUNT_FIELDS,
                "base_failed",
                "distance",
                passes_checks.alias("kept"),
            )
        )


def _select_group_scopes(valid_df: DataFrame, min_group_size: int) -> DataFrame:
    """Select the narrowest scope with at least ``min_group_size`` rows for each language and source."""
    scopes = F.col("scopes")
    language_row_count = F.sum("count").over(Window.partitionBy(F.col("scopes")[1]))
    scope = F.when(F.col("count") >= min_group_size, scopes[0]).when(
        language_row_count >= min_group_size, scopes[1]
    )
    scope = scope.when(F.lit(valid_df.count() >= min_group_size), scopes[2])
    return (
        valid_df.groupBy("scopes")
        .count()
        .select(scopes[0].alias("group"), scope.alias("scope"))
    )
