from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm import brute, corpus
from tripmill.llm.quality import evaluate_quality
from tripmill.llm.robust_covariance import fit_mcd


def test_counts_match_reference_and_outliers_are_detected_per_source(spark):
    def generate_table_text(seed):
        return corpus.generate_text(seed).replace(" ", " | ")

    clean_rows = [(i, corpus.generate_text(i), "en", "web") for i in range(40)]
    table_rows = [(100 + i, generate_table_text(i), "en", "tables") for i in range(30)]
    small_groups = [
        (200, corpus.generate_text(1), "en", "rare"),
        (201, corpus.generate_text(2, lang="de"), "de", None),
    ]
    outliers = [
        (300, generate_table_text(99), "en", "web"),
        (301, corpus.generate_text(3).upper(), "en", "rare"),
    ]
    rows = (
        clean_rows
        + table_rows
        + small_groups
        + outliers
        + corpus.EDGE_CASE_ROWS
        + [(400, "a b\n\na b\n a b\na b c a b c")]
    )
    actual = evaluate_quality(
        corpus.create_dataframe(spark, rows), support=0.5
    ).collect()

    count_cols = list(brute.text_counts(""))
    expected = Counter((row[0], *brute.text_counts(row[1]).values()) for row in rows)
    assert (
        Counter((row.doc_id, *(row[name] for name in count_cols)) for row in actual)
        == expected
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.doc_id not in (300, 301))


def test_applies_only_base_rules_with_too_few_documents(spark):
    result_df = evaluate_quality(
        corpus.create_dataframe(
            spark, [(1, corpus.generate_text(1).upper()), (2, "short")]
        )
    )
    assert sorted(result_df.select("doc_id", "distance", "kept").collect()) == [
        (1, None, True),
        (2, None, False),
    ]


def test_mcd_matches_exact_concentration_steps_and_ignores_outliers(spark):
    rng = np.random.default_rng(0)
    std_floors = [0.05, 0.05]
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 700)
    points = np.vstack([inliers, rng.normal([6, -4], 1, (300, 2))])
    points_df = spark.createDataFrame(
        pa.table({"scope": ["all"] * len(points), "vector": list(points)})
    )
    fit = fit_mcd(points_df.coalesce(2), std_floors, support=0.6).first()

    subset = inliers
    for _ in range(30):
        cov = np.cov(subset.T, bias=True) + np.diag(np.square(std_floors))
        deviations = points - subset.mean(axis=0)
        subset = points[
            np.argsort((deviations @ np.linalg.inv(cov) * deviations).sum(axis=1))[:600]
        ]
    assert np.allclose(fit.centre, subset.mean(axis=0), atol=0.05)
    assert abs(fit.log_det - np.log(np.linalg.det(cov))) < 0.02
