"""Tests for secret scanning. All credentials are fake and come from a seeded random generator."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tripmill.llm.secret_scan import (
    REDACTED,
    find_secrets,
    fit_secret_filter,
    redact_secrets,
)
from tripmill.llm.starter_findings import generate_synthetic_findings
from tripmill.session import materialize


def made_up(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = made_up(40, "0123456789abcdef")
SECRETS = [
    ("größer 🙂 {} and", "AKIA" + made_up(16, string.ascii_uppercase)),
    ('token = "{}" is', HEX),
    (f"commit {HEX[::-1]} sets password={{}}", HEX[:18]),
    ("Authorization: Bearer {}\n", made_up(32)),
    ("{}", "ghp_" + made_up(36)),
]
FALSE_POSITIVES = [
    f"fixed in commit {HEX} today",
    f"sha256: {HEX}",
    "password = ${DATABASE_PASSWORD}",
    "api_key=your_key_here",
    "call getUserAccountSessionHandler2 first",
    "card 5755695738806562 and mail a.b.90@mail2.example.com",
]
ROWS = [
    *enumerate(
        [*(template.format(value) for template, value in SECRETS), *FALSE_POSITIVES]
    ),
    *corpus.EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def findings(spark):
    return materialize(
        generate_synthetic_findings(spark).withColumn(
            "held_out", F.xxhash64("value") % 5 == 0
        )
    )


@pytest.fixture(scope="module")
def model(findings):
    return fit_secret_filter(findings.filter("not held_out"))


def test_per_class_recall_on_held_out_findings(model, findings):
    is_correct = (F.col("probability") >= 0.5) == F.col("is_secret")
    recalls = (
        model.rate(findings.filter("held_out"))
        .groupBy("is_secret")
        .agg(F.avg(is_correct.cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.95


def test_finds_secrets_at_correct_offsets_without_false_positives(spark, model):
    duplicate_rows = [ROWS[2], (*ROWS[2], None, ".env")]
    secrets_df = find_secrets(
        corpus.create_dataframe(spark, ROWS + duplicate_rows), model
    )
    expected = [
        (
            doc_id,
            template.index("{}"),
            len(value),
            hashlib.sha256(value.encode()).hexdigest(),
        )
        for doc_id, (template, value) in enumerate(SECRETS)
    ]
    assert sorted(secrets_df.drop("probability").collect()) == sorted(
        expected + 2 * expected[2:3]
    )


def test_redacts_only_secrets_without_shuffle_or_python_udf(spark, model, capsys):
    documents = corpus.create_dataframe(spark, ROWS)
    redacted_df = redact_secrets(documents, model)
    expected = [
        *enumerate(template.format(REDACTED) for template, _ in SECRETS),
        *ROWS[len(SECRETS) :],
    ]
    assert redacted_df.dtypes == documents.dtypes
    assert [row[:2] for row in redacted_df.collect()] == expected
    redacted_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_larger_forest_adds_no_case_expressions_to_query_plan(model, findings, capsys):
    case_when_counts = []
    for forest in (fit_secret_filter(findings, trees=2), model):
        forest.rate(findings).explain()
        case_when_counts.append(capsys.readouterr().out.count("CASE WHEN"))
    assert case_when_counts[0] == case_when_counts[1]


def test_fit_rejects_single_class_findings(findings):
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(findings.filter("is_secret"))
