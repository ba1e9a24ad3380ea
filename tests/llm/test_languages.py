import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tripmill.llm import plans
from tripmill.llm.languages import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    filter_identified_documents,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, corpus.generate_text(seed, lang=lang), lang)
        for lang in corpus.SYLLABLES
        for seed in range(30)
    ]
    return fit_language_model(
        corpus.create_dataframe(
            spark, [*rows, *corpus.EDGE_CASE_ROWS, (1, "", "blank")]
        ),
        max_per_language=10,
    )


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (40, 5)])
def test_decode_corrects_classifier_bit_errors(languages, wrong_bits):
    codewords = generate_codewords(languages)
    flips = np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1)
    margins = (
        2.0
        * codewords
        * np.random.default_rng(0).permuted(np.tile(flips, (languages, 1)), axis=1)
    )
    predicted, _ = LanguageModel(
        [], codewords, np.ones(codewords.shape), np.empty(0)
    ).decode(margins)
    assert predicted.tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[-3.0, 2.0]])
    for weights, expected in (([1.0, 1.0], 1), ([0.4, 1.6], 0)):
        assert (
            LanguageModel(
                [], codewords, np.array([weights, weights]), np.empty(0)
            ).decode(margins)[0]
            == expected
        )


def test_identifies_monolingual_texts_and_rejects_mixed_or_non_alphabetic_texts(
    spark, model
):
    monolingual = [
        (corpus.generate_text("new", 8, lang).upper(), lang)
        for lang in corpus.SYLLABLES
    ] + [(corpus.LONG_TEXT, "en")]
    non_alphabetic = [None, "", "12 345 … 🙂"]
    texts = [
        *(text for text, _ in monolingual),
        *non_alphabetic,
        corpus.generate_text(1, 200, "en") + corpus.generate_text(1, 200, "ru"),
    ]
    documents = corpus.create_dataframe(spark, list(enumerate(texts)))
    *predictions, mixed = (
        row[0] for row in documents.select(model.identify(F.col("text"))).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        *(lang for _, lang in monolingual),
        "und",
        "und",
        "und",
    ]
    assert mixed.ambiguous and mixed.lang_pred in ("en", "ru")
    assert (
        filter_identified_documents(documents, model).collect()
        == documents.limit(len(monolingual)).collect()
    )


def test_edge_case_rows_get_valid_predictions(spark, model):
    predictions = (
        corpus.create_dataframe(spark, corpus.EDGE_CASE_ROWS)
        .select(model.identify(F.col("text")))
        .collect()
    )
    assert all(
        0 <= row[0].score <= 1 and row[0].lang_pred in [*corpus.SYLLABLES, "und"]
        for row in predictions
    )


@pytest.mark.parametrize(
    ("lang", "expected"),
    [(None, ("und", 0.0, False, False)), ("en", ("en", 1.0, False, False))],
)
def test_accepts_alphabetic_text_with_fewer_than_two_languages(spark, lang, expected):
    documents = corpus.create_dataframe(spark, [(1, "some words", lang)])
    assert (
        documents.select(fit_language_model(documents).identify(F.col("text"))).first()[
            0
        ]
        == expected
    )


def test_accuracy_on_held_out_documents(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    lang_by_doc_id = dict(zip(documents["doc_id"], documents["lang"]))
    held_out = plans.predicted_languages(spark, small_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out])
        >= 0.98
    )
