"""Tests for toxicity scoring and span tagging. The insults are made-up words."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tripmill.llm import plans
from tripmill.llm.span_tagger import fit_tagger, forward_backward
from tripmill.llm.texts import NOT_PUNCTUATION, WordBatch
from tripmill.llm.toxicity import fit_toxicity

INSULTS = ["grobnik", "zuffhead", "quaxling"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_forward_backward_marginals_match_brute_force(coupling):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 8, 60)])
    scores = rng.normal(-1, 4, offsets[-1])
    token_marginals, pair_marginals = forward_backward(scores, offsets, coupling)
    for start, stop in pairwise(offsets):
        tags = np.array(
            [(*tagging, 0) for tagging in product([0, 1], repeat=stop - start)]
        )
        token_tags = tags[:, :-1]
        pair_tags = tags[:, :-1] * tags[:, 1:]
        weights = np.exp(
            token_tags @ scores[start:stop] + coupling * pair_tags.sum(axis=1)
        )
        assert np.allclose(
            token_marginals[start:stop], weights @ token_tags / weights.sum()
        )
        assert np.allclose(
            pair_marginals[start:stop], weights @ pair_tags / weights.sum()
        )


def test_tagger_learns_multi_token_spans_from_token_labels(spark):
    examples = [
        ("you dim grobnik now", "-xx-"),
        ("the dim lamp now", "----"),
        ("you now", "--"),
        ("odd", ""),
    ] * 20
    training_rows = [
        (text.split(), [tag == "x" for tag in tags]) for text, tags in examples
    ] + [(None, None)]
    tagger = fit_tagger(
        spark.createDataFrame(
            training_rows, "tokens array<string>, tags array<boolean>"
        )
    )
    words = WordBatch(
        corpus.table([(1, "dim grobnik"), (2, "dim lamp")])["text"].combine_chunks(),
        NOT_PUNCTUATION,
    )
    assert (tagger.marginals(words) > 0.5).tolist() == [True, True, False, False]


def test_spans_are_learned_from_document_labels(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{corpus.generate_text(seed, 30)} {rng.choice(INSULTS)} {corpus.generate_text(-seed, 30)}"
        for seed in range(30)
    ]
    training_rows = list(
        enumerate(
            [
                *toxic_texts,
                *(corpus.generate_text(seed, 60) for seed in range(100, 250)),
            ]
        )
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id, _ in training_rows] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (9001, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(
        corpus.create_dataframe(spark, training_rows + corpus.EDGE_CASE_ROWS), labels
    )

    unseen_text = f"Größer 🙂 {corpus.generate_text('new', 20)} you,ZUFFHEAD! {corpus.generate_text('more', 20)} grobnik"
    documents_df = corpus.create_dataframe(
        spark, [(1, unseen_text), *corpus.EDGE_CASE_ROWS]
    )
    toxic_result, *non_toxic_results = (
        row[0] for row in documents_df.select(model.assess(F.col("text"))).collect()
    )
    assert toxic_result.score > 0.5
    assert [unseen_text[span.start : span.stop] for span in toxic_result.spans] == [
        "ZUFFHEAD",
        "grobnik",
    ]
    assert all(
        0 <= result.score < 0.5 and not result.spans for result in non_toxic_results
    )


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pydict()
    predicted = dict(
        plans.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    pairs = [
        (toxic, predicted[doc_id])
        for doc_id, toxic in zip(labels["doc_id"], labels["toxic"])
        if doc_id in predicted
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives >= 9 * max(false_negatives, false_positives, 1)
