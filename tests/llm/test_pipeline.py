import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.brute import group_by_key
from tests.llm import corpus
from tripmill import session
from tripmill.llm import plans
from tripmill.llm.tables import get_tokenizer_path

# Fake credential, used only for testing.
PASSWORD = "7f3a9c0d41be68e25a"


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate losing every executor by discarding all shuffle output before each step is written."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    original_write = session._written

    def write_after_executor_loss(df, parent):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_write(df, parent)

    monkeypatch.setattr(session, "_written", write_after_executor_loss)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, losing_executors
):
    clean_rows = [
        (i, corpus.generate_text(i, lang=lang), lang)
        for i, lang in enumerate(["en", "de", "ru"] * 5)
    ]
    clean_rows += [(15, corpus.LONG_TEXT), (None, corpus.generate_text("no id"))]
    passage, first, second = (
        corpus.generate_text(seed).strip() for seed in ("passage", "first", "second")
    )
    dirty_rows = [
        (20, "1234 5678"),
        (21, None),
        (22, clean_rows[0][1].upper()),
        clean_rows[1],
        (23, f"{first}({passage}"),
        (24, f"{passage}){second}"),
        (25, f"{corpus.generate_text('secret')} password={PASSWORD}"),
    ]
    pq.write_table(
        corpus.table(clean_rows + dirty_rows), tmp_path / "documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, tmp_path).orderBy("piece").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.PACKING_VOCABULARY_FILE))
    texts = {}
    for doc_id, parts in group_by_key((row.doc_id, row.ids) for row in pieces).items():
        texts[doc_id] = tokenizer.decode(
            np.frombuffer(b"".join(parts), "<u4")[:-1].tolist()
        )
    modified_texts = {
        23: f"{first}(",
        24: f"){second}",
        25: f"{corpus.generate_text('secret')} password=[REDACTED]",
    }
    assert texts == {row[0]: row[1] for row in clean_rows} | modified_texts
    assert max(row.offset + row.length for row in pieces) == plans.SEQUENCE_TOKENS


def test_removes_repeated_passages_over_fifty_words_below_byte_threshold(spark):
    longer, shorter = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("é", 51), ("s", 50))
    )
    assert len(longer.encode()) < 400
    texts = [
        f"one {longer} two",
        f"three\n{longer.replace(' ', '\n')}",
        f"four {shorter} five",
        f"six {shorter}",
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, corpus.create_dataframe(spark, list(enumerate(texts))), ""
    )
    assert sorted(row[:2] for row in result_df.collect()) == list(
        enumerate(["one  two", "three\n", *texts[2:]])
    )


@pytest.mark.parametrize(
    "plan",
    [
        corpus_pipeline.run,
        plans.quality_verdicts,
        plans.simhash_groups,
        plans.sentence_piece_ids,
        plans.nearest_embeddings,
        plans.toxicity_scores,
        plans.predicted_languages,
    ],
)
def test_empty_tables_produce_empty_results(spark, tiny_dir, tmp_path, plan):
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert plan(spark, tmp_path).collect() == []
