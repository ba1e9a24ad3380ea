import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from tripmill.llm.plans import SENTENCEPIECE_MODEL_FILE
from tripmill.llm.sentence_pieces import (
    PieceEncoder,
    SentencePieceTokenizer,
    StreamingViterbi,
    encode_documents,
)
from tripmill.llm.tables import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def test_token_ids_match_sentencepiece_on_random_strings(library):
    rng = random.Random(0)
    parts = [library.id_to_piece(rng.randrange(259, len(library))) for _ in range(300)]
    parts += [*"aeinrst .=-\n🙂\x00", "   ", "....", "<s>"] * 30
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [text.replace(" ", "").replace("▁", "") for text in texts[:500]] + [
        " " * 99,
        "=" * 99,
        "ab" * 99,
    ]
    encoder = PieceEncoder(library.serialized_model_proto())
    assert encoder(pa.array(texts, pa.binary())).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("seed", range(10))
def test_streaming_viterbi_finds_optimal_unigram_segmentation(seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    vocab = [*"abc", *rng.sample(ngrams, 40)]
    scores = {piece: -rng.uniform(1, 9) for piece in vocab}
    viterbi = StreamingViterbi(
        {piece: (vocab.index(piece), scores[piece]) for piece in vocab}, False, [], 99
    )
    text = "".join(rng.choices("abc", k=5000))
    best_scores = [0.0]
    for stop in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[i] + scores[text[i:stop]]
                for i in range(stop)[-4:]
                if text[i:stop] in scores
            )
        )
    pieces = [vocab[token_id] for token_id in viterbi(text)]
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(best_scores[-1])
    assert len(viterbi.window) < 100
    assert list(viterbi("a??b")) == [0, 99, 1]


def test_encode_documents_round_trips_every_document(spark, library):
    actual = encode_documents(
        corpus.create_dataframe(spark, corpus.EDGE_CASE_ROWS),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    ).collect()
    expected = Counter(
        (doc_id, *library.encode(text or "")) for doc_id, text in corpus.EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert all(row.restores_text and row.n_tokens == len(row.ids) for row in actual)


def test_decode_skips_control_and_invalid_token_ids(spark, library):
    tokenizer = SentencePieceTokenizer(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    noisy_ids = F.concat(
        F.expr("array(1, null, -5, 99999)"),
        tokenizer.encode(F.col("text")),
        F.expr("array(2, 243)"),
    )
    decoded_df = corpus.create_dataframe(spark, [(1, "Hello 🙂")]).select(
        tokenizer.decode(noisy_ids), tokenizer.decode(F.lit(None))
    )
    assert decoded_df.first() == ("Hello 🙂\ufffd", "")
