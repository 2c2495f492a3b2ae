"""Ids against those of the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from wayfold.llm.pieces import decode_pieces, encode_pieces, load_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    """Made-up texts with odd spacing, scripts, control characters, long runs and no spaces."""
    rng = random.Random(4)
    alphabet = "aabcdeeefghiilmnnoorsstttu  éüß.,-01\n\t{}()²½漢字😀▁ \x00"
    texts = [None, "", " ", "  ", "a", " a", "a ", "▁", "The quick brown fox", "a" * 5000, "x" * 63, "y" * 61,
             "aB3" * 40, "==" * 900, "word " * 20_000, "²..", "\n\n\n", "Größe naïve café"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 400))) for _ in range(150)]
    return texts


def test_ids_match_the_library_and_decode_back(spark, model, data_dir):
    table = load_pieces(model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = _texts()
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, [1], 0) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>, part int")
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, table), table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text or ""), text
        assert got[i].text == (text or "").replace("▁", " ")


def test_empty_table(spark, model):
    table = load_pieces(model)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, table), table).count() == 0
