"""Piece ids equal those of the SentencePiece library, and decode to the text."""

import os
import random

import pytest
import sentencepiece

from kinrank.llm.piece_encoding import decode_documents, encode_documents, encode_texts, load_pieces

ODD = ["", " ", "  ", " a  b   c ", "a\n\n\tb", "▁x ▁", "<s> </s>", "\0", "你好 세계 😀é", "a" * 2_000, " " * 999, "x" + " " * 37 + "好", "ﬁ İ ß"]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_equal_the_library(pieces, library):
    rng = random.Random(4)
    words = [t.replace("▁", " ") for t in pieces.text if t]
    texts = ODD + ["".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(3_000)]
    texts += ["".join(rng.choices("ab eth\n\tin.,0  ▁é好-", k=rng.randint(1, 50))) for _ in range(3_000)]
    assert [x.tolist() for x in encode_texts(pieces, texts)] == library.encode(texts)


def test_documents_round_trip(spark, pieces, library, mid_tables):
    docs = spark.read.parquet(f"{mid_tables}/documents.parquet")
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = encode_documents(docs, pieces, ["doc_id"]).collect()
    assert len(rows) == len(text) and all(r["round_trip"] for r in rows)
    assert all(r["piece_ids"] == library.encode(text[r["doc_id"]]) for r in rows)


def test_odd_rows(spark, pieces):
    rows = [(i, t, "mine") for i, t in enumerate([None, *ODD, *ODD])]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, `piece.ids` string"), pieces, ["doc_id", "piece.ids"])
    back = {r["doc_id"]: r for r in decode_documents(encoded, pieces, ["doc_id", "round_trip", "piece.ids"]).collect()}
    assert len(back) == len(rows)
    for i, text, _ in rows:
        assert back[i]["text"] == (text and text.replace("▁", " ")) and back[i]["round_trip"] == ("▁" not in (text or ""))
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), pieces, ["doc_id"]).count() == 0
