"""Languages: accuracy on documents that were never learned from, gradients, and odd rows."""

import numpy as np
import pytest

from kinrank.llm.language_id import ByteLabeller, fit_languages, held_out, predict_languages, train_labeller, unread


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


@pytest.fixture(scope="module")
def labeller(documents):
    return fit_languages(documents)


def test_held_out_accuracy(documents, labeller):
    unseen = documents.where(held_out()).where("length(text) > 100 and lang is not null")
    rows = predict_languages(unseen, labeller, ["doc_id", "lang"]).collect()
    assert len(rows) > 1_000 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark, labeller):
    texts = [None, "", " 12 %&\n", "é", "the and of " * 50_000, "\0", "你好"]
    docs = spark.createDataFrame([(i, t, "zz", 5) for i, t in enumerate(texts)] * 2, "doc_id long, text string, lang string, score int")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, labeller, ["doc_id"]).collect()}
    assert [found[i] for i in (0, 1, 2, 5)] == [("und", 0.0)] * 4
    assert found[4][0] == "en" and all(found[i][0] in labeller.languages for i in (3, 4, 6))
    assert {r[0] for r in predict_languages(docs, None, ["doc_id"]).select("lang_pred").collect()} == {"und"}
    assert fit_languages(docs.limit(0)) is None and predict_languages(docs.limit(0), labeller, ["doc_id"]).count() == 0


def test_a_text_alone_or_among_others_gets_the_same_shares(labeller):
    texts = [b"the thing and", "où est la".encode() * 40, b"x"]
    together = labeller.pooled(texts, windows_at_once=2)
    assert np.allclose(together, np.concatenate([labeller.pooled([t]) for t in texts]), atol=1e-5)
    assert np.allclose(together.sum(axis=1), 1, atol=1e-5)


def test_slopes_through_time_equal_differences():
    model = train_labeller([b"abcabc" * 20, b"xyzxyz" * 20], ["a", "b"], steps=1)
    x, truth = np.array([list(b"abxyabca"), list(b"xyzabcxy")], np.uint8).T, np.array([0, 1])

    def loss(weights) -> float:
        p, *_ = ByteLabeller(model.languages, tuple(weights)).shares(x)
        return -np.log(p[:, truth, [0, 1]]).sum()

    tapes = [], []
    slope, ahead, _ = model.shares(x, tapes)
    slope[:, truth, [0, 1]] -= 1
    _, d_recurrent = unread(model.weights[1], x, tapes[0], (model.weights[4].T @ slope)[:, :ahead.shape[1]])
    for at in ((0, 0), (7, 3), (15, 5)):
        moved = [[w.copy() for w in model.weights] for _ in range(2)]
        moved[0][1][at] += 0.01
        moved[1][1][at] -= 0.01
        assert (loss(moved[0]) - loss(moved[1])) / 0.02 == pytest.approx(d_recurrent[at], rel=0.05, abs=0.02)
