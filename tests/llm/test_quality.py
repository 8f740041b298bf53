"""Quality verdicts: counts against plain expressions, monotone trees, and accuracy on labels not learned from."""

import re
from collections import Counter

import numpy as np
import pytest

from kinrank.llm.quality import FEATURES, fit_quality, fit_trees, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "é # *", "a b c " * 30, "same line\nsame line\n\n \nsame line", "x" * 50_000,
       " ".join(map(str, range(60))), "a b c d a b c e", "word " * 20_000, "no break   sign|<>&"]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(inside)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_plain_expressions(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    found = sorted(str(tuple(r)[:7]) for r in judge_quality(docs, None).collect())
    expected = []
    for r in docs.collect():
        c = plain_counts(r["text"])
        expected.append(str((r["doc_id"], *c, c[0] < 50 or 100 * c[4] > 50 * c[0])))
    assert found == sorted(expected)


def test_trees_follow_the_directions():
    rng = np.random.default_rng(2)
    x = rng.random((3_000, 3))
    y = (x[:, 0] + np.sin(9 * x[:, 1]) + rng.normal(0, 0.3, 3_000) > 1).astype(float)
    trees = fit_trees(x, y, np.array([1, 0, -1]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.8
    for feature, sign in ((0, 1), (2, -1)):
        steps = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        steps[:, :, feature] = np.linspace(0, 1, 40)
        assert (sign * np.diff(trees.score(steps.reshape(-1, 3)).reshape(50, 40), axis=1) >= -1e-12).all()


def test_verdicts_agree_with_labels_not_learned_from(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    trees = fit_quality(docs, labels.where("doc_id % 2 = 0"))
    assert trees.feature.max() < len(FEATURES)
    rows = judge_quality(docs, trees).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert len(rows) > 500 and np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    assert fit_quality(docs, labels) is None
    assert {r["doc_id"]: r["kept"] for r in judge_quality(docs, None).collect()} == {1: True, 2: False}
    assert judge_quality(docs.limit(0), None).count() == 0
