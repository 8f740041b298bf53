"""Keeping readable documents: fixed rules, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import map_texts

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Statistics the trees see, with the direction in which quality may move as each grows (0: any).
FEATURES = {
    "n_words": 0, "word_length": 0, "symbols_per_char": -1, "dup_lines_per_line": -1, "repeat_words_share": -1,
    "distinct_words_share": 0, "upper_share": -1, "digit_share": -1, "marks_per_word": -1, "words_per_line": 0,
}


def text_statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the values named in ``FEATURES`` of one whole text."""
    text = text or b""
    words = text.split()
    n, joined = len(words), b"".join(words)
    codes = np.frombuffer(joined, np.uint8)
    chars = int(len(codes) - np.count_nonzero((codes & 0xC0) == 0x80))
    lines = [x for x in text.split(b"\n") if x.strip()]
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    dup_lines, repeats = len(lines) - len(set(lines)), 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.flatnonzero(np.fromiter((seen[w] > 1 for w in windows), bool, len(windows)))
        repeats = len(np.unique(starts[:, None] + np.arange(3)))
    size = max(chars, 1)
    upper = np.count_nonzero((codes >= 65) & (codes <= 90))
    digits = np.count_nonzero((codes >= 48) & (codes <= 57))
    marks = sum(map(joined.count, (b"!", b"?", b"=", b"_", b"~", b"^", b"@", b"{", b"}", b"\\")))
    some = max(n, 1)
    return [n, chars, symbols, dup_lines, repeats], [
        n, chars / some, symbols / size, dup_lines / max(len(lines), 1), repeats / some, len(set(words)) / some,
        upper / size, digits / size, marks / some, n / max(len(lines), 1)]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth as node arrays: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): greater values go right
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality per row of ``x``, all trees descended together."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            values = x[np.arange(len(x))[:, None], self.feature[trees, node]]
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, n_trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, l2: float = 1.0) -> Trees:
    """Gradient-boosted trees for the logistic loss, monotone in the features with a direction.

    Splits that would order their two sides against the feature's direction are
    not made, and each side is bounded by the midpoint of the split, so that no
    deeper split can undo the order.
    """
    rate_good = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(rate_good / (1 - rate_good)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    inner, total = 2**depth - 1, np.full(len(y), base)
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            low, high = bounds[k]
            best = (1e-6, 0, np.inf, low, high, low, high)
            g, h = gradient[rows], hessian[rows]
            whole = g.sum() ** 2 / (h.sum() + l2)
            for f, cuts in enumerate(edges):
                left_g = np.cumsum(np.bincount(binned[rows, f], g, len(cuts) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, f], h, len(cuts) + 1))[:-1]
                left = np.clip(left_g / (left_h + l2), low, high)
                right = np.clip((g.sum() - left_g) / (h.sum() - left_h + l2), low, high)
                gain = left_g**2 / (left_h + l2) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + l2) - whole
                gain[directions[f] * (right - left) < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    middle = (left[at] + right[at]) / 2
                    up, down = directions[f] > 0, directions[f] < 0
                    best = (gain[at], f, cuts[at], middle if down else low, middle if up else high,
                            middle if up else low, middle if down else high)
            _, feature[tree, k], threshold[tree, k], *sides = best
            bounds[2 * k + 1], bounds[2 * k + 2] = tuple(sides[:2]), tuple(sides[2:])
            node[rows] = 2 * k + 1 + (x[rows, feature[tree, k]] > threshold[tree, k])
        for leaf in range(inner + 1):
            rows = node == inner + leaf
            step = gradient[rows].sum() / (hessian[rows].sum() + l2)
            value[tree, leaf] = rate * np.clip(step, *bounds[inner + leaf])
        total += value[tree, node - inner]
    return Trees(feature, threshold, value, base)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 7) -> Trees | None:
    """Trees fitted to about ``sample_rows`` labelled documents; None if only one kind of label is there.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Ids without a
    label or with labels that disagree are left out. The sample is drawn by a
    hash of the id, so that the same tables give the same trees.
    """
    agreed = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most")
    share = sample_rows / max(agreed.count(), 1)
    chosen = agreed.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # The sample's size is bounded by ``sample_rows``, so its ids can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = map_texts(texts, "text", ["quality"], "features array<double>",
                         lambda: lambda batch: [[text_statistics(t)[1] for t in batch]])
    rows = sorted((r.quality, *r.features) for r in measured.collect())
    data = np.array(rows, float).reshape(len(rows), len(FEATURES) + 1)
    if len(set(data[:, 0])) < 2:
        return None
    return fit_trees(data[:, 1:], data[:, 0], np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: Trees | None, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, counts, base_failed, score, kept)`` for every row of ``docs``.

    A word is a run of characters other than ASCII white space. A text fails
    the fixed rules with fewer than 50 words, or if more than half of its words
    lie in three-word windows that it repeats. Others are kept if the trees give
    them at least ``threshold``; without trees all others are kept, with a null
    score. A null text counts as one without words, a repeated row is judged
    again, and all other columns of ``docs`` are ignored.
    """
    def start():
        def judge(texts):
            counts, features = zip(*map(text_statistics, texts), strict=True)
            score = trees.score(np.array(features)) if trees else [None] * len(texts)
            return [*zip(*counts, strict=True), score]

        return judge

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return map_texts(docs, "text", ["doc_id"], ", ".join(f"{c} long" for c in COUNTS) + ", score double", start).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), "score",
        (~failed & (F.coalesce("score", F.lit(1.0)) >= threshold)).alias("kept"))
