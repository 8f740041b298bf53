"""Drawing the documents whose words are distributed most like those of a target collection.

Features are runs of words, hashed into buckets. A document weighs more the more
its buckets are frequent in the target and rare in the documents at hand.
Adding noise of the right kind to the weights before taking the highest ones
draws documents in proportion to their weights, without putting any back.

Many lines occur in many documents. Texts are therefore cut at line feeds, the
features of each different line are counted once and multiplied by how often the
line occurs, and only runs of words across line feeds are taken from the texts.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import column, once
from kinrank.operators.ordering import numbered_in_order
from kinrank.session import checkpoint_dir, scratch_path

#: Letters of any script and digits; ASCII letters are in lower case by then.
_WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))


def _starts(words: Column, n: int) -> Column:
    """Where runs of ``n`` words start, from 1."""
    return F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))


def _hashed(features: Column, buckets: int) -> Column:
    return F.transform(features, lambda f: (F.crc32(f) % buckets).cast("int"))


def _within_lines(line: Column, longest: int, buckets: int) -> Column:
    """The number of words of a line, and the bucket of every run of 1 to ``longest`` of them."""
    def of_length(words: Column, n: int) -> Column:
        return F.transform(_starts(words, n), lambda i: F.array_join(F.slice(words, i, F.lit(n)), " "))

    def runs(words: Column) -> Column:
        longer = (of_length(words, n) for n in range(2, longest + 1))
        return F.struct(F.size(words).alias("n_words"), _hashed(F.concat(words, *longer), buckets).alias("buckets"))

    return once(_words(line), runs)


def _across_lines(lines: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of up to ``longest`` words that begins in one line and ends in another.

    Of each line, only the words near its ends can be part of one; a null stands for those between.
    """
    edge = longest - 1

    def ends(line: Column, i: Column) -> Column:
        def tagged(words: Column) -> Column:
            return F.transform(words, lambda w: F.struct(w.alias("word"), i.alias("line")))

        gap = F.array(F.struct(F.lit(None).cast("string").alias("word"), i.alias("line")))
        return once(_words(line), lambda words: F.when(F.size(words) <= 2 * edge, tagged(words)).otherwise(
            F.concat(tagged(F.slice(words, 1, edge)), gap, tagged(F.slice(words, -edge, edge)))))

    def of_length(words: Column, n: int) -> Column:
        crossing = F.filter(_starts(words, n), lambda i: (words[i - 1]["line"] != words[i + (n - 2)]["line"])
                            & ~F.exists(F.slice(words, i, F.lit(n)), lambda w: w["word"].isNull()))
        return F.transform(crossing, lambda i: F.array_join(F.slice(words, i, F.lit(n))["word"], " "))

    return _hashed(once(F.flatten(F.transform(lines, ends)), lambda words: F.concat(
        *(of_length(words, n) for n in range(2, longest + 1)))), buckets)


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _first_hash(line: Column) -> Column:
    """With the second hash, this names a line."""
    return F.xxhash64(line)


def _second_hash(line: Column) -> Column:
    return F.xxhash64(F.lit(1), line)


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(column(text_col).cast("string"), F.lit("")), "\n")


def _different_lines(texts: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``(a, b, times, n_words, buckets)`` of every different line, written to the shared folder."""
    lines = texts.select(F.explode(_lines(text_col)).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    line = F.col("line")
    return _written(lines.select(_first_hash(line).alias("a"), _second_hash(line).alias("b"), "times", _within_lines(line, longest, buckets).alias("found"))
                    .select("a", "b", "times", "found.*"), "lines")


def _bucket_sizes(lines: DataFrame, texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds, in ``lines`` and across the lines of ``texts``."""
    found = lines.select("times", "buckets").unionByName(texts.select(F.lit(1).cast("long").alias("times"), F.col("across").alias("buckets")))
    counts = found.select("times", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.sum("times").alias("n"))
    sizes = np.zeros(buckets)
    for bucket, n in counts.collect():  # one row per bucket at most
        sizes[bucket] = n
    return sizes


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; every bucket counts once more."""
    buckets, total, target_total = len(own), float(own.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (target_total + buckets))))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], np.int64)


def _with_gain(rows: DataFrame, bucket_col: str, gains: np.ndarray) -> DataFrame:
    """``rows`` with ``n`` and ``gain``, the number of features in ``bucket_col`` and their gains' sum, in its place."""
    kept = [c for c in rows.columns if c != bucket_col]

    def run(batches):
        for batch in batches:
            lists = batch.column(bucket_col).fill_null([])
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()])])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.diff(ends).astype(np.int64)),
                                              pa.array(sums[ends[1:]] - sums[ends[:-1]])], names=[*kept, "n", "gain"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in kept), "n long", "gain long"]))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.1,
             min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every row of ``docs``; drawn are those with a ``rank``.

    Features are runs of 1 to ``longest`` words. ``weight`` is the mean gain of a
    text's features (see :func:`bucket_gains`) in whole numbers, rounded down, and
    0 without features. ``score`` adds noise that depends on ``seed`` and the id.
    Of the rows with at least ``min_words`` words, the ``share`` with the highest
    scores is drawn; ``rank`` counts them from the best, ties by id.

    A null text has no words. Repeated rows are scored and drawn one by one. Rows
    with a null id share the same noise. Both tables may be empty; further
    columns are not read.
    """
    checkpoint_dir(docs.sparkSession)

    def with_lines(texts: DataFrame, *more: Column) -> DataFrame:
        lines = _lines(text_col)
        across = _across_lines(lines, longest, buckets) if longest > 1 else F.array().cast("array<int>")
        return texts.select(*more, F.transform(lines, _first_hash).alias("a"), F.transform(lines, _second_hash).alias("b"),
                            across.alias("across"))

    texts = _written(with_lines(docs, F.monotonically_increasing_id().alias("row"), column(id_col).alias("id")), "texts")
    lines = _different_lines(docs, text_col, longest, buckets)
    gains = bucket_gains(_bucket_sizes(lines, texts, buckets), _bucket_sizes(
        _different_lines(target, text_col, longest, buckets), with_lines(target), buckets))
    per_line = _with_gain(lines.select("a", "b", "n_words", "buckets"), "buckets", gains)
    of_lines = texts.select("row", "id", F.explode(F.arrays_zip("a", "b")).alias("line")).select("row", "id", "line.*")
    parts = of_lines.join(per_line, ["a", "b"]).select("row", "id", "n_words", "n", "gain")
    if longest > 1:
        parts = parts.unionByName(_with_gain(texts.select("row", "id", F.lit(0).alias("n_words"), "across"), "across", gains))
    sums = parts.groupBy("row", "id").agg(*(F.sum(c).alias(c) for c in ("n_words", "n", "gain")))
    weight = F.when(F.col("n") > 0, F.expr("(gain - pmod(gain, n)) div n")).otherwise(0)
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = sums.select("id", "n_words", F.col("n").alias("n_features"), weight.alias("weight")).withColumn(
        "score", F.col("weight") + noise).checkpoint()
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = math.floor(share * long_enough.count() + 1e-9)
    ranked = numbered_in_order(long_enough, [F.desc("score"), F.col("id")], "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
