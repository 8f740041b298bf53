"""Source mix: targets worked by hand, flows over overlapping sources, and totals near their targets."""

import random

import pytest
from pyspark.sql import functions as F

from kinrank.llm.mixing import cheapest_flow, flow_by_part, mix_sources, source_mix, source_targets


def test_targets_share_all_words_and_stop_at_three_times_a_source():
    # Weights 1, 2, 3 of 600 words: 100, 200, 300; c stops at 30, and 570 are shared 1 to 2.
    assert source_targets({"a": 350, "b": 240, "c": 10}, 600) == pytest.approx({"a": 190, "b": 380, "c": 30})
    assert list(source_targets({None: 5, "é": 5, "Z": 5, "a": 5}, 20)) == ["Z", "a", "é", None]
    assert source_targets({}, 0) == {}
    assert source_targets({"a": 0, "b": 0}, 0) == {"a": 0, "b": 0}


def test_shared_documents_go_where_they_spare_repeats():
    # x and y need 30 words each; only x's own 10 words would repeat if the shared 20 did not go to x.
    given = cheapest_flow([10, 30, 20], [[0], [1], [0, 1]], [30, 30])
    assert [sum(g.values()) for g in given] == [10, 30, 20]
    assert given[2] == {0: 20}
    assert cheapest_flow([10], [[0]], [100]) == [{0: 30}]


def test_mix_comes_near_its_targets(spark, mid_tables):
    docs = spark.read.parquet(f"{mid_tables}/documents.parquet")
    rows = source_mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] in {k * r["size"] for k in range(4)} for r in rows)
    of = {r["doc_id"]: r["source"] for r in docs.collect()}
    sums = {}
    for r in rows:
        got = sums.setdefault(of[r["doc_id"]], [0, 0, r["source_size"], r["target"]])
        got[0] += r["size"]
        got[1] += r["taken"]
    assert all(size == all_words and abs(taken - target) <= 0.01 * target for size, taken, all_words, target in sums.values())
    assert sum(x[3] for x in sums.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(source_mix(docs.repartition(5)).collect()) == sorted(rows)


def test_overlapping_sources_and_odd_rows(spark):
    rows = [(i, "w " * 10, ["a"] if i < 10 else ["b", "a"] if i < 40 else ["b"], "m") for i in range(100)]
    rows += [(None, None, None, "m"), (None, "", [], "m"), (3, "x", [None, "a"], "m"), (3, "x", ["a", None], "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, plan string")
    mixed, sources = mix_sources(docs, F.col("sources"), F.length("text") / 2)
    found = mixed.collect()
    assert len(found) == len(rows) and sources["a"][0] == 400 and {r["plan"] for r in found} == {"m"}
    taken = sum(r["mix"]["size"] * r["mix"]["times"] for r in found if r["mix"]["size"])
    assert abs(taken - sum(t for _, t in sources.values())) <= 10
    assert all(r["mix"]["times"] == 0 for r in found if not r["text"])


def test_no_rows(spark):
    assert source_mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_ten_thousand_sources(spark):
    rows = [(i, f"s{i % 10_000}", "word " * (5 + i % 3)) for i in range(60_000)]
    mixed = source_mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    off = mixed.groupBy("source_size", "target", F.col("doc_id") % 10_000).agg(F.abs(F.sum("taken") - F.first("target")).alias("off"))
    assert off.agg(F.max("off")).first()[0] <= 4  # within half a document


def test_sources_that_do_not_overlap_are_solved_apart():
    rng = random.Random(7)
    for _ in range(60):
        quota = [rng.randrange(30) for _ in range(6)]
        members = [sorted(rng.sample(range(6), rng.choice([1, 1, 2]))) for _ in range(6)]
        capacity = [rng.randrange(1, 12) for _ in members]
        whole, apart = (solve(capacity, members, quota) for solve in (cheapest_flow, flow_by_part))
        cost = [sum(max(0, sum(g.values()) - c) + 2 * max(0, sum(g.values()) - 2 * c) for g, c in zip(x, capacity)) for x in (whole, apart)]
        assert cost[0] == cost[1] and sum(map(sum, map(dict.values, whole))) == sum(map(sum, map(dict.values, apart)))
