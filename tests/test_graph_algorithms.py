"""Iterative and approximate graph jobs against brute-force answers on small made-up graphs."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.operators import friends as fr
from kinrank.operators import reach as rc
from kinrank.operators import sketches as sk
from kinrank.sources.tables import FRIEND_LISTS
from tests.helpers import rows_of


# Two components joined only through one-sided listings, a chain that needs
# many rounds, a clique, a dangling id (99) and a user listing nobody (50).
GRAPH = [
    (1, [2, 3, 4]), (2, [1, 3, 4]), (3, [1, 2, 4]), (4, [1, 2, 3, 5]), (5, [4, 6]),
    (6, [5, 7]), (7, [6, 8]), (8, [7, 9]), (9, [8, 10]), (10, [9, 99]),
    (20, [21, 22]), (21, [20, 22, 23]), (22, [20, 21]), (23, [21]), (50, []), (30, [20]), (30, [30, None]),
]


def sets_of(rows):
    f = collections.defaultdict(set)
    for u, fs in rows:
        f[u]
        for v in fs or []:
            if v is not None and v != u:
                f[u].add(v)
    return f


def mutual(f):
    return {u: {v for v in s if u in f.get(v, ())} for u, s in f.items()}


@pytest.fixture(scope="module")
def graph(spark):
    return spark.createDataFrame(GRAPH, "user_id bigint, friends array<bigint>")


def _power(f, teleport):
    nodes = sorted(set(f) | {v for s in f.values() for v in s})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    t = np.array([teleport(x) for x in nodes], dtype=float)
    r = t.copy()
    for _ in range(2000):
        new = 0.15 * t
        dangling = sum(r[idx[x]] for x in nodes if not f.get(x))
        new += 0.85 * dangling * t
        for x, s in f.items():
            for y in s:
                new[idx[y]] += 0.85 * r[idx[x]] / len(s)
        r = new
    return {x: r[idx[x]] for x in nodes}


def test_two_hop_reach(graph):
    f = sets_of(GRAPH)
    expected = []
    for x in sorted({u for u, _ in GRAPH}):
        reach = set(f[x]) | {z for y in f[x] for z in f.get(y, ())}
        reach.discard(x)
        expected.append((x, len(f[x]), len(reach)))
    assert rows_of(rc.two_hop_reach(graph)) == expected
    approx = rows_of(rc.approx_two_hop_reach(graph))
    assert [(a, b, float(c)) for a, b, c in expected] == approx


@pytest.mark.parametrize("n_hubs", [0, 2, 12])
def test_two_hop_reach_through_hubs(spark, n_hubs):
    rng = random.Random(n_hubs)
    sets = {u: {v for v in range(70) if v != u and rng.random() < (0.6 if u < 4 or v < 4 else 0.02)} for u in range(60)}
    got = rc.two_hop_reach(spark.createDataFrame([(u, sorted(f)) for u, f in sets.items()], FRIEND_LISTS), n_hubs)
    assert rows_of(got) == [(u, len(f), len(f.union(*(sets.get(v, ()) for v in f)) - {u})) for u, f in sets.items()]


def test_a_long_friend_set_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(fr, "ROWS_PER_SET", 10)
    ids = list(range(1, 101))
    edges = fr.friend_pair_edges(spark.createDataFrame([(0, ids), (1, [0])], FRIEND_LISTS)).withColumn("task", F.spark_partition_id())
    got = edges.collect()
    assert sorted((r.user_a, r.user_b, r.owner_id) for r in got) == [(0, i, 0) for i in ids]
    assert all(r.owner_friends == ids for r in got)
    assert len({r.task for r in got}) > 1


def test_a_long_friend_set_is_not_moved_once_per_friend(spark, monkeypatch):
    moved, whole = [], fr._with_friend_sets
    monkeypatch.setattr(fr, "_with_friend_sets", lambda rows, *a: moved.append(rows) or whole(rows, *a))
    ids = list(range(1, 101))
    lists = spark.createDataFrame([(50, [i for i in ids if i != 50]), *((i, [50, 7]) for i in ids if i != 50)], FRIEND_LISTS)
    got = {(r.user_a, r.user_b): (r.friends_a, r.friends_b) for r in fr.reciprocal_pairs_with_lists(lists).collect()}
    for i in ids:
        if i != 50:
            sides = [(i, sorted({50, 7} - {i})), (50, [x for x in ids if x != 50])]
            assert got[min(i, 50), max(i, 50)] == tuple(friends for _, friends in sorted(sides))
    assert len(got) == 99
    assert moved[-1].agg(F.max(F.size("short"))).first()[0] == 2


def test_similar_lists_find_planted_pairs(spark):
    base = list(range(100, 120))
    rows = [(1, base), (2, base[:-2] + [500, 501]), (3, base[:10] + list(range(600, 610))), (4, list(range(700, 710)))]
    g = spark.createDataFrame(rows, "user_id bigint, friends array<bigint>")
    got = rows_of(sk.similar_friend_sets(g))
    assert [(a, b) for a, b, _ in got] == [(1, 2)]
    assert got[0][2] == pytest.approx(18 / 22)


def test_distinct_reviewers_exact_when_small(spark):
    rows = [(f"u{i % 57}", " b1 ") for i in range(300)] + [(f"u{i}", "b2") for i in range(5000)]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    got = {r["business_id"]: (r["n_reviewers_estimate"], r["n_rows"]) for r in sk.distinct_reviewers(df).collect()}
    assert got["b1"] == (57.0, 300)
    assert abs(got["b2"][0] - 5000) / 5000 < 0.1


def test_heavy_hitters_bounds(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [("edge",)] * 95 + [(f"c{i}",) for i in range(10000)]
    df = spark.createDataFrame(rows, "business_id string").repartition(7)
    got = dict(rows_of(sk.heavy_hitters(df)))
    n = len(rows)
    assert set(got) >= {"hot", "warm"} and "c1" not in got
    assert abs(got["hot"] - 3000 / n) <= 0.001 and abs(got["warm"] - 150 / n) <= 0.001


def test_quantiles_are_own_values(spark):
    rows = [("b", float(s)) for s in [1, 2, 2, 3, 5, 5, 5, 4, 4, 1]]
    got = sk.rating_quantiles(spark.createDataFrame(rows, "business_id string, stars double")).first()
    assert (got["n_reviews"], got["p50"], got["p90"]) == (10, 3.0, 5.0)


def test_rating_prediction_beats_business_means(spark, mid_tables):
    from kinrank.operators import prediction as pr
    from kinrank.sources.tables import read_table
    reviews = read_table(spark, mid_tables, "reviews")
    _, test = pr.split_by_time(pr.usable_reviews(reviews))
    predicted = pr.predict_last_quarter(reviews)
    assert predicted.count() == test.count()
    assert pr.rmse(test, predicted) <= 1.02 * pr.rmse(test, pr.business_mean_baseline(reviews))


def test_biases_fitted_together_equal_those_fitted_alone(spark):
    from kinrank.operators.prediction import fit_biases

    rows = [(f"u{i % 7}", f"b{i * i % 5}", float(1 + i * 3 % 5)) for i in range(60)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    settings = [(None, 1.0), (10.0, 3.0), (50.0, 1.0)]
    mu, bu, bi = fit_biases(train, settings)
    assert bu.columns == ["user_id", "bu1", "bu2"]
    for i, setting in enumerate(settings):
        alone = fit_biases(train, [setting])
        assert alone[0] == mu and rows_of(alone[2]) == rows_of(bi.select("business_id", f"bi{i}"))
        assert alone[1] is None if i == 0 else rows_of(alone[1]) == rows_of(bu.select("user_id", f"bu{i}"))
