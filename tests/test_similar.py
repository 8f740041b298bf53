"""Similar friend lists against brute force, with one id that nearly everybody lists."""

import random
from itertools import combinations

import pytest

from kinrank.operators import sketches as sk
from kinrank.sources.tables import read_table
from tests.helpers import rows_of


def brute_force(sets: dict, threshold: float) -> dict:
    big = {u: s for u, s in sets.items() if len(s) >= 5}
    return {(a, b): len(big[a] & big[b]) / len(big[a] | big[b]) for a, b in combinations(sorted(big), 2)
            if len(big[a] & big[b]) >= threshold * len(big[a] | big[b])}


def test_all_pairs_above_the_threshold_are_found(spark):
    rng = random.Random(6)
    sets = {u: {999, *rng.sample(range(2_000), 5)} for u in range(3_000, 3_400)}
    for u in range(5_000, 5_100):
        twin = set(rng.choice(list(sets.values())))
        sets[u] = twin | set(rng.sample(range(2_000), rng.randint(0, 4)))
    frame = spark.createDataFrame([(u, sorted(s)) for u, s in sets.items()], "user_id bigint, friends array<bigint>")
    assert {(a, b): pytest.approx(j) for a, b, j in rows_of(sk.similar_friend_sets(frame))} == brute_force(sets, 0.5)


def test_pairs_of_the_sample_lists(spark, small_tables):
    sets = {}
    lists = read_table(spark, small_tables, "friend_lists")
    for u, friends in lists.collect():
        sets.setdefault(u, set()).update(f for f in friends or () if f is not None and f != u)
    assert {(a, b): pytest.approx(j) for a, b, j in rows_of(sk.similar_friend_sets(lists))} == brute_force(sets, 0.5)


def test_sets_that_meet_too_late_are_no_candidates(spark):
    common = [100, *range(200, 205)]  # too little for half of all ids of two users
    sets = {1: [11, 12, 13, 14, *common], 2: [21, 22, 23, 24, *common], 3: [11, 12, 13, 14, *common]}
    members = spark.createDataFrame([(u, v, len(ids)) for u, ids in sets.items() for v in ids], "user_id bigint, friend_id bigint, n_friends bigint")
    assert list(map(tuple, sk.alike_candidates(members, 0.5).collect())) == [(1, 3, 10, 10)]
