"""Backbone of the friendship graph against a plain spanning forest, on graphs made up for the tests."""

import random

import pytest

from kinrank.operators.backbone import friendship_backbone
from kinrank.sources.tables import read_table
from tests.helpers import rows_of


def plain_backbone(rows):
    friends = {}
    for user, listed in rows:
        friends.setdefault(user, set()).update(v for v in listed or [] if v is not None and v != user)
    ranked = sorted((-len(friends[a] & friends[b]), a, b) for a in friends for b in friends[a]
                    if a < b and a in friends.get(b, ()))
    root = {}

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x

    kept = []
    for minus, a, b in ranked:
        if find(a) != find(b):
            root[find(a)] = find(b)
            kept.append((a, b, -minus))
    return sorted(kept)


@pytest.mark.parametrize("seed, users, links", [(1, 40, 60), (2, 60, 300), (3, 30, 12)])
def test_backbone_equals_plain_spanning_forest(spark, seed, users, links):
    rng = random.Random(seed)
    lists = {u: [] for u in range(users)}
    for _ in range(links):
        a, b = rng.randrange(users), rng.randrange(users)
        lists[a].append(b)
        if rng.random() < 0.9:
            lists[b].append(a)
    rows = [*lists.items(), (3, None), (4, [None, 4]), (5, [6, 6])]
    assert rows_of(friendship_backbone(spark.createDataFrame(rows, "user_id bigint, friends array<bigint>"))) == plain_backbone(rows)


def test_backbone_of_sample_and_of_no_rows(spark, odd_tables):
    lists = read_table(spark, odd_tables, "friend_lists")
    assert rows_of(friendship_backbone(lists)) == plain_backbone([tuple(r) for r in lists.collect()])
    assert rows_of(friendship_backbone(lists.limit(0))) == []
