"""Suggested businesses: the promised number of new businesses per user, and about as many hits as plain popularity."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from kinrank.plans.rating_jobs import business_recommendations
from kinrank.sources.tables import read_table

CUT = datetime(2024, 10, 1)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_suggestions(spark, data_root, size):
    tables = f"{data_root}/{size}"
    past, later, counts = defaultdict(set), set(), Counter()
    for r in read_table(spark, tables, "reviews").selectExpr(
            "user_id u", "trim(business_id) b", "reviewed_at < timestamp'2024-10-01 00:00:00Z' old").collect():
        if None in (r.u, r.b, r.old):
            continue
        if r.old:
            past[r.u].add(r.b)
            counts[r.b] += 1
        else:
            later.add((r.u, r.b))
    found = defaultdict(dict)
    for r in business_recommendations(spark, tables).collect():
        found[r.user_id][r.rank] = r.business_id
    assert set(found) == set(past)
    order = sorted(counts, key=lambda b: (-counts[b], b.encode()))
    hits = plain = 0
    for u, own in past.items():
        best = [b for b in order[:len(own) + 10] if b not in own][:10]
        assert sorted(found[u]) == list(range(1, len(best) + 1)) and len(set(found[u].values()) - own) == len(best)
        hits += sum((u, b) in later for b in found[u].values())
        plain += sum((u, b) in later for b in best)
    assert hits >= 0.9 * plain or plain < 100
