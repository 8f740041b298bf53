"""Reviews in time and together: limits of bursts, all ways to cut a history, and all sets of businesses."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from kinrank.operators import review_times
from kinrank.operators.review_times import _steady, coordinated_reviewers, rating_at_writing, review_bursts, steady_periods
from kinrank.sources.tables import REVIEWS

START = datetime(2024, 2, 28, 22, 30)


def table(spark, rows):
    return spark.createDataFrame(rows, REVIEWS)


def test_a_burst_lasts_while_waits_are_at_most_an_hour(spark):
    hour, micro = timedelta(hours=1), timedelta(microseconds=1)
    times = [START, START + hour, START + 2 * hour, START + 3 * hour + micro, START + 3 * hour + 2 * micro]
    rows = [(f"r{i}", None if i == 1 else "u", " b ", 4.0, t, START) for i, t in enumerate(times)]
    found = review_bursts(table(spark, [*reversed(rows), rows[3], rows[3]]))
    assert [tuple(r) for r in found.collect()] == [("b", times[0], times[2], 3, 1)]


def test_one_business_with_most_reviews(spark):
    rng = random.Random(5)
    rows = [(f"r{i}", f"u{rng.randrange(30)}", "hot" if i % 3 else f"b{i % 5}", rng.choice([1.0, 2.5, 5.0, None]),
             t := START + timedelta(minutes=rng.randrange(6_000)), t + timedelta(minutes=rng.randrange(90))) for i in range(900)]
    for r in rating_at_writing(table(spark, rows)).collect():
        before = [s for _, _, b, s, _, got in rows if b == r.business_id and s is not None and got < r.reviewed_at]
        assert r.n_reviews_then == len(before)
        assert r.avg_stars_then == (int(20 * sum(before) / len(before) + 1) // 2 / 10 if len(before) > 1 else None)
    met = Counter()
    for a, b in itertools.product(sorted({r[1] for r in rows}), repeat=2):
        if a < b:
            met[a, b] = len({x[2] for x in rows if x[1] == a for y in rows
                             if y[1] == b and x[2] == y[2] and abs(x[4] - y[4]) <= timedelta(hours=6)})
    found = {(r.user_a, r.user_b): r.n_businesses for r in coordinated_reviewers(table(spark, rows)).collect()}
    assert found == {pair: n for pair, n in met.items() if n >= 2}


def test_pairs_are_formed_away_from_the_busiest_business(spark, monkeypatch):
    rows = [(f"r{u}", f"u{u:02}", "hot", 4.0, START + timedelta(minutes=u), START) for u in range(40)]
    rows += [(f"s{u}", f"u{u:02}", f"b{u // 2}", 4.0, START + timedelta(days=1, minutes=u), START) for u in range(40)]
    formed, whole = [], review_times._coincidences
    monkeypatch.setattr(review_times, "_coincidences", lambda *a: formed.append(whole(*a)) or formed[-1])
    found = coordinated_reviewers(table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [
        (f"u{u:02}", f"u{u + 1:02}", 2, START + timedelta(minutes=u), START + timedelta(days=1, minutes=u + 1)) for u in range(0, 40, 2)]
    assert sum(f.count() for f in formed) == 20


def cheapest_division(days: dict[date, list[float]]) -> list[tuple]:
    """By trying every division."""
    order = sorted(days)
    best = None
    for cuts in itertools.product([0, 1], repeat=len(order) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(order)]
        parts = [order[a:b] for a, b in zip([0, *ends], ends)]
        stars = [[s for d in part for s in days[d]] for part in parts]
        cost = sum(sum((s - sum(p) / len(p)) ** 2 for s in p) + 10 for p in stars)
        found = round(cost, 7), len(parts), ends, [(p[0], p[-1], len(s), round(sum(s) / len(s), 9)) for p, s in zip(parts, stars)]
        best = min(best or found, found)
    return best[3]


def test_steady_periods_equal_brute_force(spark):
    rng, rows, expected = random.Random(9), [], {}
    for b in range(25):
        days = {}
        for d in sorted(rng.sample(range(40), rng.randrange(1, 9))):
            level = rng.choice([[1, 1.5], [5, 4.5], [3]]) if b % 2 else [1, 5][d > 20:][:1]
            days[date(2024, 1, 1) + timedelta(days=d)] = [float(rng.choice(level)) for _ in range(rng.randrange(1, 7))]
        expected[f"b{b}"] = cheapest_division(days)
        rows += [(f"{b}", "u", f"b{b} ", s, datetime(d.year, d.month, d.day, 23, 59), START) for d, all_stars in days.items() for s in all_stars]
    rows += [("x", "u", "b1", 9.0, START, START), ("x", "u", None, 3.0, START, START), ("x", "u", "b1", 1.0, None, START)]
    found = {}
    for r in steady_periods(table(spark, rows)).orderBy("business_id", "period").collect():
        found.setdefault(r.business_id, []).append((r.first_day, r.last_day, r.n_reviews, round(r.avg_stars, 9)))
    assert found == expected and any(len(p) > 1 for p in found.values())


def test_histories_of_many_businesses_are_cut_in_few_calls(spark):
    """Made-up businesses whose histories differ in length: all of a batch are cut together, each as if it were alone."""
    rng = random.Random(9)
    sizes = [1, 2, 3, 30, 31, 200] * 20
    frame = pd.DataFrame({
        "business_id": [f"b{i}" for i in range(len(sizes))], "day": [list(range(size)) for size in sizes], "n": [[1] * size for size in sizes],
        "total": [[float(rng.choice((-2, 2)) if day // 25 % 2 else 0) for day in range(size)] for size in sizes]})
    frame["squares"] = [[x * x for x in stars] for stars in frame["total"]]
    together = list(_steady([frame], 10.0))
    alone = pd.concat([part for i in range(len(sizes)) for part in _steady([frame.iloc[[i]]], 10.0)])
    key = ["business_id", "period"]
    pd.testing.assert_frame_equal(pd.concat(together).sort_values(key, ignore_index=True), alone.sort_values(key, ignore_index=True))
    assert len(together) < len(sizes) and alone["period"].max() > 1
