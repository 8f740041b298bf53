"""Streaming jobs: results equal the batch jobs however the input is cut into files and runs.

Rows are made up for the tests. Each test lands files one at a time into a
folder, runs the stream until it has caught up, stops, lands more and
restarts from the same checkpoint.
"""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from kinrank.operators import changes as ch
from kinrank.operators import quality as q
from kinrank.operators import ratings as rt
from kinrank.operators.friends import recommendations_from_edges
from kinrank.sources import text_lines as tl
from kinrank.sources.tables import BUSINESS_UPDATES, FRIEND_CHANGES, LINE_FILE, REVIEWS
from kinrank.streaming import mirrors
from kinrank.streaming import reviews as sr
from kinrank.streaming import tables as stt
from kinrank.streaming.common import read_batches
from tests.helpers import rows_of


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


REVIEW_ROWS = [
    ("r1", "u1", "b1", 5.0, ts(0), ts(1)),
    ("r2", "u2", " b1", 4.0, ts(0), ts(2)),
    ("r1", "u1", "b1", 5.0, ts(0), ts(1)),      # redelivered copy
    ("r3", "u1", "b2", 3.0, ts(-100), ts(3)),   # more than two days late
    ("r4", "u3", "b2", None, ts(2), ts(4)),
    ("r2", "u2", "b1", 1.0, ts(0), ts(30)),     # later edit of r2
    ("r5", "u3", "b2", 4.0, ts(20), ts(31)),
    ("r6", None, "b3", 2.0, ts(40), ts(60)),
    ("r7", "u1", "b3", 4.0, None, ts(70)),
    ("r8", "u2", "b2", 2.0, ts(69), ts(100)),
]
BUSINESS_ROWS = [("b1", "1 Elm StPalo Alto", "List()"), ("b2", "2 Oak AveIthaca", None), ("b3", "3 Palo Alto Ave", "x")]


def land(spark, rows, schema, cuts):
    """Split rows into files at the given cut points; return (folder, writer of the next file)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]

    def write(i):
        spark.createDataFrame(chunks[i], schema).coalesce(1).write.parquet(os.path.join(folder, f"chunk{i}"))
        for name in os.listdir(os.path.join(folder, f"chunk{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"chunk{i}", name), os.path.join(folder, f"file{i}.parquet"))
        time.sleep(0.05)
    return folder, write, len(chunks)


def run_in_two_starts(spark, rows, schema, cuts, run):
    folder, write, n = land(spark, rows, schema, cuts)
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(n):
        write(i)
        os.rename(os.path.join(folder, f"file{i}.parquet"), os.path.join(landing, f"file{i}.parquet"))
        if i in (0, n - 1):
            run(landing, work)
    return work


def test_business_averages_and_area_ratings(spark):
    businesses = spark.createDataFrame(BUSINESS_ROWS, "business_id string, address string, categories string")

    def run(src, work):
        sr.business_average_ratings_stream(spark, src, f"{work}/avg", f"{work}/ck1", max_files_per_trigger=1)
        sr.user_ratings_in_area_stream(spark, src, businesses, f"{work}/area", f"{work}/ck2", max_files_per_trigger=1)
    work = run_in_two_starts(spark, REVIEW_ROWS, REVIEWS, [3, 6], run)
    batch = spark.createDataFrame(REVIEW_ROWS, REVIEWS)
    assert rows_of(sr.current_business_averages(spark, f"{work}/avg")) == rows_of(rt.business_averages(batch, 2))
    assert rows_of(sr.current_user_ratings(spark, f"{work}/area")) == rows_of(rt.user_ratings_in_area(batch, businesses))


def test_dedupe_emits_each_id_once(spark):
    work = run_in_two_starts(spark, REVIEW_ROWS, REVIEWS, [2, 5], lambda src, w: sr.dedupe_reviews_stream(
        spark, src, f"{w}/sink", f"{w}/ck", max_files_per_trigger=1))
    got = sr.first_versions(spark, f"{work}/sink")
    expected = q.one_version_per_review(spark.createDataFrame(REVIEW_ROWS, REVIEWS), newest_first=False)
    assert rows_of(got) == rows_of(expected)


def test_dedupe_decides_among_all_rows_of_one_time(spark):
    rows = [("r1", "u", "b", 2.0, ts(0), ts(1)), ("r1", "u", "b", 5.0, ts(0), ts(1)), ("r1", "u", "b", 4.0, ts(0), ts(1)),
            ("r2", "u", "b", 1.0, ts(0), ts(2)), ("r1", "u", "b", 3.0, ts(0), ts(3)), ("r2", "u", "b", 3.0, ts(0), ts(3)),
            ("r3", "u", "b", 3.0, ts(0), ts(3)), (None, "u", "b", 2.0, ts(0), ts(3)), (None, "u", "b", 1.0, ts(0), ts(4)),
            ("r3", "u", "b", 4.0, ts(0), ts(4)), (None, "u", "b", 4.0, ts(0), ts(5))]
    work = run_in_two_starts(spark, rows, REVIEWS, [1, 2, 4, 7, 8, 10], lambda src, w: sr.dedupe_reviews_stream(
        spark, src, f"{w}/sink", f"{w}/ck", max_files_per_trigger=1))
    got = {r["review_id"]: r["stars"] for r in sr.first_versions(spark, f"{work}/sink").collect()}
    assert got == {"r1": 5.0, "r2": 1.0, "r3": 3.0, None: 2.0}
    assert sr.first_versions(spark, f"{work}/sink").count() == 4
    assert {r["review_id"] for r in read_batches(spark, f"{work}/sink/passed").collect()} == {"r1", "r2", "r3", None}


def test_suggestions_follow_the_changes(spark):
    rows = [(i, [j for j in range(12) if j != i and (i + j) % 3]) for i in range(12)]
    lists = spark.createDataFrame(rows, "user_id bigint, friends array<bigint>")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    work = run_in_two_starts(spark, CHANGE_ROWS, FRIEND_CHANGES, [2, 5], lambda src, w: stt.friend_suggestions_stream(
        spark, lists, src, f"{w}/decisions", f"{w}/suggestions", f"{w}/ck", max_common_degree=7, max_files_per_trigger=1))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept  # batches release what they persist
    edges, _ = ch.apply_friend_changes(lists, spark.createDataFrame(CHANGE_ROWS, FRIEND_CHANGES))
    assert rows_of(stt.current_suggestions(spark, f"{work}/suggestions")) == rows_of(recommendations_from_edges(edges, max_common_degree=7))


def test_daily_counts_finalize_each_day_once(spark):
    work = run_in_two_starts(spark, REVIEW_ROWS, REVIEWS, [4, 7], lambda src, w: sr.daily_review_counts_stream(
        spark, src, f"{w}/out", f"{w}/ck", max_files_per_trigger=1))
    counted = [r for r in REVIEW_ROWS if r[4] is not None and r[5] - r[4] <= dt.timedelta(hours=48)]
    by_day = {}
    for r in counted:
        d = r[4].date()
        n, k = by_day.get(d, (0, 0))
        by_day[d] = (n + 1, k + (r[3] is not None))
    assert rows_of(sr.daily_counts(spark, f"{work}/out")) == rows_of([(d, n, k) for d, (n, k) in by_day.items()])
    final = read_batches(spark, f"{work}/out/final").groupBy("review_date").count()
    assert final.where(F.col("count") > 1).count() == 0
    horizon = max(r[5] for r in REVIEW_ROWS)
    closed = {d for d in by_day if dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) + dt.timedelta(hours=48) <= horizon}
    assert {r[0] for r in final.collect()} == closed


CHANGE_ROWS = [
    (1, 1, 2, "remove", ts(5), ts(6)),
    (2, 1, 9, "add", ts(1), ts(7)),
    (3, 3, 1, "add", ts(2), ts(8)),
    (1, 1, 2, "remove", ts(5), ts(6)),      # redelivered
    (4, 1, 2, "add", ts(3), ts(9)),         # late and older: must not win
    (5, 7, None, "add", ts(1), ts(9)),
    (6, 8, 8, "add", ts(1), ts(9)),
    (7, 9, 1, "add", ts(4), ts(10)),
    (8, 9, 1, "remove", ts(4), ts(11)),     # same time, larger id wins
]


def test_friend_changes_stream_equals_batch(spark):
    lists = spark.createDataFrame([(1, [2, 3]), (2, [1]), (3, [1]), (4, [])], "user_id bigint, friends array<bigint>")
    work = run_in_two_starts(spark, CHANGE_ROWS, FRIEND_CHANGES, [3, 6], lambda src, w: stt.friend_changes_stream(
        spark, src, f"{w}/decisions", f"{w}/ck", max_files_per_trigger=1))
    edges, users = ch.apply_friend_changes(lists, spark.createDataFrame(CHANGE_ROWS, FRIEND_CHANGES))
    expected = ch.sets_from_edges(users, edges)
    assert rows_of(stt.current_friend_sets(spark, lists, f"{work}/decisions")) == rows_of(expected)
    assert rows_of(expected) == [(1, (3, 9)), (2, (1,)), (3, (1,)), (4, ()), (9, ())]


def test_changes_are_settled_once_and_in_time(spark):
    day = 24
    rows = [(1, 1, 2, "add", ts(0), ts(1)), (2, 2, 1, "add", ts(10 * day), ts(10 * day)), (2, 2, 1, "add", ts(10 * day), ts(10 * day + 1)),
            (3, 2, 1, "add", ts(9 * day), ts(10 * day + 2)), (4, 3, 4, "add", ts(11 * day), ts(14 * day)),  # late by three days
            (5, 4, 3, "remove", ts(15 * day), ts(15 * day)), (6, 3, 4, "remove", ts(45 * day), ts(45 * day)),
            (7, 5, 6, "add", ts(50 * day), ts(50 * day)), (8, 6, 5, "add", ts(81 * day), ts(81 * day)), (9, 6, None, "add", ts(82 * day), ts(82 * day))]
    work = run_in_two_starts(spark, rows, FRIEND_CHANGES, [1, 3, 6, 8, 9], lambda src, w: mirrors.mirrored_changes_stream(
        spark, src, f"{w}/settled", f"{w}/ck", max_files_per_trigger=1))
    settled = {r["change_id"]: r["mirrored_at"] for r in read_batches(spark, f"{work}/settled").collect()}
    assert (settled[1], settled[2], settled[5]) == (ts(9 * day), None, ts(45 * day)) and 8 not in settled
    found = mirrors.mirrored_changes(spark, spark.createDataFrame(rows, FRIEND_CHANGES), f"{work}/settled").collect()
    assert sorted((r["change_id"], r["mirrored_at"]) for r in found if r["mirrored_at"]) == [(1, ts(9 * day)), (5, ts(45 * day))]
    assert sorted(r["change_id"] for r in found) == [1, 2, 3, 5, 6, 7, 8]


UPDATE_ROWS = [
    (1, "b1", "upsert", "new addr", "List(a)", ts(5), ts(6)),
    (2, "b2", "delete", None, None, ts(5), ts(7)),
    (3, "b1", "upsert", "old addr", None, ts(1), ts(8)),   # late and older
    (1, "b1", "upsert", "new addr", "List(a)", ts(5), ts(6)),
    (4, "b9", "upsert", "9 Main", None, ts(2), ts(9)),
    (5, "b3", "upsert", "x", "y", ts(3), ts(9)),
    (6, "b3", "delete", None, None, ts(3), ts(10)),
]


def test_business_updates_stream_equals_batch(spark):
    businesses = spark.createDataFrame(BUSINESS_ROWS + [(" b2", "2 Oak AveIthaca", None), ("b4", "4 Rd", None)],
                                       "business_id string, address string, categories string")
    work = run_in_two_starts(spark, UPDATE_ROWS, BUSINESS_UPDATES, [2, 4], lambda src, w: stt.business_updates_stream(
        spark, src, f"{w}/decisions", f"{w}/ck", max_files_per_trigger=1))
    expected = ch.apply_business_updates(businesses, spark.createDataFrame(UPDATE_ROWS, BUSINESS_UPDATES))
    assert rows_of(stt.current_businesses(spark, businesses, f"{work}/decisions")) == rows_of(expected)
    assert rows_of(expected) == [("b1", "new addr", "List(a)"), ("b4", "4 Rd", None), ("b9", "9 Main", None)]


def test_top_rated_stream_publishes_current_top(spark):
    businesses = spark.createDataFrame(BUSINESS_ROWS, "business_id string, address string, categories string")
    work = run_in_two_starts(spark, REVIEW_ROWS, REVIEWS, [5], lambda src, w: stt.top_rated_stream(
        spark, businesses, src, f"{w}/averages", f"{w}/published", f"{w}/ck", k=2, max_files_per_trigger=1))
    batch = spark.createDataFrame(REVIEW_ROWS, REVIEWS)
    expected = rt.with_business_details(rt.top_k_by_rating(rt.business_averages(batch, 2), 2), businesses)
    assert rows_of(stt.current_top_rated(spark, f"{work}/published")) == rows_of(expected)


def test_review_lines_stream(spark):
    # Made-up delivered lines, some unreadable.
    lines = [("f1", i + 1, x) for i, x in enumerate(["r1::u::b::4", "r2::u::b::five", "bad", "r3::u::b::2.5"])]
    lines += [("f2", i + 1, x) for i, x in enumerate(["r4::u::b::NaN", "r5::u::b::1e0"])]
    work = run_in_two_starts(spark, lines, LINE_FILE, [4], lambda src, w: sr.load_review_lines_stream(
        spark, src, f"{w}/out", f"{w}/ck", max_files_per_trigger=1))
    table = spark.createDataFrame(lines, LINE_FILE)
    assert rows_of(spark.read.parquet(f"{work}/out/reviews").drop("batch_id")) == rows_of(tl.load_review_lines(table))
    assert rows_of(spark.read.parquet(f"{work}/out/quarantine").select("source_file", "line_no")) == [
        ("f1", 2), ("f2", 1)]
