"""Hand-made adjacency and review inputs with results worked out by hand."""

import glob
import os

from kinrank.operators import friends as fr
from kinrank.plans import rating_jobs, text_jobs
from kinrank.sources import results
from tests.helpers import lines_table, rows_of, write_tables


# '→' in the notes below stands for a tab.
ADJACENCY = [
    "1\t2,3,4,10",
    "2\t1,3,10",
    "3\t4,2,1",
    "4\t\t1,3,5",
    "5\t4",
    "6\t",
    "7\t1,2",
    "9\t10,20",
    "10\t2,1,9",
    "20\t9,21",
    "21\t20",
]

REVIEWS = [
    "r1::u1::b1::5.0", "r2::u2::b1::4.0", "r3::u3::b1::4.0", "r4::u1::b1::4.0",
    "r5::u1::b2::5.0", "r6::u2::b3::5.0", "r7::u3::b3::5::", "r8::u4::b4::2.0",
    "r9::u4::b4::3.0", "r10::u5::b9::5.0", "r11::u5::b9::5.0", "r12::u6::b1",
    "r13::u6::b1::1.0::x", "r14::u6::b1::", "r15::u2::b5::1.0", "r16::u7::b5::2.0",
]

BUSINESSES = [
    "b1::1 Elm StSte 3Palo Alto, CA 94301::List(Food, Cafes)",
    "b1::1 Elm StSte 3Palo Alto, CA 94301::List(Food, Cafes)",
    "b2::2 Bay RdEast Palo Alto, CA 94303::List(Gyms)",
    "b3::3 Oak AveIthaca, NY 14850::List(Books)",
    "b3::4 Oak AveIthaca, NY 14850::List(Books)",
    "b4::5 Pine Stpalo alto, CA 94301::List()",
    "b5::6 Palo Alto WayAustin, TX 78701::",
]


def graph_tables(spark):
    return write_tables(spark, {
        "friend_lines": lines_table(ADJACENCY),
        "pair_requests": [(1, 2, 1), (2, 10, 2), (3, 4, 2), (4, 1, 7), (5, 5, 4), (6, 10, 9), (7, 98, 99),
                          (8, 2, 1), (9, 3, None), (10, 5, 5)],
    })


def adjacency(spark, tables):
    return text_jobs.load_friend_lines(spark, tables).select("user_id", "friends")


def test_mutual_friends_of_all_pairs(spark):
    tables = graph_tables(spark)
    edges = fr.friend_edges(adjacency(spark, tables))
    got = rows_of(fr.mutual_friend_lists(fr.friendships(edges), edges))
    assert got == [(1, 2, (3, 10)), (1, 3, (2, 4)), (1, 4, (3,)), (1, 10, (2,)), (2, 3, (1,)), (2, 10, (1,)),
                   (3, 4, (1,))]


def test_requested_pairs(spark):
    tables = graph_tables(spark)
    edges = fr.friend_edges(adjacency(spark, tables))
    requests = spark.read.parquet(f"{tables}/pair_requests.parquet")
    got = rows_of(fr.mutual_friends_of_pairs(edges, requests))
    # (2,4) share 1 and 3 but are not friends; (1,7) is one-sided; unknown and self pairs are empty.
    assert got == [(1, 2, (3, 10)), (1, 7, ()), (2, 4, ()), (2, 10, (1,)), (4, 5, ()), (5, 5, ()), (9, 10, ()),
                   (98, 99, ())]


def test_top_pairs_with_ties(spark):
    tables = graph_tables(spark)
    edges = fr.friend_edges(adjacency(spark, tables))
    top = fr.top_pairs(fr.mutual_friend_counts(fr.friendships(edges), edges), 3)
    assert [tuple(r) for r in top.collect()] == [(1, 2, 2), (1, 3, 2), (1, 4, 1)]


def test_text_job_writes_quarantine_pairs_and_top10(spark, scratch):
    lines = spark.createDataFrame(lines_table(ADJACENCY + ["x\t1,2"]), "source_file string, line_no bigint, line string")
    top = text_jobs.run_top_pairs_from_lines(lines, scratch, k=3)
    assert rows_of(top) == [(1, 2, 2), (1, 3, 2), (1, 4, 1)]
    top10 = open(glob.glob(f"{scratch}/pairs/top10/part-*")[0]).read().splitlines()
    assert top10 == ["1,4\t1", "1,3\t2", "1,2\t2"]
    pairs = [line for f in sorted(glob.glob(f"{scratch}/pairs/part-*")) for line in open(f).read().splitlines()]
    assert pairs == sorted(pairs) and pairs[0] == "1,10\t2" and "1,2\t3,10" in pairs
    quarantine = "".join(open(f).read() for f in glob.glob(f"{scratch}/quarantine/part-*"))
    assert quarantine.startswith("part-0.txt\t12\tuser_id is not an integer\tx\t1,2")


def test_writers_refuse_existing_folders(spark, scratch):
    import pytest
    lines = spark.createDataFrame([("k", "k\t1")], "key string, line string")
    results.write_lines(lines, f"{scratch}/once")
    with pytest.raises(Exception):
        results.write_lines(lines, f"{scratch}/once")
    assert open(glob.glob(f"{scratch}/once/part-*")[0]).read() == "k\t1\n"


def test_reload_round_trip(spark, scratch):
    tables = graph_tables(spark)
    edges = fr.friend_edges(adjacency(spark, tables))
    lists = fr.mutual_friend_lists(fr.friendships(edges), edges)
    results.write_lines(results.pair_list_lines(lists), f"{scratch}/lines")
    back = results.read_pair_lists(spark, f"{scratch}/lines")
    assert rows_of(back) == rows_of(lists)
    empty = spark.createDataFrame([(4, 5, [])], "user_a bigint, user_b bigint, mutual_friends array<bigint>")
    results.write_lines(results.pair_list_lines(empty), f"{scratch}/empty")
    assert open(glob.glob(f"{scratch}/empty/part-*")[0]).read() == "4,5\t\n"
    assert [tuple(r) for r in results.read_pair_lists(spark, f"{scratch}/empty").collect()] == [(4, 5, [])]


def review_tables(spark):
    return write_tables(spark, {"review_lines": lines_table(REVIEWS), "business_lines": lines_table(BUSINESSES)})


def test_top_rated_from_text(spark):
    tables = review_tables(spark)
    avgs = rows_of(text_jobs._text_reviews(spark, tables).transform(
        lambda r: r.groupBy("business_id").count()))
    assert len(avgs) == 6
    got = rows_of(text_jobs.top_rated_businesses_from_text_files(spark, tables))
    assert got == [("b1", 4.3, "1 Elm StSte 3Palo Alto, CA 94301", "List(Food, Cafes)"),
                   ("b3", 5.0, "3 Oak AveIthaca, NY 14850", "List(Books)"),
                   ("b3", 5.0, "4 Oak AveIthaca, NY 14850", "List(Books)"),
                   ("b4", 2.5, "5 Pine Stpalo alto, CA 94301", "List()")]
    two = rows_of(text_jobs.top_rated_businesses_from_text_files(spark, tables, k=2))
    assert [r[0] for r in two] == ["b3", "b3"]   # b9 takes the other place and has no row


def test_user_ratings_in_area_from_text(spark, scratch):
    tables = review_tables(spark)
    assert rows_of(text_jobs.user_ratings_in_area_from_text_files(spark, tables)) == [
        ("u1", 4.7), ("u2", 2.5), ("u3", 4.0), ("u7", 2.0)]
    reviews = spark.read.parquet(f"{tables}/review_lines.parquet")
    businesses = spark.read.parquet(f"{tables}/business_lines.parquet")
    text_jobs.run_user_ratings_in_area_from_lines(reviews, businesses, scratch)
    written = [line for f in sorted(glob.glob(f"{scratch}/ratings/part-*")) for line in open(f).read().splitlines()]
    assert written == ["u1\t4.7", "u2\t2.5", "u3\t4.0", "u7\t2.0"]


def test_top_rated_writes_three_folders(spark, scratch):
    tables = review_tables(spark)
    reviews = spark.read.parquet(f"{tables}/review_lines.parquet")
    businesses = spark.read.parquet(f"{tables}/business_lines.parquet")
    text_jobs.run_top_rated_from_lines(reviews, businesses, scratch)
    read = lambda sub: [line for f in sorted(glob.glob(f"{scratch}/{sub}/part-*")) for line in open(f).read().splitlines()]
    assert read("average") == ["b1\t4.3", "b3\t5.0", "b4\t2.5", "b5\t1.5", "b9\t5.0"]
    assert read("sort") == ["b3\t5.0", "b9\t5.0", "b1\t4.3", "b4\t2.5", "b5\t1.5"]
    assert read("join")[0] == "b1\t4.3\t1 Elm StSte 3Palo Alto, CA 94301\tList(Food, Cafes)"
    assert len(read("join")) == 4 and os.path.isdir(f"{scratch}/quarantine")


def test_duplicate_business_rows_change_nothing(spark):
    base = {
        "reviews": [("r1", "u1", "b1", 5.0, None, None), ("r2", "u2", " b1 ", 4.0, None, None),
                    ("r3", "u1", "b2", 3.0, None, None), ("r4", "u1", "b2", 2.0, None, None)],
        "businesses": [("b1", "Main StPalo Alto", "List()"), ("b2", "Elm StPalo Alto", None)],
    }
    doubled = dict(base, businesses=base["businesses"] * 3 + [(" b1", "Main StPalo Alto", "List()")])
    for tables in (write_tables(spark, base), write_tables(spark, doubled)):
        assert rows_of(rating_jobs.user_ratings_in_area(spark, tables)) == [("u1", 3.3), ("u2", 4.0)]
        assert rows_of(rating_jobs.top_rated_businesses(spark, tables)) == [
            ("b1", 4.5, "Main StPalo Alto", "List()"), ("b2", 2.5, "Elm StPalo Alto", None)]


def test_ranking_numbers_across_partitions(spark):
    from kinrank.operators import ratings as rt
    rows = [(f"b{i:04d}", float((i * 37) % 41) / 10) for i in range(2000)]
    averages = spark.createDataFrame(rows, "business_id string, avg_stars double")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = [tuple(r) for r in rt.rank_by_rating(averages).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, b, a) for i, (b, a) in enumerate(expected)]


def test_rounded_averages_tie(spark):
    # 4.95 rounds to 5.0 and ties with a true 5.0; the smaller id wins the tie.
    tables = write_tables(spark, {
        "reviews": [("r1", "u1", "bz", 5.0, None, None), ("r2", "u2", "bz", 5.0, None, None),
                    ("r3", "u1", "ba", 4.9, None, None), ("r4", "u2", "ba", 5.0, None, None),
                    ("r5", "u3", "bm", 4.5, None, None), ("r6", "u3", "bm", 4.5, None, None)],
        "businesses": [("bz", "z", None), ("ba", "a", None), ("bm", "m", None)],
    })
    assert [tuple(r) for r in rating_jobs.businesses_ranked_by_rating(spark, tables).orderBy("position").collect()] == [
        (1, "ba", 5.0), (2, "bz", 5.0), (3, "bm", 4.5)]
    assert [r[0] for r in rating_jobs.top_rated_businesses(spark, tables, k=1).collect()] == ["ba"]


def test_history_links_across_partitions(spark):
    from kinrank.operators import changes as ch
    from kinrank.sources.tables import BUSINESS_UPDATES
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):   # one hot business and a few others, with equal times and copies
        bid = "hot" if i % 3 else f"b{i % 7}"
        rows.append((i, bid, "upsert" if i % 5 else "delete", f"a{i}", None, base + dt.timedelta(hours=i // 4), base))
    rows += rows[:20]
    updates = spark.createDataFrame(rows, BUSINESS_UPDATES)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r["update_id"]: (r["valid_to"], r["is_current"]) for r in ch.business_history(updates).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    unique = {r[0]: r for r in rows}.values()
    by_id = {}
    for r in sorted(unique, key=lambda r: (r[1], r[5], r[0])):
        by_id.setdefault(r[1], []).append(r)
    expected = {}
    for chain in by_id.values():
        for a, b in zip(chain, chain[1:] + [None]):
            expected[a[0]] = (b[5] if b else None, b is None)
    assert got == expected


def test_loaders_write_typed_tables_and_quarantine(spark, scratch):
    schema = "source_file string, line_no bigint, line string"
    friend_lines = spark.createDataFrame(lines_table(ADJACENCY + ["x\t1"]), schema)
    text_jobs.write_friend_lines(friend_lines, f"{scratch}/f")
    typed = rows_of(spark.read.parquet(f"{scratch}/f/typed"))
    assert len(typed) == 10 and rows_of(spark.read.parquet(f"{scratch}/f/quarantine").select("line_no")) == [(12,)]
    review_lines = spark.createDataFrame(lines_table(REVIEWS + ["r99::u::b::five"]), schema)
    text_jobs.write_review_lines(review_lines, f"{scratch}/r")
    assert spark.read.parquet(f"{scratch}/r/typed").count() == 13
    assert spark.read.parquet(f"{scratch}/r/quarantine").count() == 1
    business_lines = spark.createDataFrame(lines_table(BUSINESSES + ["", "a::b::c::d"]), schema)
    text_jobs.write_business_lines(business_lines, f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b/typed").count() == 6
    assert rows_of(spark.read.parquet(f"{scratch}/b/skipped")) == [(0, 1), (2, 1), (4, 1)]


def read_lines_of(folder):
    return [line for f in sorted(glob.glob(f"{folder}/part-*")) for line in open(f).read().splitlines()]
