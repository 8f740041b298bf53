"""Physical plan shapes that matter at scale, read from explain output."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from kinrank.operators import friends
from kinrank.plans import rating_jobs
from kinrank.sources.sinks import read_replaced, replace_changed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [
    
    rating_jobs.top_rated_businesses, rating_jobs.user_ratings_in_area, rating_jobs.user_ratings_for_many_areas,
])
def test_no_python_or_cartesian_products(spark, small_tables, job):
    text = formatted(job(spark, small_tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_area_filter_reaches_the_scan(spark, small_tables):
    text = formatted(rating_jobs.businesses_in_area(spark, small_tables))
    assert "StringContains(address,Palo Alto)" in text


def test_scans_read_only_needed_columns(spark, small_tables):
    text = formatted(rating_jobs.user_ratings_in_area(spark, small_tables))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in text


def test_averages_aggregate_before_the_shuffle(spark, small_tables):
    text = formatted(rating_jobs.business_average_ratings(spark, small_tables))
    assert "partial_sum" in text and "partial_count" in text


def test_winners_are_broadcast(spark, small_tables):
    assert "BroadcastHashJoin" in formatted(rating_jobs.top_rated_businesses(spark, small_tables))


def test_only_changed_buckets_are_replaced(spark, scratch):
    df, table = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "k bigint, v string"), f"{scratch}/table"
    replace_changed(df, table, "k", df, buckets=4)
    before = set(glob.glob(f"{table}/bucket=*/*.parquet"))
    changed = spark.createDataFrame([(3,), (3,)], "k bigint")
    replace_changed(df.selectExpr("k", "IF(k = 3, 'new', v) AS v"), table, "k", changed, buckets=4)
    assert len({os.path.dirname(p) for p in before - set(glob.glob(f"{table}/bucket=*/*.parquet"))}) == 1
    assert {r["k"]: r["v"] for r in read_replaced(spark, table).collect()} == {i: f"v{i}" for i in range(40)} | {3: "new"}


def test_the_last_row_of_a_bucket_can_be_deleted(spark, scratch):
    df, table = spark.createDataFrame([("b1", 1), ("b2", 2)], "id string, n int"), f"{scratch}/table"
    replace_changed(df, table, "id", df, buckets=1)
    for key, left in (("b1", ["b2"]), ("b2", [])):
        replace_changed(df.where(F.col("id").isin(left)), table, "id", spark.createDataFrame([(key,)], "id string"), buckets=1)
        assert [r["id"] for r in read_replaced(spark, table).collect()] == left


def test_an_interrupted_first_write_is_completed(spark, scratch):
    df, table = spark.createDataFrame([(i, i) for i in range(40)], "k bigint, v bigint"), f"{scratch}/table"
    df.where("k < 5").withColumn("deleted", F.lit(False)).write.parquet(f"{table}/bucket=0")
    replace_changed(df, table, "k", df.where("k = 1"), buckets=4)
    assert sorted(r["k"] for r in read_replaced(spark, table).collect()) == list(range(40))


@pytest.mark.parametrize("job", [rating_jobs.top_rated_businesses_per_area])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_tables, job):
    text = plan(job(spark, small_tables)) + formatted(job(spark, small_tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ranking_and_history_run_without_python(spark, small_tables):
    from kinrank.plans import change_jobs
    for df in (rating_jobs.businesses_ranked_by_rating(spark, small_tables),
               change_jobs.business_history_versions(spark, small_tables)):
        text = formatted(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonRDD", "MapInPandas"):
            assert bad not in text
        assert "Window" in text or "BroadcastHashJoin" in text


def test_more_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    """A made-up group of 60 users who all list each other: about 60 * 60 * 60 pairs with a common friend."""
    monkeypatch.setattr(friends, "PAIRS_PER_TASK", 10_000, raising=False)
    lists = spark.createDataFrame([(u, list(range(61))) for u in range(60)], "user_id bigint, friends array<bigint>")
    found = friends.friend_recommendations(lists)
    tasks = re.findall(r"hashpartitioning\(user_id[^)]*, (\d+)\), REPARTITION_BY_NUM", plan(found))
    assert tasks and int(tasks[0]) >= 20
    assert found.count() == 0


def test_more_pairs_are_made_in_more_tasks(spark, monkeypatch):
    """A made-up id 0 listed by 300 users who also list a neighbour: most pairs meet through that one id."""
    lists = spark.createDataFrame([(u, [0, u % 300 + 1, None, u]) for u in range(1, 301)] + [(1, None)], "user_id bigint, friends array<bigint>")
    expected = sorted(friends.friend_recommendations(lists).collect())
    monkeypatch.setattr(friends, "PAIRS_MADE_PER_TASK", 4_000, raising=False)
    found = friends.friend_recommendations(lists)
    assert sorted(found.collect()) == expected and len(expected) == 3_000
    tasks = re.findall(r"hashpartitioning\(w[^)]*slice[^)]*, (\d+)\), REPARTITION_BY_NUM", plan(found))
    assert tasks and int(tasks[0]) == 23


def test_closest_friends_count_shared_ids_once(spark):
    """Made-up lists: 1, 2 and 3 are friends, 4 is a friend of 1 only, 5 is not listed back."""
    lists = spark.createDataFrame([(1, [2, 3]), (1, [4, None, 1]), (2, [1, 3]), (3, [1, 2, 2]), (4, [1]), (5, [1]), (6, None)],
                                  "user_id bigint, friends array<bigint>")
    found = friends.closest_friends(friends.friend_edges(lists))
    assert formatted(found).count("Join type: LeftSemi") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)]


def test_more_paths_are_counted_in_more_tasks(spark, monkeypatch):
    """Made-up lists: 60 users list each other and 0, whose own list is longest; rows come twice and hold nulls."""
    from kinrank.operators import reach

    sets = {u: {v for v in range(61) if v != u} for u in range(1, 60)} | {0: set(range(1, 200))}
    lists = spark.createDataFrame([(u, [None, u, *f]) for u, f in sets.items()] * 2 + [(77, None)], "user_id bigint, friends array<bigint>")
    for name, n in (("PAIRS_PER_TASK", 10_000), ("PAIRS_MADE_PER_TASK", 2_000)):
        monkeypatch.setattr(friends, name, n, raising=False)
    monkeypatch.setattr(reach, "FRIENDS_PER_PART", 50, raising=False)
    found = reach.two_hop_reach(lists, n_hubs=0)
    assert sorted(map(tuple, found.collect())) == [
        (u, len(f), len(f.union(*(sets.get(v, ()) for v in f)) - {u})) for u, f in sorted(sets.items())] + [(77, 0, 0)]
    tasks = re.findall(r"hashpartitioning\(u#[^)]*part#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan(found))
    assert tasks and int(tasks[0]) >= 20
