"""Jobs that write tables: validation split, in-place merges that can be rerun, history."""

import glob
import os

from pyspark.sql import functions as F

from kinrank.plans import change_jobs, quality_jobs, rating_jobs
from kinrank.sources import results
from kinrank.sources.sinks import read_replaced
from tests.helpers import rows_of


def test_review_validation_split(spark, small_tables, scratch):
    counts = quality_jobs.write_review_validation(spark, small_tables, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    total = spark.read.parquet(os.path.join(small_tables, "reviews.parquet")).count()
    assert clean.count() + quarantine.count() == total
    assert counts["ok"] == clean.count()
    per_reason = dict(rows_of(quarantine.groupBy("reason").count()))
    assert per_reason == {k: v for k, v in counts.items() if k != "ok"}
    assert rows_of(quarantine) == rows_of(quality_jobs.validate_reviews(spark, small_tables))


def test_friend_changes_table_rerun_is_stable(spark, small_tables, scratch):
    table = f"{scratch}/adjacency"
    change_jobs.write_friend_changes(spark, small_tables, table, buckets=16)
    first = rows_of(read_replaced(spark, table))
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{table}/bucket=*/*.parquet")}
    change_jobs.write_friend_changes(spark, small_tables, table, buckets=16)
    assert rows_of(read_replaced(spark, table)) == first
    assert first == rows_of(change_jobs.apply_friend_changes(spark, small_tables))
    assert len(glob.glob(f"{table}/bucket=*")) == len({p.split("/bucket=")[1].split("/")[0] for p in stamps})


def test_business_updates_table_rerun_is_stable(spark, small_tables, scratch):
    table = f"{scratch}/businesses"
    change_jobs.write_business_updates(spark, small_tables, table, buckets=8)
    change_jobs.write_business_updates(spark, small_tables, table, buckets=8)
    assert rows_of(read_replaced(spark, table)) == rows_of(change_jobs.upsert_business_updates(spark, small_tables))


def test_history_and_dedupe_tables(spark, small_tables, scratch):
    change_jobs.write_business_history(spark, small_tables, f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    assert history.where(F.col("is_current")).count() == history.select("business_id").distinct().count()
    quality_jobs.write_deduped_reviews(spark, small_tables, f"{scratch}/reviews")
    deduped = spark.read.parquet(f"{scratch}/reviews")
    assert deduped.count() == deduped.select("review_id").distinct().count()


def test_rating_writers(spark, small_tables, scratch):
    rating_jobs.write_top_rated_businesses(spark, small_tables, f"{scratch}/top")
    averages = rating_jobs.business_average_ratings(spark, small_tables).drop("n_reviews")
    assert rows_of(results.read_keyed_values(spark, f"{scratch}/top/average", "business_id", "avg_stars")) == rows_of(averages)
    winners = {r["business_id"] for r in rating_jobs.top_rated_businesses(spark, small_tables).collect()}
    assert {r[0].split("\t")[0] for r in spark.read.text(f"{scratch}/top/join").collect()} == winners
    rating_jobs.write_user_ratings_in_area(spark, small_tables, f"{scratch}/users")
    users = results.read_keyed_values(spark, f"{scratch}/users", "user_id", "avg_stars")
    assert rows_of(users) == rows_of(rating_jobs.user_ratings_in_area(spark, small_tables))
