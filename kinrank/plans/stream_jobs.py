"""Streaming jobs run over the stored tables as their stream sources.

Each function drains its source once as a stream (``availableNow``) into a
fresh folder under the shared checkpoint folder and returns the resulting
table. The same streaming writers run continuously in deployment, pointed at
landing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.plans import change_jobs, quality_jobs, rating_jobs, text_jobs
from kinrank.session import scratch_path
from kinrank.sources.tables import read_table, table_path
from kinrank.streaming import mirrors
from kinrank.streaming import reviews as sr
from kinrank.streaming import tables as stt


def stream_business_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business averages maintained incrementally from the review stream."""
    base = scratch_path(spark, "stream-business-averages")
    sr.business_average_ratings_stream(spark, table_path(tables_dir, "reviews"), f"{base}/results", f"{base}/checkpoint")
    return sr.current_business_averages(spark, f"{base}/results")


STREAM_BUSINESS_AVERAGE_RATINGS_SQL = rating_jobs.BUSINESS_AVERAGE_RATINGS_SQL


def stream_user_ratings_in_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user Palo Alto averages maintained from the review stream against the business table."""
    base = scratch_path(spark, "stream-user-ratings")
    sr.user_ratings_in_area_stream(spark, table_path(tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"),
                                   f"{base}/results", f"{base}/checkpoint")
    return sr.current_user_ratings(spark, f"{base}/results")


STREAM_USER_RATINGS_IN_AREA_SQL = rating_jobs.USER_RATINGS_IN_AREA_SQL


def stream_dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review passed on once, as first received."""
    base = scratch_path(spark, "stream-dedupe")
    sr.dedupe_reviews_stream(spark, table_path(tables_dir, "reviews"), f"{base}/sink", f"{base}/checkpoint")
    return sr.first_versions(spark, f"{base}/sink")


STREAM_DEDUPE_REVIEWS_SQL = quality_jobs.DEDUPE_REVIEWS_SQL.replace("ORDER BY received_at DESC", "ORDER BY received_at ASC")


def stream_daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per writing day, counting only those received within two days."""
    base = scratch_path(spark, "stream-daily-counts")
    sr.daily_review_counts_stream(spark, table_path(tables_dir, "reviews"), f"{base}/out", f"{base}/checkpoint")
    return sr.daily_counts(spark, f"{base}/out")


STREAM_DAILY_REVIEW_COUNTS_SQL = """
SELECT reviewed_at::DATE AS review_date, count(*) AS n_reviews, count(stars) AS n_stars_known FROM reviews
WHERE reviewed_at IS NOT NULL AND received_at <= reviewed_at + INTERVAL 48 HOURS GROUP BY 1
"""


def stream_apply_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjacency table kept current from the friend-change stream."""
    base = scratch_path(spark, "stream-friend-changes")
    stt.friend_changes_stream(spark, table_path(tables_dir, "friend_changes"), f"{base}/decisions", f"{base}/checkpoint")
    return stt.current_friend_sets(spark, read_table(spark, tables_dir, "friend_lists"), f"{base}/decisions")


STREAM_APPLY_FRIEND_CHANGES_SQL = change_jobs.APPLY_FRIEND_CHANGES_SQL


def stream_friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend suggestions kept current from the friend-change stream."""
    base = scratch_path(spark, "stream-friend-suggestions")
    stt.friend_suggestions_stream(spark, read_table(spark, tables_dir, "friend_lists"), table_path(tables_dir, "friend_changes"),
                                  f"{base}/decisions", f"{base}/suggestions", f"{base}/checkpoint")
    return stt.current_suggestions(spark, f"{base}/suggestions")


STREAM_FRIEND_SUGGESTIONS_SQL = change_jobs.FRIEND_SUGGESTIONS_AFTER_CHANGES_SQL


def stream_business_updates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business table kept current from the update stream."""
    base = scratch_path(spark, "stream-business-updates")
    stt.business_updates_stream(spark, table_path(tables_dir, "business_updates"), f"{base}/decisions", f"{base}/checkpoint")
    return stt.current_businesses(spark, read_table(spark, tables_dir, "businesses"), f"{base}/decisions")


STREAM_BUSINESS_UPDATES_UPSERT_SQL = change_jobs.UPSERT_BUSINESS_UPDATES_SQL


def stream_top_rated_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses with details, republished after every batch of reviews."""
    base = scratch_path(spark, "stream-top-rated")
    stt.top_rated_stream(spark, read_table(spark, tables_dir, "businesses"), table_path(tables_dir, "reviews"),
                         f"{base}/averages", f"{base}/published", f"{base}/checkpoint")
    return stt.current_top_rated(spark, f"{base}/published")


STREAM_TOP_RATED_BUSINESSES_SQL = rating_jobs.TOP_RATED_BUSINESSES_SQL


def stream_mirrored_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend changes with the time at which the other user answered with the same step, if within 30 days."""
    base = scratch_path(spark, "stream-mirrored-changes")
    mirrors.mirrored_changes_stream(spark, table_path(tables_dir, "friend_changes"), f"{base}/settled", f"{base}/checkpoint")
    return mirrors.mirrored_changes(spark, read_table(spark, tables_dir, "friend_changes"), f"{base}/settled")


STREAM_MIRRORED_FRIEND_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, user_id, friend_id, action, changed_at FROM friend_changes
           WHERE friend_id != user_id AND received_at <= changed_at + INTERVAL 48 HOUR)
SELECT x.*, min(y.changed_at) AS mirrored_at
FROM c x LEFT JOIN c y ON y.user_id = x.friend_id AND y.friend_id = x.user_id AND y.action = x.action
                      AND y.changed_at BETWEEN x.changed_at AND x.changed_at + INTERVAL 30 DAY
GROUP BY ALL
"""


def stream_load_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines parsed as they land; the accepted rows."""
    base = scratch_path(spark, "stream-review-lines")
    sr.load_review_lines_stream(spark, table_path(tables_dir, "review_lines"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out/reviews").drop("batch_id")


STREAM_LOAD_REVIEW_LINES_SQL = text_jobs.LOAD_REVIEW_LINES_SQL
