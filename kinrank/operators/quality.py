"""Data-quality operators over reviews and businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.time import utc_date


REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "reviewed_at", "received_at"]


def micros(col: str) -> Column:
    """Microseconds since the epoch of a timestamp column (with or without time zone)."""
    return F.unix_micros(F.col(col).cast("timestamp"))


def _asc_nulls_last(col: str) -> list[Column]:
    """Sort-key fields ordering ``col`` ascending with nulls last, for ``min_by``."""
    return [F.col(col).isNull().alias(f"{col}_null"), F.col(col).alias(col)]


def review_version_key(newest_first: bool) -> Column:
    """A comparable struct ordering versions of one review, the wanted one first.

    Received time first (newest or oldest first), then stars descending, then
    user, business and written time ascending, nulls last in each.
    """
    received = micros("received_at")
    return F.struct(
        (-received if newest_first else received).alias("received"),
        F.col("stars").isNull().alias("stars_null"), (-F.col("stars")).alias("neg_stars"),
        *_asc_nulls_last("user_id"), *_asc_nulls_last("business_id"), *_asc_nulls_last("reviewed_at"),
    )


def one_version_per_review(reviews: DataFrame, newest_first: bool = True) -> DataFrame:
    """One row per ``review_id``: the latest (or earliest) received, ties broken deterministically.

    The least version key is an ordinary aggregate, so each task reduces its
    own copies before the shuffle. The key holds all that a row says, so that
    nothing is moved beside it but the time of receipt in its own type.
    """
    best = reviews.groupBy("review_id").agg(F.min(F.struct(review_version_key(newest_first).alias("key"), "received_at")).alias("r"))
    return best.select("review_id", "r.key.user_id", "r.key.business_id", (-F.col("r.key.neg_stars")).alias("stars"),
                       "r.key.reviewed_at", "r.received_at")


def review_failure_reason(known_business: Column) -> Column:
    """The first failed check of a review row, or null when it passes."""
    bid, uid = F.trim(F.col("business_id")), F.trim(F.col("user_id"))
    return (
        F.when(F.col("business_id").isNull() | (bid == ""), F.lit("missing_business"))
        .when(F.col("user_id").isNull() | (uid == ""), F.lit("missing_user"))
        .when(F.col("stars").isNull(), F.lit("missing_stars"))
        .when((F.col("stars") < 1) | (F.col("stars") > 5), F.lit("stars_out_of_range"))
        .when(F.col("reviewed_at").isNull(), F.lit("missing_reviewed_at"))
        .when(~known_business, F.lit("unknown_business"))
    )


def check_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review row with ``reason`` (null when it passes every check)."""
    ids = businesses.select(F.trim("business_id").alias("_bid")).distinct().withColumn("_known", F.lit(True))
    joined = reviews.join(ids, F.trim(reviews["business_id"]) == ids["_bid"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(*REVIEW_COLUMNS, review_failure_reason(known).alias("reason"))


def orphan_business_ids(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(business_id, n_reviews)`` for trimmed review ids missing from the business table."""
    r = reviews.select(F.trim("business_id").alias("business_id")).where(
        F.col("business_id").isNotNull() & (F.col("business_id") != ""))
    counts = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    ids = businesses.select(F.trim("business_id").alias("business_id"))
    return counts.join(ids, "business_id", "left_anti")


def versions_per_key(df: DataFrame, key: Column, detail_cols: list[str]) -> DataFrame:
    """``(key, n_rows, n_versions)`` where versions are distinct detail tuples (null equals null).

    Two aggregations: rows collapse per (key, details) first, then per key,
    so a key with many copies never reaches one task as raw rows.
    """
    per_version = df.groupBy(key.alias("_key"), *detail_cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy("_key").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))


def conflicting_businesses(businesses: DataFrame) -> DataFrame:
    v = versions_per_key(businesses, F.trim("business_id"), ["address", "categories"])
    return v.where(F.col("n_versions") >= 2).select(F.col("_key").alias("business_id"), "n_rows", "n_versions")


def conflicting_review_ids(reviews: DataFrame) -> DataFrame:
    v = versions_per_key(reviews, F.col("review_id"), ["user_id", "business_id", "stars", "reviewed_at"])
    return v.where(F.col("n_versions") >= 2).select(F.col("_key").alias("review_id"), "n_rows", "n_versions")


def late_arrivals_per_day(reviews: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """``(received_date, n_rows, n_late, n_unknown)`` per UTC arrival day."""
    delay = micros("received_at") - micros("reviewed_at")
    late = F.col("reviewed_at").isNotNull() & (delay > F.lit(max_delay_hours * 3600 * 1_000_000))
    return reviews.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("reviewed_at").isNull(), 1)).alias("n_unknown"),
    )
