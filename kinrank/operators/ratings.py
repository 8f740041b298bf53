"""Ratings: exact rounded averages, rankings and area filters.

Averages are exact (decimal sums, one half-up rounding; see
:mod:`kinrank.functions.rating`) and are computed with a partial aggregation
before the shuffle, so a business holding a tenth of all reviews costs one
partial row per task rather than one hot task. Rankings over whole tables use
``TakeOrderedAndProject`` (global top k) or window limits that Spark applies
per task before the shuffle (top k per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.rating import exact_star_sum, half_up_mean, plain_mean
from kinrank.functions.time import utc_date
from kinrank.operators.ordering import numbered_in_order
from kinrank.session import materialize


AREA = "Palo Alto"
AREAS = ["Palo Alto", "Ithaca", "Pittsburgh", "Tempe", "Montréal"]


def trimmed_business(reviews: DataFrame) -> DataFrame:
    """Reviews with ``business_id`` trimmed of surrounding spaces."""
    return reviews.withColumn("business_id", F.trim(F.col("business_id")))


def _rated(total: Column, count: Column) -> list[Column]:
    return [
        half_up_mean(total, count).alias("avg_stars"),
        count.cast("bigint").alias("n_reviews"),
    ]


def average_by(reviews: DataFrame, keys: Sequence[str | Column], min_reviews: int = 1) -> DataFrame:
    """Exact mean of ``stars`` per key, rounded to one decimal half away from zero.

    Rows with a null key or null stars do not count. Returns the keys,
    ``avg_stars`` and ``n_reviews``; groups with fewer than ``min_reviews``
    counted rows are dropped.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    counted = reviews.where(F.col("stars").isNotNull())
    for c in key_cols:
        counted = counted.where(c.isNotNull())
    agg = counted.groupBy(*key_cols).agg(
        exact_star_sum(F.col("stars")).alias("_total"), F.count(F.lit(1)).alias("_n"))
    if min_reviews > 1:
        agg = agg.where(F.col("_n") >= min_reviews)
    names = [c for c in agg.columns if c not in ("_total", "_n")]
    return agg.select(*names, *_rated(F.col("_total"), F.col("_n")))


def business_averages(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """``(business_id, avg_stars, n_reviews)`` over trimmed ids, at least ``min_reviews`` reviews."""
    return average_by(trimmed_business(reviews), ["business_id"], min_reviews)


def user_averages(reviews: DataFrame) -> DataFrame:
    """``(user_id, avg_stars, n_reviews)``: every user with a rated review."""
    return average_by(reviews, ["user_id"], 1)


def rank_by_rating(averages: DataFrame) -> DataFrame:
    """Number every business by ``avg_stars`` descending, ties by id: ``(position, business_id, avg_stars)``."""
    order = [F.desc("avg_stars"), F.col("business_id")]
    return numbered_in_order(averages.select("business_id", "avg_stars"), order, "position").select(
        "position", "business_id", "avg_stars")


def top_k_by_rating(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``avg_stars``, ties by ``business_id``; no extension for ties."""
    return averages.orderBy(F.desc("avg_stars"), "business_id").limit(k)


def top_k_with_ties(averages: DataFrame, k: int = 10) -> DataFrame:
    """Every business rated at least the ``k``-th best average.

    The cut-off is a scalar subquery over the per-task top k, so the
    comparison stays a plain filter over the averages; the averages are
    persisted so the subquery and the filter share one aggregation.
    """
    averages = materialize(averages)
    cutoff = averages.orderBy(F.desc("avg_stars")).limit(k).select(F.min("avg_stars")).scalar()
    return averages.where(F.col("avg_stars") >= cutoff)


def distinct_business_rows(businesses: DataFrame) -> DataFrame:
    """Distinct ``(trimmed business_id, address, categories)``; null equals null."""
    return businesses.select(F.trim("business_id").alias("business_id"), "address", "categories").distinct()


def with_business_details(winners: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join a small ranked result with its distinct business rows.

    ``winners`` is a top-k result, bounded by k, so it is broadcast and the
    business table is scanned once without a shuffle; duplicates are removed
    after the join, so only matching rows are shuffled. A winner without a
    business row disappears; one with two distinct rows appears twice.
    """
    rows = businesses.select(F.trim("business_id").alias("business_id"), "address", "categories")
    return rows.join(F.broadcast(winners.select("business_id", "avg_stars")), "business_id").select(
        "business_id", "avg_stars", "address", "categories").distinct()


def businesses_in_area(businesses: DataFrame, area: str = AREA) -> DataFrame:
    """Business rows whose address contains ``area`` (exact, case-sensitive); pushed into the scan."""
    return businesses.where(F.col("address").contains(area))


def area_business_ids(businesses: DataFrame, area: str = AREA) -> DataFrame:
    """Distinct trimmed ids of businesses with any row in ``area``."""
    return businesses_in_area(businesses, area).select(F.trim("business_id").alias("business_id")).distinct()


def reviews_of_businesses(reviews: DataFrame, business_ids: DataFrame) -> DataFrame:
    """Reviews whose trimmed ``business_id`` is in ``business_ids``, each once (a semi-join)."""
    ids = business_ids.select(F.col("business_id").alias("_bid"))
    return reviews.join(ids, F.trim(reviews["business_id"]) == ids["_bid"], "left_semi")


def user_ratings_in_area(reviews: DataFrame, businesses: DataFrame, area: str = AREA) -> DataFrame:
    """``(user_id, avg_stars)``: each user's mean over reviews of businesses in ``area``."""
    kept = reviews_of_businesses(reviews.select("user_id", "business_id", "stars"), area_business_ids(businesses, area))
    return user_averages(kept).select("user_id", "avg_stars")


def area_memberships(businesses: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """Distinct ``(area, business_id)``: a business lies in every area one of its addresses names.

    Each row tests all areas at once and explodes the matches, so the
    business table is scanned once whatever the number of areas.
    """
    names = F.array(*[F.lit(a) for a in areas])
    matched = F.filter(names, lambda a: F.col("address").contains(a))
    return (
        businesses.where(F.col("address").isNotNull())
        .select(F.explode(matched).alias("area"), F.trim("business_id").alias("business_id"))
        .distinct()
    )


def user_ratings_for_areas(reviews: DataFrame, businesses: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """``(area, user_id, avg_stars)`` for every area in one pass over the reviews."""
    members = area_memberships(businesses, areas)
    rated = trimmed_business(reviews.select("user_id", "business_id", "stars"))
    joined = rated.join(members, "business_id")
    return average_by(joined, ["area", "user_id"], 1).select("area", "user_id", "avg_stars")


def top_rated_per_area(reviews: DataFrame, businesses: DataFrame, areas: Sequence[str] = AREAS,
                       k: int = 3, min_reviews: int = 2) -> DataFrame:
    """``(area, rank, business_id, avg_stars)``: the ``k`` best businesses of each area."""
    avgs = business_averages(reviews, min_reviews)
    joined = area_memberships(businesses, areas).join(avgs, "business_id")
    w = Window.partitionBy("area").orderBy(F.desc("avg_stars"), "business_id")
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("area", F.col("rank").cast("bigint").alias("rank"), "business_id", "avg_stars")


def monthly_area_trend(reviews: DataFrame, businesses: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """``(area, month, n_reviews, avg_stars)``: reviews of each area's businesses per calendar month.

    A review counts once per area its business lies in; it needs stars and
    a written time. One pass over the reviews for all areas.
    """
    members = area_memberships(businesses, areas)
    r = trimmed_business(reviews.select("business_id", "stars", "reviewed_at")).where(F.col("reviewed_at").isNotNull())
    r = r.join(members, "business_id").withColumn("month", F.trunc(utc_date(F.col("reviewed_at")), "month"))
    return average_by(r, ["area", "month"], 1).select("area", "month", "n_reviews", "avg_stars")


def star_histogram(reviews: DataFrame) -> DataFrame:
    """``(business_id, stars, n_reviews)`` per trimmed business and star value."""
    r = trimmed_business(reviews).where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    return r.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n_reviews"))


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """``(business_id, month, n_reviews, avg_stars)`` per UTC calendar month of ``reviewed_at``."""
    r = trimmed_business(reviews).where(F.col("reviewed_at").isNotNull())
    r = r.withColumn("month", F.trunc(utc_date(F.col("reviewed_at")), "month"))
    return average_by(r, ["business_id", "month"], 1).select("business_id", "month", "n_reviews", "avg_stars")


def rolling_average(reviews: DataFrame, days: int = 90) -> DataFrame:
    """Trailing ``days``-day mean per business for each day it has reviews.

    Reviews are first reduced to one row per business and day (sum, count),
    so the window runs over at most one row per calendar day of a business
    however many reviews it receives.
    """
    r = trimmed_business(reviews).where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull() & F.col("reviewed_at").isNotNull())
    daily = r.groupBy("business_id", utc_date(F.col("reviewed_at")).alias("day")).agg(
        exact_star_sum(F.col("stars")).alias("total"), F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn("day_no", F.unix_date("day"))
    w = Window.partitionBy("business_id").orderBy("day_no").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "business_id", "day",
        F.sum("n").over(w).alias("n_reviews"),
        F.struct(F.sum("total.exact").over(w).alias("exact"), F.sum("total.rest").over(w).alias("rest")).alias("total"),
    )
    return rolled.select(
        "business_id", "day", F.col("n_reviews").cast("bigint").alias("n_reviews"),
        plain_mean(F.col("total"), F.col("n_reviews")).alias("avg_stars"))


def prolific_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, user_id, n_reviews, n_businesses)`` for the ``k`` users with most rows.

    Rows are counted per user with a partial aggregation; distinct businesses
    are counted only for the k winners, whose ids (bounded by k) are broadcast.
    """
    r = reviews.where(F.col("user_id").isNotNull())
    counts = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = counts.orderBy(F.desc("n_reviews"), "user_id").limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_reviews"), "user_id")))
    mine = r.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    nb = mine.groupBy("user_id").agg(F.count_distinct(F.trim("business_id")).alias("n_businesses"))
    return top.join(F.broadcast(nb), "user_id", "left").select(
        F.col("rank").cast("bigint").alias("rank"), "user_id", F.col("n_reviews").cast("bigint").alias("n_reviews"),
        F.coalesce(F.col("n_businesses"), F.lit(0)).cast("bigint").alias("n_businesses"))


def category_members(businesses: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)`` from texts like ``List(Cafes, Bars)``; other texts name no category."""
    named = F.when(F.col("categories").startswith("List(") & F.col("categories").endswith(")"),
                   F.expr("substring(categories, 6, length(categories) - 6)"))
    return businesses.select(F.trim("business_id").alias("business_id"), F.explode(F.split(named, ",", -1)).alias("category")).select(
        "business_id", F.trim("category").alias("category")).where("category != ''").distinct()


def category_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(category, n_businesses, n_reviews, avg_stars)`` over rated reviews.

    Reviews are summed up per business before categories are joined, so that a
    business with many reviews and categories adds one row per category.
    """
    rated = trimmed_business(reviews).where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()).groupBy(
        "business_id").agg(exact_star_sum(F.col("stars")).alias("total"), F.count(F.lit(1)).alias("n"))
    per_category = rated.join(category_members(businesses), "business_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("n").alias("n_reviews"),
        F.struct(F.sum("total.exact").cast("decimal(36,16)").alias("exact"), F.sum("total.rest").alias("rest")).alias("total"))
    return per_category.select("category", "n_businesses", "n_reviews", half_up_mean(F.col("total"), F.col("n_reviews")).alias("avg_stars"))


def rating_report(reviews: DataFrame, businesses: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """``(area, category, month, n_reviews, avg_stars)`` with all subtotals; a null stands for all.

    Reviews are summed up per business and month first. A business then adds
    its months once to each of its areas and to all areas, and so for its
    categories, so that a review counts once in every row however many areas,
    categories or business rows lead to it.
    """
    counted = trimmed_business(reviews).where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull() & F.col("reviewed_at").isNotNull())
    months = counted.groupBy("business_id", F.trunc(utc_date(F.col("reviewed_at")), "month").alias("month")).agg(
        exact_star_sum(F.col("stars")).alias("total"), F.count(F.lit(1)).alias("n"))

    def per_business(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("business_id").agg(F.collect_set(name).alias(name))

    def each(name: str) -> Column:
        return F.explode(F.concat(F.coalesce(F.col(name), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))).alias(name)

    rows = months.join(per_business(area_memberships(businesses, areas), "area"), "business_id", "left").join(
        per_business(category_members(businesses), "category"), "business_id", "left")
    rows = rows.select("month", "total", "n", "category", each("area")).select("month", "total", "n", "area", each("category"))
    sums = rows.groupingSets([["area", "category", "month"], ["area", "category"]], "area", "category", "month").agg(
        F.sum("n").alias("n_reviews"),
        F.struct(F.sum("total.exact").cast("decimal(36,16)").alias("exact"), F.sum("total.rest").alias("rest")).alias("total"))
    return sums.select("area", "category", "month", "n_reviews", half_up_mean(F.col("total"), F.col("n_reviews")).alias("avg_stars"))
