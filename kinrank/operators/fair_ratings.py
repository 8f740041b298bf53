"""Business ratings corrected for strict and generous reviewers.

Every user and every business gets an offset from the overall mean ``m``. The
offsets minimise the sum of (stars - m - user - business)^2 over all reviews
plus ``shrink`` times the sum of their squares. Without the users' offsets,
which follow from those of the businesses, this leaves one linear equation per
business. Conjugate gradients solve them: a step is one exchange of values
from businesses to their reviewers and back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.rating import exact_star_sum
from kinrank.operators.iterative import Links
from kinrank.operators.quality import one_version_per_review
from kinrank.session import checkpoint_dir


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """``(user_id, business_id, stars)`` of the latest version of each review with both ids and 1 to 5 stars."""
    return one_version_per_review(reviews).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").between(1, 5)).select(
            "user_id", F.trim("business_id").alias("business_id"), "stars")


def adjusted_ratings(reviews: DataFrame, shrink: float = 5.0, max_error: float = 1e-5) -> DataFrame:
    """``(business_id, n_reviews, avg_stars, adjusted_stars)`` from :func:`rated_reviews`, one row per business.

    ``adjusted_stars`` is the overall mean plus the business's offset. It is at
    most ``max_error`` away from the exact solution: in each equation the
    business's own factor exceeds all others together by at least ``shrink``,
    so no offset is further off than the largest residual over ``shrink``.
    """
    checkpoint_dir(reviews.sparkSession)
    total, n = exact_star_sum(F.col("stars")), F.count(F.lit(1))
    cells = reviews.groupBy("user_id", "business_id").agg(total.alias("total"), n.alias("n")).select(
        "user_id", "business_id", "n", F.col("total.exact").alias("stars")).checkpoint()
    mean = cells.agg((F.sum("stars").cast("double") / F.sum("n")).alias("m")).first()["m"] or 0.0
    above = F.sum("stars").cast("double") - mean * F.sum("n")
    businesses = cells.groupBy("business_id").agg(
        F.sum("n").alias("n"), (F.sum("stars").cast("double") / F.sum("n")).alias("avg_stars"), above.alias("above"))
    users = cells.groupBy("user_id").agg((above / (F.sum("n") + shrink)).alias("x"))
    to_users = cells.select(F.col("business_id").alias("src"), F.col("user_id").alias("dst"), "n")
    to_businesses = cells.select(F.col("user_id").alias("src"), F.col("business_id").alias("dst"), "n")
    with Links(to_users) as reviewers, Links(to_businesses) as reviewed:
        def sums(per_user: DataFrame) -> DataFrame:
            return reviewed.with_state(per_user).groupBy(F.col("dst").alias("business_id")).agg(F.sum(F.col("n") * F.col("x")).alias("back"))

        def there_and_back(state: DataFrame) -> DataFrame:
            per_user = reviewers.with_state(state.select(F.col("business_id").alias("user_id"), "step")).groupBy(
                F.col("dst").alias("user_id")).agg((F.sum(F.col("n") * F.col("step")) / (F.sum("n") + shrink)).alias("x"))
            return state.join(sums(per_user), "business_id")

        own = F.col("n") + shrink
        left = F.sum(F.col("residual") * F.col("residual") / own).alias("left")
        state = businesses.join(sums(users), "business_id").select(
            "business_id", "n", "avg_stars", F.lit(0.0).alias("offset"), (F.col("above") - F.col("back")).alias("residual")).withColumn(
                "step", F.col("residual") / own).checkpoint()
        now = state.agg(left, F.max(F.abs("residual")).alias("worst")).first()
        while (now["worst"] or 0.0) > max_error * shrink:
            state = there_and_back(state).withColumn("pull", own * F.col("step") - F.col("back")).drop("back").checkpoint()
            length = now["left"] / state.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
            state = state.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn(
                "residual", F.col("residual") - length * F.col("pull")).drop("pull")
            before, now = now, state.agg(left, F.max(F.abs("residual")).alias("worst")).first()
            state = state.withColumn("step", F.col("residual") / own + now["left"] / before["left"] * F.col("step"))
    return state.select("business_id", F.col("n").alias("n_reviews"), "avg_stars", (mean + F.col("offset")).alias("adjusted_stars"))
