"""Rating prediction with regularised user and business biases.

The model is the baseline predictor of collaborative filtering (Koren, 2008):
stars ~ mu + b_user + b_business, each bias shrunk toward zero by a
pseudo-count chosen on a time-based validation split of the training rows. Biases are fitted by alternating closed-form updates, each a
grouped aggregation and a join. The reviews are dealt out once by user and once
by business; from then on only sums and biases are moved, for all pseudo-counts
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.time import utc_date, utc_midnight
from kinrank.operators.iterative import Links
from kinrank.operators.quality import one_version_per_review
from kinrank.session import checkpoint_dir


TEST_FROM = "2024-10-01"


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Latest version of each review with user, trimmed business, time and stars in 1..5."""
    latest = one_version_per_review(reviews, newest_first=True)
    return latest.withColumn("business_id", F.trim("business_id")).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("reviewed_at").isNotNull()
        & F.col("stars").between(1, 5))


def split_by_time(usable: DataFrame, test_from: str = TEST_FROM) -> tuple[DataFrame, DataFrame]:
    cut = utc_midnight(F.lit(test_from).cast("date"))
    return usable.where(F.col("reviewed_at") < cut), usable.where(F.col("reviewed_at") >= cut)


#: Pseudo-counts ``(user_reg, business_reg)``; without the first, users have no bias.
Setting = tuple[float | None, float]


def fit_biases(train: DataFrame, settings: list[Setting], rounds: int = 3) -> tuple[float, DataFrame | None, DataFrame]:
    """Return ``(mu, user_bias, business_bias)`` fitted on ``train``, with columns ``bu0``, ``bi0`` and so on for each of ``settings``.

    ``user_bias`` is None if no setting has any.
    """
    checkpoint_dir(train.sparkSession)
    mu = train.agg(F.avg("stars")).first()[0]
    with_users = [i for i, (user_reg, _) in enumerate(settings) if user_reg is not None]

    def business_biases(rated: DataFrame, users: list[int]) -> DataFrame:
        left = [F.col("stars") - mu - (F.col(f"bu{i}") if i in users else 0.0) for i in range(len(settings))]
        return rated.groupBy("business_id").agg(*(
            (F.sum(e) / (F.count(F.lit(1)) + reg)).alias(f"bi{i}") for i, (e, (_, reg)) in enumerate(zip(left, settings)))).checkpoint()

    if not with_users:
        return mu, None, business_biases(train, [])
    by_user = train.select(F.col("user_id").alias("src"), F.col("business_id").alias("dst"), "stars")
    by_business = train.select(F.col("business_id").alias("src"), F.col("user_id").alias("dst"), "stars")
    with Links(by_user) as reviewed, Links(by_business) as reviewers:
        bi = business_biases(reviewed.rows.withColumnRenamed("dst", "business_id"), [])
        for turn in range(rounds):
            if turn:
                bi = business_biases(reviewed.with_state(bu).withColumnRenamed("dst", "business_id"), with_users)
            bu = reviewers.with_state(bi.withColumnRenamed("business_id", "user_id")).groupBy(F.col("dst").alias("user_id")).agg(*(
                (F.sum(F.col("stars") - mu - F.col(f"bi{i}")) / (F.count(F.lit(1)) + settings[i][0])).alias(f"bu{i}") for i in with_users)).checkpoint()
    return mu, bu, bi


# Candidate (user_reg, business_reg) settings tried on the validation split.
REGULARIZATION_GRID: list[Setting] = [(None, 1.0), (None, 5.0), (50.0, 1.0), (10.0, 3.0)]


def rmse(truth: DataFrame, predicted: DataFrame) -> float:
    err = truth.join(predicted, "review_id").select((F.col("stars") - F.col("predicted_stars")).alias("e"))
    return err.agg(F.sqrt(F.avg(F.col("e") * F.col("e")))).first()[0]


def choose_regularization(train: DataFrame, validation_months: int = 3) -> Setting:
    """Pick the grid setting with the lowest error on the last months of the training period."""
    last = train.agg(utc_date(F.max("reviewed_at"))).first()[0]
    cut = utc_midnight(F.add_months(F.lit(last).cast("date"), -validation_months))
    fitted = fit_biases(train.where(F.col("reviewed_at") < cut), REGULARIZATION_GRID)
    off = [F.col("stars") - F.col(f"predicted{i}") for i in range(len(REGULARIZATION_GRID))]
    errors = predict(train.where(F.col("reviewed_at") >= cut), *fitted, len(off)).agg(*(F.sqrt(F.avg(e * e)) for e in off)).first()
    # Without reviews to learn from, the first setting.
    return min(zip(errors, REGULARIZATION_GRID), key=lambda s: float("inf") if s[0] is None else s[0])[1]


def predict(rows: DataFrame, mu: float, bu: DataFrame | None, bi: DataFrame, settings: int = 1) -> DataFrame:
    """``rows`` with ``predicted0`` and so on for each setting, clipped to 1..5; unknown users or businesses get no bias."""
    known = (rows if bu is None else rows.join(bu, "user_id", "left")).join(bi, "business_id", "left")
    for i in range(settings):
        biases = [F.coalesce(c, F.lit(0.0)) for c in (f"bu{i}", f"bi{i}") if c in known.columns]
        known = known.withColumn(f"predicted{i}", F.least(F.lit(5.0), F.greatest(F.lit(1.0), sum(biases, F.lit(mu)))))
    return known


def predict_last_quarter(reviews: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Fit on reviews written before ``test_from`` and predict those written from it on."""
    checkpoint_dir(reviews.sparkSession)
    train, test = split_by_time(usable_reviews(reviews).drop("received_at").checkpoint(), test_from)
    return predict(test, *fit_biases(train, [choose_regularization(train)])).select("review_id", F.col("predicted0").alias("predicted_stars"))


def business_mean_baseline(reviews: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """The yardstick predictor: each business's mean training stars, else the overall mean."""
    train, test = split_by_time(usable_reviews(reviews), test_from)
    mu = train.agg(F.avg("stars")).first()[0]
    means = train.groupBy("business_id").agg(F.avg("stars").alias("m"))
    return test.join(means, "business_id", "left").select(
        "review_id", F.coalesce("m", F.lit(mu)).alias("predicted_stars"))
