"""When reviews were written: what they were shown, bursts, and users who review together.

A business may have a tenth of all reviews, so none of these sorts or pairs all
reviews of a business in one task. Time is cut into steps; what happens within a
step is worked out there, and only one row per business and step is put in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.rating import added_star_sums, exact_star_sum, half_up_mean
from kinrank.functions.time import utc_date
from kinrank.session import materialize

HOUR = 3_600_000_000  # microseconds


def _step(time: Column, micros: int) -> Column:
    """The number of the time step of ``micros`` length that holds ``time``."""
    at = F.unix_micros(time.cast("timestamp"))
    return ((at - F.pmod(at, F.lit(micros))) / micros).cast("long")


def rating_at_writing(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Each review with ``n_reviews_then`` and ``avg_stars_then``, what its business showed when it was written.

    That covers the rated reviews received before, whenever they were written;
    below ``min_reviews`` no average was shown. Reviews without a business or
    time of writing are left out. Every review occurs twice, as one that asks
    and one that is counted. Sums up to the hour come from a table of one row
    per business and hour, and those within the hour from the reviews in it.
    """
    rows = reviews.withColumn("business_id", F.trim("business_id")).where(F.col("business_id").isNotNull())
    asking = rows.where(F.col("reviewed_at").isNotNull()).select(
        "business_id", F.col("reviewed_at").alias("at"), F.lit(None).cast("double").alias("counted"),
        F.struct("review_id", "user_id", "stars", "reviewed_at").alias("review"))
    counted = rows.where(F.col("stars").isNotNull() & F.col("received_at").isNotNull()).select(
        "business_id", F.col("received_at").alias("at"), F.col("stars").alias("counted"),
        F.lit(None).cast(asking.schema["review"].dataType).alias("review"))
    events = asking.unionByName(counted).withColumn("hour", _step(F.col("at"), HOUR))

    # Of events at the same time, those that ask come first: they are shown only what came before.
    so_far = Window.partitionBy("business_id", "hour").orderBy("at", F.col("review").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("total", exact_star_sum(F.col("counted"), so_far)).withColumn(
        "n", F.count("counted").over(so_far)).where(F.col("review").isNotNull())
    hours = events.groupBy("business_id", "hour").agg(exact_star_sum(F.col("counted")).alias("sum"), F.count("counted").alias("count"))
    earlier = Window.partitionBy("business_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("business_id", "hour", F.sum("count").over(earlier).alias("n_before"), F.struct(
        F.sum("sum.exact").over(earlier).alias("exact"), F.sum("sum.rest").over(earlier).alias("rest")).alias("total_before"))
    n = F.col("n") + F.coalesce("n_before", F.lit(0))
    return within.join(before, ["business_id", "hour"]).select(
        "review.review_id", "review.user_id", "business_id", "review.stars", "review.reviewed_at", n.alias("n_reviews_then"),
        F.when(n >= min_reviews, half_up_mean(added_star_sums(F.col("total"), F.col("total_before")), n)).alias("avg_stars_then"))


def review_bursts(reviews: DataFrame, gap_micros: int = HOUR, min_reviews: int = 3) -> DataFrame:
    """``(business_id, started_at, ended_at, n_reviews, n_users)``: reviews that follow one another within ``gap_micros``.

    Rows with the same id, business and time of writing are one review. Time is
    cut into steps as long as the gap, so that reviews within a step always
    belong together, and a burst goes on from one step to the next if the last
    review of one and the first of the other are close enough.
    """
    rows = reviews.select(F.trim("business_id").alias("business_id"), "review_id", "user_id", "reviewed_at").where(
        F.col("business_id").isNotNull() & F.col("reviewed_at").isNotNull()).withColumn("step", _step(F.col("reviewed_at"), gap_micros))
    steps = rows.groupBy("business_id", "step", "review_id", "reviewed_at").agg(F.lit(1).alias("one")).groupBy("business_id", "step").agg(
        F.min("reviewed_at").alias("first"), F.max("reviewed_at").alias("last"), F.sum("one").alias("n"))
    by_time = Window.partitionBy("business_id").orderBy("step")
    wait = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    begins = F.when(wait.isNull() | (wait > gap_micros), F.col("first"))
    steps = steps.withColumn("begins", begins).withColumn("started_at", F.max("begins").over(by_time))
    bursts = steps.groupBy("business_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_reviews"), F.collect_list("step").alias("steps")).where(
        F.col("n_reviews") >= min_reviews)
    users = rows.select("business_id", "step", "user_id").distinct().join(
        bursts.select("business_id", "started_at", F.explode("steps").alias("step")), ["business_id", "step"]).groupBy(
        "business_id", "started_at").agg(F.count_distinct("user_id").alias("n_users"))
    return bursts.join(users, ["business_id", "started_at"]).select("business_id", "started_at", "ended_at", "n_reviews", "n_users")


def _coincidences(rows: DataFrame, window_micros: int) -> DataFrame:
    """``(user_a, user_b, business_id, first_at, last_at)`` for users whose reviews of a business are at most ``window_micros`` apart.

    A review meets those written in its own time step and the next, so that no
    pair is lost where two steps meet.
    """
    first = rows.select("business_id", F.explode(F.array("step", F.col("step") + 1)).alias("step"),
                        F.col("user_id").alias("one"), F.col("reviewed_at").alias("from"))
    then = rows.select("business_id", "step", F.col("user_id").alias("other"), F.col("reviewed_at").alias("to"))
    wait = F.unix_micros("to") - F.unix_micros("from")
    met = first.join(then, ["business_id", "step"]).where((F.col("one") != F.col("other")) & wait.between(0, window_micros))
    return met.groupBy(F.least("one", "other").alias("user_a"), F.greatest("one", "other").alias("user_b"), "business_id").agg(
        F.min("from").alias("first_at"), F.max("to").alias("last_at"))


def _coincidences_of(pairs: DataFrame, rows: DataFrame, window_micros: int) -> DataFrame:
    """The same for the distinct ``(user_a, user_b)`` in ``pairs`` only.

    The reviews of the user with fewer of them are looked up first, and then
    those of the other in the time steps around each.
    """
    counts = materialize(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    asked = pairs.join(counts.toDF("user_a", "n_a"), "user_a").join(counts.toDF("user_b", "n_b"), "user_b")
    a_first = F.col("n_a") <= F.col("n_b")
    asked = asked.select("user_a", "user_b", F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
                         F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("other"))
    one = asked.join(rows, "user_id").select(
        "user_a", "user_b", "business_id", "other", F.col("reviewed_at").alias("at"),
        F.explode(F.array(F.col("step") - 1, "step", F.col("step") + 1)).alias("step"))
    other = rows.select(F.col("user_id").alias("other"), "business_id", "step", F.col("reviewed_at").alias("to"))
    met = one.join(other, ["other", "business_id", "step"]).where(
        F.abs(F.unix_micros("to") - F.unix_micros("at")) <= window_micros)
    return met.groupBy("user_a", "user_b", "business_id").agg(
        F.min(F.least("at", "to")).alias("first_at"), F.max(F.greatest("at", "to")).alias("last_at"))


def coordinated_reviewers(reviews: DataFrame, window_micros: int = 6 * HOUR, min_businesses: int = 2) -> DataFrame:
    """``(user_a, user_b, n_businesses, first_at, last_at)``: pairs who review the same businesses at nearly the same time.

    Two users coincide at a business when reviews by them are at most
    ``window_micros`` apart. Users who reviewed fewer than ``min_businesses``
    businesses can be in no pair and are left out first. A pair in the result
    also coincides somewhere else than at the ``min_businesses - 1`` busiest
    businesses, where nearly everybody meets many others. So all pairs are
    formed at the other businesses, and only these are looked up at the busiest.
    """
    rows = reviews.select("user_id", F.trim("business_id").alias("business_id"), "reviewed_at").dropna().distinct()
    busy = rows.select("user_id", "business_id").distinct().groupBy("user_id").count().where(F.col("count") >= min_businesses)
    rows = materialize(rows.join(busy, "user_id", "left_semi").withColumn("step", _step(F.col("reviewed_at"), window_micros)))
    busiest = F.broadcast(materialize(rows.groupBy("business_id").count().orderBy(F.desc("count"), "business_id").limit(
        max(min_businesses - 1, 0)).select("business_id")))
    met = materialize(_coincidences(rows.join(busiest, "business_id", "left_anti"), window_micros))
    there = _coincidences_of(met.select("user_a", "user_b").distinct(), rows.join(busiest, "business_id", "left_semi"), window_micros)
    return met.unionByName(there).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).where(
        F.col("n_businesses") >= min_businesses)


def _cheapest_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """For each day of each business, where the period that begins there ends.

    A row holds the running sums of a business, whose ``sizes`` days stand at
    the right. Longer histories come first.
    """
    width = n.shape[1] - 1
    # What the days from each one on cost at least, how many periods that takes, and the day after the first of these.
    cost, periods, end = np.zeros(n.shape), np.zeros(n.shape, int), np.zeros(n.shape, int)
    for at in range(width - 1, -1, -1):
        rows, later = slice(np.searchsorted(-sizes, at - width, side="right")), slice(at + 1, None)
        apart = squares[rows, later] - squares[rows, at, None] - (total[rows, later] - total[rows, at, None]) ** 2 / (
            n[rows, later] - n[rows, at, None])
        whole = apart + penalty + cost[rows, later]
        least = whole.min(axis=1)
        equal = whole <= (least + 1e-9 * (1 + least))[:, None]  # sums of doubles may differ in the last digits
        first = np.where(equal, periods[rows, later], width + 1).argmin(axis=1) + at + 1
        cost[rows, at], periods[rows, at], end[rows, at] = least, periods[np.arange(len(first)), first] + 1, first
    return end


def _steady(batches: Iterator[pd.DataFrame], penalty: float) -> Iterator[pd.DataFrame]:
    """The periods of businesses, whose rows list the days and the number, sum and sum of squares of their stars.

    Businesses with histories of similar length are worked on together.
    """
    for batch in batches:
        sizes = batch["day"].str.len().to_numpy(int)
        order = np.argsort(-sizes, kind="stable")
        batch, sizes, begin = batch.iloc[order], sizes[order], 0
        while begin < len(sizes):
            width = sizes[begin]
            stop = min(np.searchsorted(-sizes, -0.75 * width, side="right"), begin + max(1, 500_000 // width))
            some, size = batch.iloc[begin:stop], sizes[begin:stop]
            filled = np.arange(width) >= width - size[:, None]
            table = {c: np.zeros(filled.shape) for c in ("day", "n", "total", "squares")}
            for c, values in table.items():
                values[filled] = np.concatenate(some[c].to_list())
            n, total, squares = (np.pad(table[c].cumsum(axis=1), ((0, 0), (1, 0))) for c in ("n", "total", "squares"))
            end = _cheapest_periods(n, total, squares, size, penalty)
            row, at, period = np.arange(len(size)), width - size, 1
            while len(row):
                to = end[row, at]
                count = n[row, to] - n[row, at]
                yield pd.DataFrame({
                    "business_id": some["business_id"].to_numpy()[row], "period": period, "first_day": table["day"][row, at].astype(int),
                    "last_day": table["day"][row, to - 1].astype(int), "n_reviews": count.astype(int),
                    "avg_stars": 3 + (total[row, to] - total[row, at]) / count})
                row, at, period = row[to < width], to[to < width], period + 1
            begin = stop


def steady_periods(reviews: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``(business_id, period, first_day, last_day, n_reviews, avg_stars)``: each business's history cut where its ratings shift.

    A period costs the squared distances of its stars from their mean, plus
    ``penalty``; the cheapest division of the days with reviews is returned, of
    equal ones that with fewer periods, then with the earlier first cut. Reviews
    with stars outside 1 to 5 do not count. Stars are summed up by day before a
    business is looked at, so that a task holds one row per day.
    """
    stars = F.col("stars") - 3  # smaller sums keep more digits
    days = reviews.where(F.col("stars").between(1, 5) & F.col("business_id").isNotNull() & F.col("reviewed_at").isNotNull()).groupBy(
        F.trim("business_id").alias("business_id"), utc_date(F.col("reviewed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(stars).alias("total"), F.sum(stars * stars).alias("squares"))
    histories = days.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct(
        F.unix_date("day").alias("day"), "n", "total", "squares"))).alias("days")).select(
        "business_id", *(F.col(f"days.{c}").alias(c) for c in ("day", "n", "total", "squares")))
    periods = histories.mapInPandas(
        lambda batches: _steady(batches, penalty),
        "business_id string, period long, first_day int, last_day int, n_reviews long, avg_stars double")
    return periods.withColumns({c: F.date_from_unix_date(c) for c in ("first_day", "last_day")})
