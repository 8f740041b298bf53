"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters, similar sets."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.operators.friends import friend_edges, out_degrees, shared_ids
from kinrank.session import materialize


def distinct_reviewers(reviews: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(business_id, n_reviewers_estimate, n_rows)`` from HyperLogLog sketches.

    A sketch holds at most 2^lg_k registers whatever the business's size and
    merges across tasks, so the hot business costs one sketch per task.
    Small sets stay in the sketch's exact list mode.
    """
    r = reviews.select(F.trim("business_id").alias("business_id"), "user_id").where(
        F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    return r.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_reviewers_estimate"),
        F.count(F.lit(1)).alias("n_rows"))


def rating_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(business_id, n_reviews, p50, p90)`` from mergeable quantile summaries.

    ``percentile_approx`` returns one of the group's own values whose rank is
    within n / ``accuracy`` of the target rank.
    """
    r = reviews.select(F.trim("business_id").alias("business_id"), "stars").where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    q = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.percentile_approx("stars", [0.5, 0.9], accuracy).alias("q"))
    return q.select("business_id", "n_reviews", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_HH_SCHEMA = "business_id string, n bigint, seen bigint"


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches (Agarwal et al., mergeable summaries).

    Keeps at most ``counters`` keys; every kept count underestimates the true
    partition count by at most seen / (counters + 1). Emits the kept keys and
    one row (null key) carrying the number of rows seen.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, int] = {}
        seen = 0
        for batch in batches:
            seen += len(batch)
            for key, n in batch["business_id"].value_counts().items():
                kept[key] = kept.get(key, 0) + int(n)
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {key: n - cut for key, n in kept.items() if n > cut}
        rows = pd.DataFrame({"business_id": list(kept), "n": list(kept.values()), "seen": 0})
        total = pd.DataFrame({"business_id": [None], "n": [0], "seen": [seen]})
        yield pd.concat([rows, total], ignore_index=True).astype({"n": "int64", "seen": "int64"})
    return run


def heavy_hitters(reviews: DataFrame, min_share: float = 0.01, max_error: float = 0.0005) -> DataFrame:
    """``(business_id, share_estimate)`` for every business with at least ``min_share`` of the rows.

    One pass: each task keeps a Misra-Gries summary of 1/``max_error``
    counters, and only those few rows are shuffled and summed. Merged counts
    underestimate by at most ``max_error`` of all rows, so returning keys
    whose estimate reaches ``min_share - max_error`` includes every true heavy
    hitter and none below ``min_share - 2 * max_error``.
    """
    counters = int(1.0 / max_error)
    ids = reviews.select(F.trim("business_id").alias("business_id")).where(F.col("business_id").isNotNull())
    summaries = ids.mapInPandas(_misra_gries(counters), _HH_SCHEMA)
    # The merged summaries are small (at most counters per task) and are read twice below: persisting
    # them keeps the scan of the reviews to a single pass.
    totals = materialize(summaries.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    total = totals.where(F.col("business_id").isNull()).select(F.sum("seen")).scalar()
    estimate = F.col("n") / total
    return totals.where(F.col("business_id").isNotNull()).select("business_id", estimate.alias("share_estimate")).where(
        F.col("share_estimate") >= min_share - max_error)


def alike_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(user_a, user_b, d_a, d_b)`` that may overlap at least ``threshold``, with the sizes of their sets.

    ``members`` are listings ``(user_id, friend_id, n_friends)``. Two such sets
    share at least a ``threshold`` part of each, so that each set's rarest ids,
    one more than it may lack, already have an id in common. Only these are
    joined: an id that half of all users list brings nobody together unless it
    is among the rarest of both. Nor do two sets meet at an id after which too
    few are left in one of them: all they share comes from the rarest id in
    common on.
    """
    listed = members.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n_listing"))
    order = F.row_number().over(Window.partitionBy("user_id").orderBy("n_listing", "friend_id"))
    rare = materialize(members.join(listed.where("n_listing > 1"), "friend_id", "left").withColumn(
        "n_listing", F.coalesce("n_listing", F.lit(1))).withColumn("place", order).where(
        (F.col("place") <= F.col("n_friends") - F.ceil(F.col("n_friends") * threshold) + 1) & (F.col("n_listing") > 1)).select(
        "friend_id", "user_id", "n_friends", "place"))
    left = rare.select("friend_id", F.col("user_id").alias("user_a"), F.col("n_friends").alias("d_a"), F.col("place").alias("place_a"))
    right = rare.select("friend_id", F.col("user_id").alias("user_b"), F.col("n_friends").alias("d_b"), F.col("place").alias("place_b"))
    most_shared = F.least(F.col("d_a") - F.col("place_a"), F.col("d_b") - F.col("place_b")) + 1
    enough = most_shared * (1 + threshold) >= (F.col("d_a") + F.col("d_b")) * threshold - 1e-6
    return left.join(right, "friend_id").where((F.col("user_a") < F.col("user_b")) & enough).select("user_a", "user_b", "d_a", "d_b").distinct()


def similar_friend_sets(friend_lists: DataFrame, min_friends: int = 5, threshold: float = 0.5) -> DataFrame:
    """``(user_a, user_b, jaccard)`` for all pairs whose friend sets overlap at least ``threshold``.

    The pairs of :func:`alike_candidates` get their exact Jaccard index with
    the degree-ordered intersection. Those that share less than the smallest
    sets would have to are dropped before their sizes are looked up.
    """
    edges = materialize(friend_edges(friend_lists))
    degrees = out_degrees(edges)
    members = edges.join(degrees.where(F.col("n_friends") >= min_friends), "user_id")
    inter = shared_ids(alike_candidates(members, threshold), members.select("user_id", "friend_id")).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") * (1 + threshold) >= 2 * min_friends * threshold - 1e-6)
    da = degrees.select(F.col("user_id").alias("user_a"), F.col("n_friends").alias("d_a"))
    db = degrees.select(F.col("user_id").alias("user_b"), F.col("n_friends").alias("d_b"))
    scored = inter.join(da, "user_a").join(db, "user_b").select(
        "user_a", "user_b", (F.col("n") / (F.col("d_a") + F.col("d_b") - F.col("n"))).alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold)
