"""The strongest friendships that hold a graph together: a spanning forest built in rounds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.operators.components import component_roots
from kinrank.operators.friends import friend_edges, friendships, mutual_friend_counts
from kinrank.session import checkpoint_dir, materialize


def ranked_friendships(friend_lists: DataFrame) -> DataFrame:
    """``(user_a, user_b, n_mutual)`` of every friendship, also of those without a shared friend."""
    edges = materialize(friend_edges(friend_lists))
    pairs = materialize(friendships(edges, with_degrees=True))
    counts = mutual_friend_counts(pairs, edges)
    return pairs.join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("n_mutual", F.lit(0)).cast("bigint").alias("n_mutual"))


def spanning_forest(links: DataFrame, rank: Column) -> DataFrame:
    """The rows of ``links`` ``(user_a, user_b, ...)`` that no chain of better-ranked links makes needless.

    ``rank`` orders the links, smallest first, and must differ between any two.
    In each round every group picks its best link to another group (Boruvka's
    method), the groups so linked become one, and of all links between the same
    two groups only the best is kept. At least half of the groups that still
    have links disappear in a round, so rounds grow with the logarithm of the users.
    """
    checkpoint_dir(links.sparkSession)
    between = links.select(F.col("user_a").alias("u"), F.col("user_b").alias("v"),
                           F.struct(rank.alias("rank"), F.struct(*links.columns).alias("link")).alias("best")).checkpoint()
    picked = [between.limit(0).select("best.link.*")]
    while not between.isEmpty():
        ends = between.unionByName(between.select(F.col("v").alias("u"), F.col("u").alias("v"), "best"))
        picks = ends.groupBy("u").agg(F.min(F.struct("best", "v")).alias("pick")).select("u", "pick.*").checkpoint()
        picked.append(picks.select("best.link.*").distinct())
        root = component_roots(picks.select("u", "v")).withColumnRenamed("v", "root")
        for end in ("u", "v"):
            between = between.join(root.withColumnRenamed("u", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        between = between.where("u != v").groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).agg(
            F.min("best").alias("best")).checkpoint()
    return reduce(DataFrame.unionByName, picked)


def friendship_backbone(friend_lists: DataFrame) -> DataFrame:
    """``(user_a, user_b, n_mutual)``: the friendships with most shared friends that keep all groups connected.

    Equal counts are ranked by the smaller ``user_a``, then the smaller ``user_b``.
    """
    return spanning_forest(ranked_friendships(friend_lists), F.struct(-F.col("n_mutual"), "user_a", "user_b"))
