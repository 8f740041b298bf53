"""Tables kept current from streams: friend listings and suggestions, business details, the top-rated list.

Each micro-batch adds what it decided to a plain Parquet table under its batch
id; readers take the newest decision of each key and apply it to the snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.functions.rating import exact_star_sum, half_up_mean
from kinrank.operators import changes as ch
from kinrank.operators import ratings as rt
from kinrank.operators.friends import recommendations_from_edges
from kinrank.session import checkpoint_dir, materialize, released_after
from kinrank.sources.tables import BUSINESS_UPDATES, FRIEND_CHANGES, REVIEWS
from kinrank.streaming.common import keep_changes, newest, read_batches, stream_of, write_batch


def friend_changes_stream(spark: SparkSession, source: str, decisions: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          after: Callable[[SparkSession, int], None] | None = None) -> None:
    """Keep the deciding change of every listing at ``decisions`` as friend-change files arrive.

    The latest change by time, ties by larger change id, is kept in the state
    store, so a late, older change never overrides a newer one and redelivered
    copies change nothing. ``after`` is called once a batch's decisions are written.
    """
    changes = stream_of(spark, source, FRIEND_CHANGES, max_files_per_trigger).where(
        F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")) & F.col("action").isin("add", "remove"))
    keep_changes(changes.groupBy("user_id", "friend_id").agg(F.max_by("action", F.struct("changed_at", "change_id")).alias("action")),
                 decisions, checkpoint, after)


def current_friend_sets(spark: SparkSession, friend_lists: DataFrame, decisions: str) -> DataFrame:
    """``(user_id, friends)``: the snapshot ``friend_lists`` after the decisions of :func:`friend_changes_stream`."""
    edges, users = ch.with_friend_changes(friend_lists, newest(spark, decisions, "user_id", "friend_id"))
    return ch.sets_from_edges(users, edges)


def friend_suggestions_stream(spark: SparkSession, friend_lists: DataFrame, source: str, decisions: str, suggestions: str,
                              checkpoint: str, k: int = 10, max_common_degree: int = 1000,
                              max_files_per_trigger: int | None = None) -> None:
    """Keep the friend suggestions at ``suggestions`` current as friend-change files arrive.

    A changed listing of w by u touches u and all who list w; it can also make
    u's own list too long or short enough to be a common friend, which touches
    all who list u. Only their suggestions are computed again, as one list per
    user; the first batch publishes everyone's. Everything is derived from the
    decisions so far, so that a replayed batch changes nothing.
    """
    @released_after()
    def publish(session: SparkSession, batch_id: int) -> None:
        edges, _ = ch.with_friend_changes(friend_lists, newest(session, decisions, "user_id", "friend_id"))
        edges, touched = materialize(edges), None
        if batch_id:
            decided = session.read.parquet(f"{decisions}/batch_id={batch_id}")
            changed = decided.select(F.explode(F.array("user_id", "friend_id")).alias("friend_id")).distinct()
            touched = edges.join(changed, "friend_id", "left_semi").select("user_id").unionByName(
                decided.select("user_id")).distinct().checkpoint()
        found = recommendations_from_edges(edges, k, max_common_degree, touched)
        lists = found.groupBy("user_id").agg(F.collect_list(F.struct(*(c for c in found.columns if c != "user_id"))).alias("list"))
        write_batch(touched.join(lists, "user_id", "left") if touched else lists, suggestions, batch_id)

    checkpoint_dir(spark)
    friend_changes_stream(spark, source, decisions, checkpoint, max_files_per_trigger, publish)


def current_suggestions(spark: SparkSession, suggestions: str) -> DataFrame:
    """One row per user and suggestion, from the newest list of each user."""
    return newest(spark, suggestions, "user_id").select("user_id", F.inline("list"))


def business_updates_stream(spark: SparkSession, source: str, decisions: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the deciding update of every business (latest, ties by larger id) at ``decisions`` as update files arrive."""
    updates = stream_of(spark, source, BUSINESS_UPDATES, max_files_per_trigger)
    keep_changes(ch.latest_business_updates(updates), decisions, checkpoint)


def current_businesses(spark: SparkSession, businesses: DataFrame, decisions: str) -> DataFrame:
    """The snapshot ``businesses`` after the decisions of :func:`business_updates_stream`."""
    return ch.with_business_updates(businesses, newest(spark, decisions, "business_id"))


def top_rated_stream(spark: SparkSession, businesses: DataFrame, source: str, averages: str, published: str, checkpoint: str,
                     k: int = 10, min_reviews: int = 2, max_files_per_trigger: int | None = None) -> None:
    """Republish the top-k businesses with details after every micro-batch of reviews.

    Each batch adds the averages it changed to ``averages``. The newest of each
    business are ranked, and the winners published with their details. A winner
    without a business row is published too, marked as such, so that every
    batch's list can be told from none.
    """
    r = stream_of(spark, source, REVIEWS, max_files_per_trigger)
    counted = r.select(F.trim("business_id").alias("business_id"), "stars").where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    sums = counted.groupBy("business_id").agg(exact_star_sum(F.col("stars")).alias("total"), F.count(F.lit(1)).alias("n"))

    def publish(session: SparkSession, batch_id: int) -> None:
        current = newest(session, averages, "business_id").where(F.col("n") >= min_reviews)
        winners = materialize(rt.top_k_by_rating(current, k))
        details = rt.with_business_details(winners, businesses).withColumn("known", F.lit(True))
        write_batch(winners.select("business_id", "avg_stars").join(details, ["business_id", "avg_stars"], "left"), published, batch_id)
        winners.unpersist()

    keep_changes(sums.select("business_id", half_up_mean(F.col("total"), F.col("n")).alias("avg_stars"), "n"), averages, checkpoint, publish)


def current_top_rated(spark: SparkSession, published: str) -> DataFrame:
    """The list that the last batch published."""
    lists = read_batches(spark, published)
    last = lists.agg(F.max("batch_id")).first()[0]
    return lists.where((F.col("batch_id") == last) & F.col("known")).select("business_id", "avg_stars", "address", "categories")
