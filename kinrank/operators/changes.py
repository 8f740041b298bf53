"""Merging change streams into snapshots: friend changes and business updates.

The rule for both is "the newest change of a key decides", with event time
first and the change id breaking ties, so arrival order never matters and a
late, older change never overrides a newer one. ``max_by`` over a struct of
(event time, id) picks the decider in one aggregation with partial results
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.operators.friends import empty_ids, friend_edges, listed_users
from kinrank.operators.ratings import distinct_business_rows
from kinrank.session import checkpoint_dir


def latest_friend_changes(changes: DataFrame) -> DataFrame:
    """``(user_id, friend_id, action)``: the deciding change per listing.

    Null and self changes are ignored; redelivered copies share a change id
    and therefore never change the decision.
    """
    valid = changes.where(
        F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))
        & F.col("action").isin("add", "remove"))
    return valid.groupBy("user_id", "friend_id").agg(
        F.max_by("action", F.struct("changed_at", "change_id")).alias("action"))


def changed_edges(snapshot_edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings after the changes: unchanged snapshot listings plus deciding adds."""
    kept = snapshot_edges.join(latest.select("user_id", "friend_id"), ["user_id", "friend_id"], "left_anti")
    added = latest.where(F.col("action") == "add").select("user_id", "friend_id")
    return kept.unionByName(added)


def sets_from_edges(users: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_id, friends)`` for every user in ``users``; empty arrays where nothing is listed."""
    sets = edges.groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))
    return users.join(sets, "user_id", "left").select(
        "user_id", F.coalesce(F.col("friends"), empty_ids()).alias("friends"))


def apply_friend_changes(friend_lists: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Updated listings and the users they cover.

    Returns ``(edges, users)``: the changed edge list and every user with
    snapshot rows or a valid change.
    """
    return with_friend_changes(friend_lists, latest_friend_changes(changes))


def with_friend_changes(friend_lists: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, users)`` after the deciding changes in ``latest``, one per listing."""
    edges = changed_edges(friend_edges(friend_lists), latest)
    users = listed_users(friend_lists).unionByName(latest.select("user_id")).distinct()
    return edges, users


def latest_business_updates(updates: DataFrame) -> DataFrame:
    """``(business_id, op, address, categories)``: the deciding update per trimmed id."""
    u = updates.withColumn("business_id", F.trim("business_id"))
    best = u.groupBy("business_id").agg(
        F.max_by(F.struct("op", "address", "categories"), F.struct("updated_at", "update_id")).alias("u"))
    return best.select("business_id", "u.op", "u.address", "u.categories")


def apply_business_updates(businesses: DataFrame, updates: DataFrame) -> DataFrame:
    """Current business rows: untouched ids keep their distinct rows; upserts replace; deletes remove."""
    return with_business_updates(businesses, latest_business_updates(updates))


def with_business_updates(businesses: DataFrame, latest: DataFrame) -> DataFrame:
    """Business rows after the deciding updates in ``latest``, one per id."""
    base = distinct_business_rows(businesses)
    kept = base.join(latest.select("business_id"), "business_id", "left_anti")
    upserts = latest.where(F.col("op") == "upsert").select("business_id", "address", "categories")
    return kept.unionByName(upserts)


def business_history(updates: DataFrame) -> DataFrame:
    """One validity interval per update: ``valid_from`` to the next update's time, per id.

    Updates are put in one global order (id, time, update id) by a
    range-partitioned sort, which splits even a business holding a third of
    all updates over several balanced partitions. Each row's successor is
    the next row of its partition, or, for a partition's last row, the first
    row of the next non-empty partition (from a table with one row per
    partition). A successor of another business ends the chain.
    """
    checkpoint_dir(updates.sparkSession)
    ordered = updates.dropDuplicates(["update_id"]).orderBy("business_id", "updated_at", "update_id")
    tagged = ordered.select(
        "business_id", "update_id", "op", "address", "categories", "updated_at",
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mono")).checkpoint()
    in_part = Window.partitionBy("part").orderBy("mono")
    nxt = F.struct(F.col("business_id").alias("id"), F.col("updated_at").alias("at"))
    within = tagged.withColumn("next", F.lead(nxt).over(in_part))
    firsts = tagged.groupBy("part").agg(F.min_by(nxt, F.col("mono")).alias("first"))
    following = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("after"))
    linked = within.join(F.broadcast(following), "part", "left").withColumn(
        "next", F.coalesce(F.col("next"), F.col("after")))
    same = F.col("next.id") == F.col("business_id")
    valid_to = F.when(same, F.col("next.at"))
    return linked.select(
        "business_id", "update_id", "op", "address", "categories",
        F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"),
        F.coalesce(~same, F.lit(True)).alias("is_current"))


def timely_changes(changes: DataFrame, max_delay: str = "48 hours") -> DataFrame:
    """Changes between two different users that were received at most ``max_delay`` after they were made."""
    return changes.where((F.col("friend_id") != F.col("user_id")) & (
        F.col("received_at") <= F.col("changed_at") + F.expr(f"INTERVAL {max_delay}"))).drop("received_at")


def with_mirror(changes: DataFrame, answers: DataFrame, within: str = "30 days") -> DataFrame:
    """Each change with ``mirrored_at``: when the other user first took the same step, at most ``within`` later.

    Copies of a change give one row. Both tables may be streams with a watermark
    on ``changed_at``; a change is then returned once no answer to it can still come.
    """
    answers = answers.select(F.col("user_id").alias("by"), F.col("friend_id").alias("to"), F.col("action").alias("step"),
                             F.col("changed_at").alias("answered_at"))
    met = changes.join(answers, F.expr(
        f"user_id = to AND friend_id = by AND action = step AND answered_at BETWEEN changed_at AND changed_at + INTERVAL {within}"), "left_outer")
    return met.groupBy("change_id", "user_id", "friend_id", "action", "changed_at").agg(F.min("answered_at").alias("mirrored_at"))
