"""How many people lie within two friend-list hops, exactly and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators.friends import FRIENDS_PER_PART, friend_edges, friendships, listed_users, out_degrees, pairs_through
from kinrank.session import materialize


def two_hop_reach(friend_lists: DataFrame, n_hubs: int = 12) -> DataFrame:
    """``(user_id, n_one_hop, n_two_hop)``, exact.

    Everybody who lists a hub, an id with many listers and a long list, reaches
    the whole of that list. The ``n_hubs`` ids with most paths through them
    have a bit each: a user has the bits of the hubs they list, an id those of
    the hubs that list it. How many ids share a bit with a user is worked out
    once per set of bits. Paths u -> w -> x are formed through the other
    middle ids only, and count where u and x share no bit. At most
    ``2 ** n_hubs`` sets of bits are compared with as many. All paths to an id
    from an ordinary user end in one task, and the number of tasks grows with
    the paths, which bounds the memory of each.
    """
    edges = materialize(friend_edges(friend_lists))
    deg = materialize(out_degrees(edges))
    listers = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_listers"))
    n_paths = materialize(deg.join(listers, "user_id").select("user_id", (F.col("n_friends") * F.col("n_listers")).alias("n")))
    top = n_paths.orderBy(F.desc("n"), "user_id").limit(n_hubs)
    hubs = F.broadcast(materialize(top.select(
        F.col("user_id").alias("hub"), F.expr("shiftleft(1L, cast(row_number() OVER (ORDER BY user_id) AS int) - 1)").alias("bit"))))
    lists = materialize(edges.join(hubs, F.col("friend_id") == F.col("hub")).groupBy("user_id").agg(F.bit_or("bit").alias("hubs")))
    listed = materialize(edges.join(hubs, F.col("user_id") == F.col("hub")).groupBy("friend_id").agg(F.bit_or("bit").alias("listed_by")))
    shares = F.col("hubs").bitwiseAND(F.col("listed_by")) != 0
    sizes = listed.groupBy("listed_by").agg(F.count(F.lit(1)).alias("n"))
    through_hubs = lists.select("hubs").distinct().join(F.broadcast(sizes), shares).groupBy("hubs").agg(F.sum("n").alias("n_through"))

    users = deg.join(lists, "user_id", "left").select(
        "user_id", F.coalesce("hubs", F.lit(0)).alias("hubs"), F.ceil(F.col("n_friends") / FRIENDS_PER_PART).alias("parts"))
    marked = materialize(edges.join(users, "user_id").join(listed, "friend_id", "left").select(
        "user_id", "friend_id", "hubs", "parts", F.coalesce("listed_by", F.lit(0)).alias("listed_by")))
    first = marked.select(F.col("user_id").alias("u"), "hubs", "parts", F.col("friend_id").alias("w"))
    second = marked.select(F.col("user_id").alias("w"), F.col("friend_id").alias("x"), "listed_by")
    not_hub = F.col("w") == F.col("hub"), "left_anti"
    two, tasks = pairs_through(first.join(hubs, *not_hub), second, "w", n_paths.select(F.col("user_id").alias("w"), "n").join(hubs, *not_hub))
    one = marked.where(~shares).select(F.col("user_id").alias("u"), F.col("friend_id").alias("x"), "parts")
    reached = one.unionByName(two.where((F.col("x") != F.col("u")) & ~shares).select("u", "x", "parts")).select(
        "u", "x", F.pmod(F.xxhash64("x"), "parts").alias("part")).repartition(tasks, "u", "part")
    counts = reached.distinct().groupBy(F.col("u").alias("user_id")).agg(F.count(F.lit(1)).alias("n_other"))
    # Users whom a hub lists back share a bit with themselves.
    shared = lists.join(through_hubs, "hubs", "left").join(listed.withColumnRenamed("friend_id", "user_id"), "user_id", "left").select(
        "user_id", (F.coalesce("n_through", F.lit(0)) - F.when(shares, 1).otherwise(0)).alias("n_shared"))
    return (listed_users(friend_lists).join(deg, "user_id", "left").join(counts, "user_id", "left").join(shared, "user_id", "left")
            .select("user_id", F.coalesce("n_friends", F.lit(0)).alias("n_one_hop"),
                    (F.coalesce("n_other", F.lit(0)) + F.coalesce("n_shared", F.lit(0))).alias("n_two_hop")))


def approx_two_hop_reach(friend_lists: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(user_id, n_one_hop, n_two_hop_estimate)`` from HyperLogLog sketches.

    Each id's friend set becomes one sketch (at most 2^lg_k registers); a
    user's reach is the union of its own sketch and its friends' sketches,
    so a popular friend contributes one bounded sketch instead of its whole
    list. A user reaches itself in two hops exactly when some friend lists it
    back; that is known exactly and taken off the estimate.
    """
    edges = materialize(friend_edges(friend_lists))
    sketches = edges.groupBy("user_id").agg(F.hll_sketch_agg("friend_id", lg_k).alias("sk"))
    via_friends = edges.join(sketches.select(F.col("user_id").alias("friend_id"), "sk"), "friend_id").select(
        "user_id", "sk")
    own = sketches.select("user_id", "sk")
    union = own.unionByName(via_friends).groupBy("user_id").agg(F.hll_union_agg("sk").alias("sk"))
    reciprocated = friendships(edges)
    back = reciprocated.select(F.col("user_a").alias("user_id")).unionByName(
        reciprocated.select(F.col("user_b").alias("user_id"))).distinct().withColumn("self", F.lit(1))
    deg = out_degrees(edges)
    est = F.hll_sketch_estimate("sk") - F.coalesce(F.col("self"), F.lit(0))
    return (listed_users(friend_lists).join(deg, "user_id", "left").join(union, "user_id", "left")
            .join(back, "user_id", "left")
            .select("user_id", F.coalesce("n_friends", F.lit(0)).alias("n_one_hop"),
                    F.coalesce(est, F.lit(0)).cast("double").alias("n_two_hop_estimate")))
