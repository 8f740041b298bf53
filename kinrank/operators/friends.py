"""Friend sets, friendships and mutual friends.

The graph is kept as an edge list ``(user_id, friend_id)`` of distinct
listings, never as one array per user: a celebrity account's list may hold a
fifth of all users, and an edge list spreads it over many tasks while an array
pins it to one row. Arrays are built only where a result asks for them.

Terms used throughout:

* friend set F(u): the non-null ids over all of u's rows, minus u itself.
* friends: u and v with v in F(u) and u in F(v) (both list each other).
* mutual friends of a pair: the ids in F(u) and F(v). They need not list u
  or v back.

Mutual friends are found by intersecting from the smaller side: for a pair
whose two users list d_u <= d_v ids, the d_u ids of the smaller list are
probed against the larger list with an equi-join on ``(owner, id)``. The work
is the sum over pairs of min(d_u, d_v) rather than the sum of squared degrees
a list-per-friend expansion moves, which keeps celebrity lists from
dominating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.session import materialize


def empty_ids():
    """An empty ``array<bigint>`` literal."""
    return F.array().cast("array<bigint>")


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """Distinct listings ``(user_id, friend_id)``: nulls and self-listings removed."""
    return (
        friend_lists.select("user_id", F.explode("friends").alias("friend_id"))
        .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
        .distinct()
    )


def listed_users(friend_lists: DataFrame) -> DataFrame:
    """Distinct ``user_id`` of users that have at least one row."""
    return friend_lists.select("user_id").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, n_friends)`` for users listing at least one id."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_friends"))


def friend_sets(friend_lists: DataFrame) -> DataFrame:
    """One clean friend set per listed user: ``(user_id, friends, n_friends)``.

    ``friends`` is ascending without repeats; users whose rows hold nothing
    usable get an empty array. One aggregation: ``collect_set`` merges partial
    sets before the shuffle, so split rows and repeats cost little.
    """
    items = friend_lists.select("user_id", F.explode_outer("friends").alias("friend_id"))
    valid = F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id"))
    sets = items.groupBy("user_id").agg(F.array_sort(F.collect_set(valid)).alias("friends"))
    return sets.select("user_id", "friends", F.size("friends").cast("bigint").alias("n_friends"))


def users_with_min_friends(friend_lists: DataFrame, min_degree: int = 2) -> DataFrame:
    """Users whose friend set holds at least ``min_degree`` ids: ``(user_id, n_friends)``."""
    return out_degrees(friend_edges(friend_lists)).where(F.col("n_friends") >= min_degree)


def friendships(edges: DataFrame, with_degrees: bool = False) -> DataFrame:
    """Pairs ``(user_a < user_b)`` who list each other.

    The forward listings (smaller id first) are joined with the backward ones
    on the pair, a join on a unique two-column key with no hot values. With
    ``with_degrees`` each listing first carries its owner's set size (one
    join of the listings with their per-user counts), so the pairs come out
    as ``(user_a, user_b, d_a, d_b)`` without joining the pairs to the
    counts twice.
    """
    if with_degrees:
        edges = edges.join(out_degrees(edges), "user_id")
    extra_a = [F.col("n_friends").alias("d_a")] if with_degrees else []
    extra_b = [F.col("n_friends").alias("d_b")] if with_degrees else []
    forward = edges.where(F.col("user_id") < F.col("friend_id")).select(
        F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"), *extra_a)
    backward = edges.where(F.col("user_id") > F.col("friend_id")).select(
        F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"), *extra_b)
    return forward.join(backward, ["user_a", "user_b"], "inner")


def one_sided_listings(friend_lists: DataFrame) -> DataFrame:
    """Listings not returned: ``(user_id, friend_id, friend_known)``."""
    edges = materialize(friend_edges(friend_lists))
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    one_sided = edges.join(back, ["user_id", "friend_id"], "left_anti")
    known = listed_users(friend_lists).select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known"))
    return one_sided.join(known, "friend_id", "left").select(
        "user_id", "friend_id", F.coalesce(F.col("known"), F.lit(False)).alias("friend_known"))


def _with_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    da = degrees.select(F.col("user_id").alias("user_a"), F.col("n_friends").alias("d_a"))
    db = degrees.select(F.col("user_id").alias("user_b"), F.col("n_friends").alias("d_b"))
    return pairs.join(da, "user_a", "left").join(db, "user_b", "left")


def shared_ids(pairs: DataFrame, edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Rows ``(user_a, user_b, friend_id)``: every id both users of a pair list.

    ``pairs`` holds distinct ``(user_a, user_b)``, optionally with the set
    sizes ``d_a`` and ``d_b`` (see :func:`friendships`). Each pair is
    expanded from the user with the shorter list (ties by smaller id), and
    the expansion is semi-joined with the other user's listings on
    ``(user, id)``.
    """
    if "d_a" in pairs.columns and "d_b" in pairs.columns:
        p = pairs.select("user_a", "user_b", "d_a", "d_b")
    else:
        p = _with_degrees(pairs.select("user_a", "user_b"), degrees if degrees is not None else out_degrees(edges))
    da, db = F.coalesce(F.col("d_a"), F.lit(0)), F.coalesce(F.col("d_b"), F.lit(0))
    a_small = (da < db) | ((da == db) & (F.col("user_a") <= F.col("user_b")))
    p = p.select(
        "user_a", "user_b",
        F.when(a_small, F.col("user_a")).otherwise(F.col("user_b")).alias("probe_from"),
        F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")).alias("probe_into"),
    )
    expanded = p.join(
        edges.select(F.col("user_id").alias("probe_from"), "friend_id"), "probe_from", "inner")
    other = edges.select(F.col("user_id").alias("probe_into"), "friend_id")
    return expanded.join(other, ["probe_into", "friend_id"], "left_semi").select(
        "user_a", "user_b", "friend_id")


def mutual_friend_lists(pairs: DataFrame, edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, mutual_friends)`` for pairs sharing at least one id; ascending lists."""
    return (
        shared_ids(pairs, edges, degrees)
        .groupBy("user_a", "user_b")
        .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual_friends"))
    )


def mutual_friend_counts(pairs: DataFrame, edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, n_mutual)`` for pairs sharing at least one id."""
    return (
        shared_ids(pairs, edges, degrees)
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("n_mutual"))
    )


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest ``n_mutual``, ties by ``user_a`` then ``user_b``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own top k and
    only those rows meet in the final merge.
    """
    return counts.orderBy(F.desc("n_mutual"), "user_a", "user_b").limit(k)


def normalize_pairs(requests: DataFrame) -> DataFrame:
    """Requested pairs as distinct ``(smaller id, larger id)``; requests with a null id dropped."""
    return (
        requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
        .select(F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"))
        .distinct()
    )


def mutual_friends_of_pairs(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per distinct requested pair with its mutual friends.

    The listings are first narrowed to the users named in a request (a
    semi-join that adaptive execution broadcasts when the requests are few),
    so a handful of requests never shuffles the whole graph. Reciprocity is
    two semi-joins on the pair, and the shared ids come from the
    degree-ordered intersection, so a request pairing a celebrity with an
    ordinary user costs the ordinary user's list, however many such requests
    there are. The narrowed listings and the pairs are persisted because
    several branches read them. A pair that is not a friendship, or shares
    nobody, gets an empty array.
    """
    pairs = materialize(normalize_pairs(requests))
    users = pairs.select(F.col("user_a").alias("user_id")).union(
        pairs.select(F.col("user_b").alias("user_id"))).distinct()
    near = materialize(edges.join(users, "user_id", "left_semi"))
    forward = near.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    backward = near.select(F.col("user_id").alias("user_b"), F.col("friend_id").alias("user_a"))
    friends = pairs.join(forward, ["user_a", "user_b"], "left_semi").join(
        backward, ["user_a", "user_b"], "left_semi")
    found = mutual_friend_lists(friends, near)
    return pairs.join(found, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce(F.col("mutual_friends"), empty_ids()).alias("mutual_friends"))


#: Rows that get the friend set of one user in the same task.
ROWS_PER_SET = 4_000


def _with_friend_sets(rows: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``rows`` with the friend set of their ``owner_id`` as the column ``name``; ``size`` is the number of its ids.

    A popular user's set may be too long to be held once per friend, so sets
    are copied once per ``ROWS_PER_SET`` rows and set beside each row only as
    it is handed on. ``rows`` need a ``member_id``, by which an owner's rows
    are dealt out. The longest sets come first: writers foresee their need of
    memory from the rows they have seen.
    """
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["order", "owner_id", "part"]
    parts = F.ceil(F.col("size") / ROWS_PER_SET).cast("int")
    dealt = rows.withColumn("order", -F.col("size")).withColumn("part", F.pmod(F.xxhash64("member_id"), parts).cast("int")).drop("size")
    copies = sets.select((-F.col("n_friends")).alias("order"), F.col("user_id").alias("owner_id"), F.col("friends").alias(name),
                         F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_friends") / ROWS_PER_SET).cast("int") - 1)).alias("part"))
    # A merge join makes one row at a time; fixed numbers of tasks are not merged for their small input.
    return dealt.repartition(tasks, *keys).join(copies.repartition(tasks, *keys).hint("merge"), keys).drop("order", "part")


def friend_pair_edges(friend_lists: DataFrame, min_degree: int = 2) -> DataFrame:
    """One row per owner and listed friend, keyed by the ordered pair, carrying the owner's set.

    Owners need at least ``min_degree`` friends. The output copies each set
    once per member, so its size is the sum of squared set sizes; prefer
    :func:`shared_ids` for intersections.
    """
    sets = materialize(friend_sets(friend_lists).where(F.col("n_friends") >= max(min_degree, 1)))
    members = sets.select(F.col("user_id").alias("owner_id"), F.col("n_friends").alias("size"), F.explode("friends").alias("member_id"))
    return _with_friend_sets(members, sets, "owner_friends").select(
        F.least("owner_id", "member_id").alias("user_a"),
        F.greatest("owner_id", "member_id").alias("user_b"),
        "owner_id", "owner_friends")


def reciprocal_pairs_with_lists(friend_lists: DataFrame) -> DataFrame:
    """Every friendship with both friend sets: ``(user_a, user_b, friends_a, friends_b)``.

    The shorter set of a pair is added first, so that no long one is moved
    once per friend.
    """
    sets = materialize(friend_sets(friend_lists).where(F.col("n_friends") > 0))
    edges = sets.select("user_id", F.explode("friends").alias("friend_id"))
    pairs = friendships(materialize(edges), with_degrees=True)
    a_short = F.col("d_a") <= F.col("d_b")
    short, long = F.when(a_short, F.col("user_a")).otherwise(F.col("user_b")), F.when(a_short, F.col("user_b")).otherwise(F.col("user_a"))
    one = _with_friend_sets(pairs.select(
        short.alias("owner_id"), long.alias("member_id"), F.least("d_a", "d_b").alias("size"), F.greatest("d_a", "d_b").alias("longer")), sets, "short")
    both = _with_friend_sets(one.select(
        F.col("member_id").alias("owner_id"), F.col("owner_id").alias("member_id"), F.col("longer").alias("size"), "short"), sets, "long")
    a_long = F.col("owner_id") < F.col("member_id")
    return both.select(
        F.least("owner_id", "member_id").alias("user_a"), F.greatest("owner_id", "member_id").alias("user_b"),
        F.when(a_long, F.col("long")).otherwise(F.col("short")).alias("friends_a"),
        F.when(a_long, F.col("short")).otherwise(F.col("long")).alias("friends_b"))


def friendship_overlap(edges: DataFrame) -> DataFrame:
    """Every friendship with its overlap sizes, zero included.

    ``(user_a, user_b, d_a, d_b, n_mutual)`` with ``d`` the friend-set sizes.
    """
    pairs = materialize(friendships(edges, with_degrees=True))
    counts = mutual_friend_counts(pairs, edges)
    return pairs.join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", "d_a", "d_b", F.coalesce(F.col("n_mutual"), F.lit(0)).alias("n_mutual"))


def jaccard_of_friendships(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, n_mutual, n_union, jaccard)`` for every friendship."""
    o = friendship_overlap(edges)
    n_union = F.col("d_a") + F.col("d_b") - F.col("n_mutual")
    return o.select(
        "user_a", "user_b", F.col("n_mutual").cast("bigint").alias("n_mutual"),
        n_union.cast("bigint").alias("n_union"),
        (F.col("n_mutual") / n_union).alias("jaccard"),
    )


def closest_friends(edges: DataFrame) -> DataFrame:
    """Per user, the friend sharing the most ids (ties by smaller id): ``(user_id, friend_id, n_mutual)``."""
    ends = [F.struct(F.col(x).alias("user_id"), F.col(y).alias("friend_id")) for x, y in (("user_a", "user_b"), ("user_b", "user_a"))]
    # Each pair is turned into two rows; a union of both directions would count the shared ids twice.
    both = friendship_overlap(edges).select(F.inline(F.array(*ends)), "n_mutual")
    best = both.groupBy("user_id").agg(
        F.max_by(F.struct("friend_id", "n_mutual"), F.struct(F.col("n_mutual"), -F.col("friend_id"))).alias("b"))
    return best.select("user_id", F.col("b.friend_id").alias("friend_id"), F.col("b.n_mutual").cast("bigint").alias("n_mutual"))


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """``(degree, n_users)`` over users with rows, degree 0 included."""
    degrees = listed_users(friend_lists).join(out_degrees(friend_edges(friend_lists)), "user_id", "left")
    return degrees.groupBy(F.coalesce(F.col("n_friends"), F.lit(0)).cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("n_users"))


def friend_recommendations(friend_lists: DataFrame, k: int = 10, max_common_degree: int = 1000) -> DataFrame:
    """Up to ``k`` suggested people per user, ranked by common friends (see :func:`recommendations_from_edges`)."""
    return recommendations_from_edges(materialize(friend_edges(friend_lists)), k, max_common_degree)


#: Pairs of users with a common friend that one task counts.
PAIRS_PER_TASK = 500_000
#: Pairs that one task makes; they are passed on uncounted, which takes less memory.
PAIRS_MADE_PER_TASK = 1_000_000
#: Friends of one user whose candidates are counted in the same task.
FRIENDS_PER_PART = 1_000


def pairs_through(left: DataFrame, right: DataFrame, key: str, n_pairs: DataFrame) -> tuple[DataFrame, int]:
    """``left`` joined with ``right`` on ``key``, and the number of tasks that should count the joined rows.

    All rows of a key meet, so the size of the inputs says little about that of
    the output. ``n_pairs`` has the number of joined rows of each key, as
    ``(key, n)``, and the number of tasks grows with their sum. A key with more
    than ``PAIRS_MADE_PER_TASK`` is cut into slices: a row of ``left`` goes to
    one of them, the rows of ``right`` to all.
    """
    n_pairs = materialize(n_pairs)
    total = n_pairs.agg(F.sum("n")).first()[0] or 0
    least = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    making, counting = (max(least, -(-total // most)) for most in (PAIRS_MADE_PER_TASK, PAIRS_PER_TASK))
    # There are fewer such keys than tasks, so this table is small wherever the job can run.
    slices = F.broadcast(n_pairs.where(F.col("n") > PAIRS_MADE_PER_TASK).select(
        key, F.ceil(F.col("n") / PAIRS_MADE_PER_TASK).alias("slices")))
    n_slices = F.coalesce("slices", F.lit(1))
    dealt = left.join(slices, key, "left").withColumn("slice", F.pmod(F.xxhash64(*left.columns), n_slices)).drop("slices")
    copied = right.join(slices, key, "left").withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1))).drop("slices")
    joined = dealt.repartition(making, key, "slice").join(copied.repartition(making, key, "slice"), [key, "slice"])
    return joined.drop("slice"), counting


def recommendations_from_edges(edges: DataFrame, k: int = 10, max_common_degree: int = 1000,
                               users: DataFrame | None = None) -> DataFrame:
    """Up to ``k`` suggested people per listing user, ranked by common friends.

    A common friend of u and v is an id w listed by both whose own list has
    at most ``max_common_degree`` ids (ids without rows qualify). Candidates
    are the listers of such w other than u and u's listed friends. All
    candidates of an ordinary user are counted in one task, so that only its
    top k are moved on; the number of tasks grows with the pairs, which bounds
    the memory of each. With ``users`` (distinct ``user_id``) only these get
    suggestions.
    """
    long_lists = materialize(out_degrees(edges).where(F.col("n_friends") > min(max_common_degree, FRIENDS_PER_PART)))
    long_lists.count()  # once its size is known, joins with it need not move the listings if it is small
    ordinary = edges.select(F.col("friend_id").alias("w"), F.col("user_id").alias("lister")).join(
        long_lists.where(F.col("n_friends") > max_common_degree).select(F.col("user_id").alias("w")),
        "w", "left_anti")
    asking, listed = ordinary.withColumn("asks", F.lit(True)), edges
    if users is not None:
        asking = ordinary.join(users.select(F.col("user_id").alias("lister"), F.lit(True).alias("asks")), "lister", "left")
        listed = edges.join(users, "user_id", "left_semi")
    left = asking.where("asks").select("w", F.col("lister").alias("user_id"))
    right = ordinary.select("w", F.col("lister").alias("candidate_id"))
    wide = long_lists.where(F.col("n_friends") > FRIENDS_PER_PART).select(
        "user_id", F.ceil(F.col("n_friends") / FRIENDS_PER_PART).alias("parts"))
    met, tasks = pairs_through(left.join(wide, "user_id", "left"), right, "w", asking.groupBy("w").agg(
        (F.count("asks") * F.count(F.lit(1))).alias("n")))
    pairs = met.where(F.col("user_id") != F.col("candidate_id")).select("user_id", "candidate_id", "parts", F.lit(False).alias("listed"))
    known = listed.join(wide, "user_id", "left").select("user_id", F.col("friend_id").alias("candidate_id"), "parts", F.lit(True).alias("listed"))
    dealt = pairs.unionByName(known).select(
        "user_id", "candidate_id", "listed", F.pmod(F.xxhash64("candidate_id"), F.coalesce("parts", F.lit(1))).alias("part")).repartition(
        tasks, "user_id", "part")
    counts = dealt.groupBy("user_id", "part", "candidate_id").agg(
        F.count(F.lit(1)).alias("n_mutual"), F.max("listed").alias("listed")).where(~F.col("listed"))
    w = Window.partitionBy("user_id").orderBy(F.desc("n_mutual"), "candidate_id")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("bigint").alias("rank"), "candidate_id",
                         F.col("n_mutual").cast("bigint").alias("n_mutual"))
