"""Jobs that merge friend changes and business updates into their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import changes as ch
from kinrank.operators import friends as fr
from kinrank.session import materialize
from kinrank.sources.sinks import replace_changed
from kinrank.sources.tables import read_table


def apply_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend sets after merging every friend change into the snapshot."""
    edges, users = ch.apply_friend_changes(
        read_table(spark, tables_dir, "friend_lists"), read_table(spark, tables_dir, "friend_changes"))
    return ch.sets_from_edges(users, edges)


_LATEST_CHANGES_SQL = """
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL AND f <> user_id),
c AS (SELECT user_id AS u, friend_id AS v, arg_max(action, (changed_at, change_id)) AS action
      FROM friend_changes WHERE friend_id IS NOT NULL AND friend_id <> user_id AND action IN ('add', 'remove')
      GROUP BY 1, 2),
e2 AS (SELECT u, v FROM e WHERE (u, v) NOT IN (SELECT (u, v) FROM c)
       UNION ALL SELECT u, v FROM c WHERE action = 'add'),
users AS (SELECT user_id AS u FROM friend_lists UNION SELECT u FROM c)
"""

APPLY_FRIEND_CHANGES_SQL = _LATEST_CHANGES_SQL + """
SELECT users.u AS user_id, coalesce(list_sort(list(e2.v) FILTER (WHERE e2.v IS NOT NULL)), []::BIGINT[]) AS friends
FROM users LEFT JOIN e2 ON e2.u = users.u GROUP BY users.u
"""


def write_friend_changes(spark: SparkSession, tables_dir: str, table_path: str, buckets: int = 64) -> None:
    """Write the updated adjacency table, replacing only the buckets of users with changes.

    The state is recomputed from the snapshot and the full change log, so a
    rerun or a restart after a failed write yields the same table.
    """
    changes = read_table(spark, tables_dir, "friend_changes")
    updated = apply_friend_changes(spark, tables_dir)
    replace_changed(updated, table_path, "user_id", changes, buckets)


def mutual_friends_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of the requested pairs, against the friend sets after the changes."""
    edges, _ = ch.apply_friend_changes(
        read_table(spark, tables_dir, "friend_lists"), read_table(spark, tables_dir, "friend_changes"))
    return fr.mutual_friends_of_pairs(edges, read_table(spark, tables_dir, "pair_requests"))


MUTUAL_FRIENDS_AFTER_CHANGES_SQL = _LATEST_CHANGES_SQL + """,
p AS (SELECT DISTINCT least(user_a, user_b) AS a, greatest(user_a, user_b) AS b
      FROM pair_requests WHERE user_a IS NOT NULL AND user_b IS NOT NULL),
f AS (SELECT p.a, p.b FROM p WHERE (p.a, p.b) IN (SELECT (u, v) FROM e2) AND (p.b, p.a) IN (SELECT (u, v) FROM e2)),
m AS (SELECT f.a, f.b, x.v AS w FROM f JOIN e2 x ON x.u = f.a JOIN e2 y ON y.u = f.b AND y.v = x.v)
SELECT p.a AS user_a, p.b AS user_b,
       coalesce((SELECT list_sort(list(m.w)) FROM m WHERE m.a = p.a AND m.b = p.b), []::BIGINT[]) AS mutual_friends
FROM p
"""


def upsert_business_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current business rows after merging every update and deletion."""
    return ch.apply_business_updates(
        read_table(spark, tables_dir, "businesses"), read_table(spark, tables_dir, "business_updates"))


UPSERT_BUSINESS_UPDATES_SQL = """
WITH base AS (SELECT DISTINCT trim(business_id) AS business_id, address, categories FROM businesses),
u AS (SELECT trim(business_id) AS business_id,
             arg_max((op, address, categories), (updated_at, update_id)) AS x FROM business_updates GROUP BY 1)
SELECT * FROM base WHERE business_id NOT IN (SELECT business_id FROM u)
UNION ALL
SELECT business_id, x[2], x[3] FROM u WHERE x[1] = 'upsert'
"""


def write_business_updates(spark: SparkSession, tables_dir: str, table_path: str, buckets: int = 64) -> None:
    """Merge updates into the bucketed business table, rewriting only touched buckets."""
    updates = read_table(spark, tables_dir, "business_updates")
    current = upsert_business_updates(spark, tables_dir)
    replace_changed(current, table_path, "business_id", updates.select(F.trim("business_id").alias("business_id")), buckets)


def business_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update of every business as a validity interval."""
    return ch.business_history(read_table(spark, tables_dir, "business_updates"))


BUSINESS_HISTORY_VERSIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM business_updates)
SELECT business_id, update_id, op, address, categories, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM u WINDOW w AS (PARTITION BY business_id ORDER BY updated_at, update_id)
"""


def write_business_history(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the business history table as Parquet into a new folder."""
    business_history_versions(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)


def top_rated_businesses_after_updates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-rated list joined with the business table after updates and deletions are merged.

    Winners are ranked on the reviews as before; a winner deleted by an
    update disappears (not replaced) and a moved one shows its new details.
    """
    from kinrank.operators import ratings as rt

    averages = rt.business_averages(read_table(spark, tables_dir, "reviews"), 2)
    current = upsert_business_updates(spark, tables_dir)
    return rt.with_business_details(rt.top_k_by_rating(averages, k), current)


TOP_RATED_BUSINESSES_AFTER_UPDATES_SQL = f"""
WITH current AS ({UPSERT_BUSINESS_UPDATES_SQL}),
a AS (SELECT trim(business_id) AS business_id,
             (sign(sum(CAST(round(stars * 1000000) AS HUGEINT))) *
              ((20 * abs(sum(CAST(round(stars * 1000000) AS HUGEINT))) + count(*) * 1000000)
               // (2 * count(*) * 1000000)))::DOUBLE / 10 AS avg_stars
      FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL
      GROUP BY trim(business_id) HAVING count(*) >= 2),
t AS (SELECT * FROM a ORDER BY avg_stars DESC, business_id LIMIT 10)
SELECT DISTINCT t.business_id, t.avg_stars, c.address, c.categories FROM t JOIN current c ON c.business_id = t.business_id
"""


def mutual_friend_counts_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids each friendship shares, on the friend sets after the changes are merged."""
    edges, _ = ch.apply_friend_changes(
        read_table(spark, tables_dir, "friend_lists"), read_table(spark, tables_dir, "friend_changes"))
    edges = materialize(edges)
    return fr.mutual_friend_counts(fr.friendships(edges, with_degrees=True), edges)


MUTUAL_FRIEND_COUNTS_AFTER_CHANGES_SQL = _LATEST_CHANGES_SQL + """,
fr AS (SELECT x.u AS a, x.v AS b FROM e2 x JOIN e2 y ON x.u = y.v AND x.v = y.u WHERE x.u < x.v)
SELECT fr.a AS user_a, fr.b AS user_b, count(*) AS n_mutual
FROM fr JOIN e2 ea ON ea.u = fr.a JOIN e2 eb ON eb.u = fr.b AND eb.v = ea.v GROUP BY fr.a, fr.b
"""


def friend_suggestions_after_changes(spark: SparkSession, tables_dir: str, k: int = 10,
                                     max_common_degree: int = 1000) -> DataFrame:
    """Friend recommendations on the friend sets after the change feed is merged.

    Suggestions never name someone a user has since added, and friendships
    removed by a change no longer count as common friends.
    """
    edges, _ = ch.apply_friend_changes(
        read_table(spark, tables_dir, "friend_lists"), read_table(spark, tables_dir, "friend_changes"))
    return fr.recommendations_from_edges(materialize(edges), k, max_common_degree)


FRIEND_SUGGESTIONS_AFTER_CHANGES_SQL = _LATEST_CHANGES_SQL + """,
deg AS (SELECT u, count(*) AS n FROM e2 GROUP BY u),
ordinary AS (SELECT e2.* FROM e2 LEFT JOIN deg d ON d.u = e2.v WHERE coalesce(d.n, 0) <= 1000),
cand AS (SELECT x.u AS user_id, y.u AS candidate_id, count(*) AS n_mutual
      FROM ordinary x JOIN ordinary y ON x.v = y.v AND x.u <> y.u
      WHERE NOT EXISTS (SELECT 1 FROM e2 WHERE e2.u = x.u AND e2.v = y.u)
      GROUP BY x.u, y.u),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id) AS rank FROM cand)
SELECT user_id, rank, candidate_id, n_mutual FROM r WHERE rank <= 10
"""
