"""Graph-structure jobs: triangles, reach, components, ranks, cores, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import backbone as bb
from kinrank.operators import betweenness as bw
from kinrank.operators import communities as cm
from kinrank.operators import iterative as it
from kinrank.operators import reach as rc
from kinrank.operators import triangles as tr
from kinrank.operators.friends import normalize_pairs
from kinrank.plans.friend_jobs import EDGES_SQL
from kinrank.sources.tables import read_table


# Default start user of the single-source jobs.
SOURCE_USER = 11


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists")


_TRIANGLES_SQL = EDGES_SQL + """,
t AS (SELECT x.a, x.b, y.b AS c FROM fr x JOIN fr y ON y.a = x.a AND y.b > x.b JOIN fr z ON z.a = x.b AND z.b = y.b)
"""


def triangle_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of triangles of mutual friends."""
    return tr.triangle_count(_lists(spark, tables_dir))


TRIANGLE_COUNT_TOTAL_SQL = _TRIANGLES_SQL + "SELECT count(*) AS n_triangles FROM t"


def triangles_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends and triangles of every user with a friend."""
    return tr.triangles_per_user(_lists(spark, tables_dir))


TRIANGLES_PER_USER_SQL = _TRIANGLES_SQL + """,
d AS (SELECT u, count(*) AS n_friends FROM (SELECT a AS u FROM fr UNION ALL SELECT b AS u FROM fr) GROUP BY u),
m AS (SELECT u, count(*) AS n FROM (SELECT a AS u FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY u)
SELECT d.u AS user_id, d.n_friends, coalesce(m.n, 0) AS n_triangles FROM d LEFT JOIN m ON m.u = d.u
"""


def clustering_coefficient_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a user's friend pairs who are friends themselves (users with two or more friends)."""
    return tr.clustering_coefficients(_lists(spark, tables_dir))


CLUSTERING_COEFFICIENT_PER_USER_SQL = f"""
WITH p AS ({TRIANGLES_PER_USER_SQL})
SELECT user_id, 2.0 * n_triangles / (n_friends * (n_friends - 1)) AS coefficient FROM p WHERE n_friends >= 2
"""


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle count by colour sampling; exact on graphs below the sampling threshold."""
    return tr.approx_triangle_count(_lists(spark, tables_dir))


def two_hop_reach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people within one and two listing hops of every listed user."""
    return rc.two_hop_reach(_lists(spark, tables_dir))


TWO_HOP_REACH_COUNTS_SQL = EDGES_SQL + """,
r AS (SELECT u, v AS x FROM e UNION SELECT e1.u, e2.v FROM e e1 JOIN e e2 ON e2.u = e1.v WHERE e2.v <> e1.u),
users AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT users.user_id, (SELECT count(*) FROM e WHERE e.u = users.user_id) AS n_one_hop,
       (SELECT count(*) FROM r WHERE r.u = users.user_id) AS n_two_hop
FROM users
"""


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop reach estimated from per-user HyperLogLog sketches."""
    return rc.approx_two_hop_reach(_lists(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's component, named by its smallest id, ignoring listing direction."""
    return it.connected_components(_lists(spark, tables_dir))


def pagerank_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every id over the directed listings."""
    return it.pagerank(_lists(spark, tables_dir))


def personalized_pagerank_from_user(spark: SparkSession, tables_dir: str, source: int = SOURCE_USER) -> DataFrame:
    """Random-walk-with-restart scores from one user, for friend suggestions."""
    return it.personalized_pagerank(_lists(spark, tables_dir), source)


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every user with a mutual friend."""
    return it.core_numbers(_lists(spark, tables_dir))


def hop_distance_from_user(spark: SparkSession, tables_dir: str, source: int = SOURCE_USER) -> DataFrame:
    """Fewest listing hops from one user to every id it can reach."""
    return it.hop_distances(_lists(spark, tables_dir), source)


def label_propagation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities found by label propagation over mutual friendships."""
    return it.label_propagation(_lists(spark, tables_dir))


def friend_chains_of_requested_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest chain of friends that connects the two users of each requested pair."""
    return it.friend_chains(_lists(spark, tables_dir), normalize_pairs(read_table(spark, tables_dir, "pair_requests")))


def friendship_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest friendships that still hold every group of users together."""
    return bb.friendship_backbone(_lists(spark, tables_dir))


def friend_communities_by_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities with many friendships inside and few between them."""
    return cm.communities_by_modularity(_lists(spark, tables_dir))


def approx_user_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each user connects others: the estimated share of shortest friend chains that run through them."""
    return bw.user_betweenness(_lists(spark, tables_dir))
