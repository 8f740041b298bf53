"""Connected components of any graph given as a table of id pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.session import checkpoint_dir


def _symmetric(pairs: DataFrame) -> DataFrame:
    p = pairs.where(F.col("u") != F.col("v"))
    return p.unionByName(p.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to the smallest of u and its neighbours."""
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _symmetric(e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return _symmetric(moved.unionByName(own))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node is a root (no smaller neighbour) or a leaf of exactly one root."""
    per = e.groupBy("u").agg(
        F.count(F.when(F.col("v") < F.col("u"), 1)).alias("n_small"),
        F.count(F.when(F.col("v") > F.col("u"), 1)).alias("n_large"))
    bad = per.where((F.col("n_small") > 1) | ((F.col("n_small") == 1) & (F.col("n_large") > 0)))
    return bad.isEmpty()


def component_roots(pairs: DataFrame) -> DataFrame:
    """``(u, v)``: each linked id ``u`` that is not itself a root, with the smallest id ``v`` it can reach.

    ``pairs`` holds links ``(u, v)`` in either direction; self-links and
    repeats are ignored. Alternating large-star and small-star rounds (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014) turn each
    component into a star around its smallest id in O(log n) rounds, run until
    the links form stars. Lineage is cut each round in the shared checkpoint
    folder, so a lost executor never replays earlier rounds.
    """
    checkpoint_dir(pairs.sparkSession)
    e = _symmetric(pairs).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    return e.where(F.col("v") < F.col("u"))
