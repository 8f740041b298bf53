"""Adjusted business ratings against an exact solution, on reviews made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.operators.fair_ratings import adjusted_ratings, rated_reviews
from kinrank.sources.tables import SCHEMAS
from tests.helpers import rows_of


def exact_ratings(rows, shrink=5.0):
    users, businesses = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(users) + len(businesses)))
    for i, (u, b, _) in enumerate(rows):
        x[i, users.index(u)] = x[i, len(users) + businesses.index(b)] = 1
    stars = np.array([r[2] for r in rows])
    offsets = np.linalg.solve(x.T @ x + shrink * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    return dict(zip(businesses, stars.mean() + offsets[len(users):], strict=True))


def test_adjusted_ratings_solve_the_least_squares(spark):
    rng = random.Random(4)
    rows = [(f"u{rng.randrange(30)}", f"b{min(rng.randrange(40), rng.randrange(40))}", float(rng.randint(1, 5))) for _ in range(600)]
    rows += [("critic", f"b{i}", 1.0) for i in range(40)] + [(f"u{i % 30}", "popular", 5.0) for i in range(500)]
    found = {r["business_id"]: r for r in adjusted_ratings(spark.createDataFrame(rows, "user_id string, business_id string, stars double")).collect()}
    expected = exact_ratings(rows)
    assert found.keys() == expected.keys()
    for b, rating in expected.items():
        own = [s for _, of, s in rows if of == b]
        assert found[b]["adjusted_stars"] == pytest.approx(rating, abs=2e-5)
        assert (found[b]["n_reviews"], found[b]["avg_stars"]) == (len(own), pytest.approx(np.mean(own)))


def test_adjusted_ratings_of_equal_stars_and_of_no_rows(spark):
    reviews = spark.createDataFrame([], SCHEMAS["reviews"])
    assert adjusted_ratings(rated_reviews(reviews)).collect() == []
    same = spark.range(9).select(F.col("id").cast("string").alias("user_id"), F.lit("b").alias("business_id"), F.lit(4.0).alias("stars"))
    assert rows_of(adjusted_ratings(same)) == [("b", 9, 4.0, 4.0)]
