"""Estimation jobs: sketches, sampling-free similarity search and rating prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import fair_ratings as fair
from kinrank.operators import prediction as pr
from kinrank.operators import sketches as sk
from kinrank.sources.tables import read_table


def approx_distinct_reviewers_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers and exact row count per business."""
    return sk.distinct_reviewers(read_table(spark, tables_dir, "reviews"))


def approx_rating_quantiles_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of each business's stars."""
    return sk.rating_quantiles(read_table(spark, tables_dir, "reviews"))


def heavy_hitter_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses receiving at least 1% of all reviews, with estimated shares."""
    return sk.heavy_hitters(read_table(spark, tables_dir, "reviews"))


def similar_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users with strongly overlapping friend sets, found through their rarest common friends."""
    return sk.similar_friend_sets(read_table(spark, tables_dir, "friend_lists"))


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stars of the last quarter's reviews from a bias model fitted on earlier ones."""
    return pr.predict_last_quarter(read_table(spark, tables_dir, "reviews"))


def bias_adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ratings corrected for how strict or generous each reviewer is."""
    return fair.adjusted_ratings(fair.rated_reviews(read_table(spark, tables_dir, "reviews")))
