"""Laws between jobs, and independence from row order and partitioning."""

from pyspark.sql import functions as F

from kinrank.operators import friends as fr
from kinrank.operators import ratings as rt
from kinrank.plans import rating_jobs
from kinrank.sources.tables import read_table
from tests.helpers import rows_of


def reshuffled(df, n):
    return df.withColumn("_r", F.rand(7)).repartition(n).orderBy("_r").drop("_r")


def test_results_ignore_row_order_and_partitions(spark, small_tables):
    lists = read_table(spark, small_tables, "friend_lists")
    reviews = read_table(spark, small_tables, "reviews")
    businesses = read_table(spark, small_tables, "businesses")

    def pairs(df):
        e = fr.friend_edges(df)
        return rows_of(fr.mutual_friend_lists(fr.friendships(e, with_degrees=True), e))

    def top(r, b):
        return rows_of(rt.with_business_details(rt.top_k_by_rating(rt.business_averages(r, 2), 10), b))

    assert pairs(lists) == pairs(reshuffled(lists, 13)) == pairs(reshuffled(lists, 1))
    assert top(reviews, businesses) == top(reshuffled(reviews, 11), reshuffled(businesses, 3))
    assert rows_of(rt.user_ratings_in_area(reviews, businesses)) == rows_of(
        rt.user_ratings_in_area(reshuffled(reviews, 5), reshuffled(businesses, 2)))


def test_histogram_sums_to_review_counts(spark, small_tables):
    hist = rating_jobs.business_star_histogram(spark, small_tables).groupBy("business_id").agg(
        F.sum("n_reviews").alias("n"))
    avgs = rating_jobs.business_average_ratings(spark, small_tables)
    joined = avgs.join(hist, "business_id")
    assert joined.count() == avgs.count()
    assert joined.where(F.col("n") != F.col("n_reviews")).count() == 0


def test_area_rows_equal_single_area_job(spark, small_tables):
    many = rating_jobs.user_ratings_for_many_areas(spark, small_tables).where(F.col("area") == "Palo Alto")
    assert rows_of(many.drop("area")) == rows_of(rating_jobs.user_ratings_in_area(spark, small_tables))
