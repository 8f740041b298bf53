"""Jobs on when reviews were written, and on what is reviewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import affinity, ratings, review_times
from kinrank.plans.rating_jobs import _AREAS_SQL, _MICRO, _mean_sql
from kinrank.sources.tables import read_table


def reviews_with_rating_at_writing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with the average its business showed when it was written, to study how shown ratings sway reviewers."""
    return review_times.rating_at_writing(read_table(spark, tables_dir, "reviews"))


REVIEWS_WITH_RATING_AT_WRITING_SQL = f"""
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS k, trim(business_id) AS b, * FROM reviews WHERE business_id IS NOT NULL),
s AS (SELECT x.k, count(y.k) AS n, {_mean_sql(f'sum({_MICRO.replace("stars", "y.stars")})', 'count(y.k)')} AS a
      FROM r x LEFT JOIN r y ON x.b = y.b AND y.received_at < x.reviewed_at AND y.stars IS NOT NULL GROUP BY x.k)
SELECT review_id, user_id, b AS business_id, stars, reviewed_at, n AS n_reviews_then, CASE WHEN n >= 2 THEN a END AS avg_stars_then
FROM r JOIN s USING (k) WHERE reviewed_at IS NOT NULL
"""


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three or more reviews of a business that follow one another within the hour, for moderators to look into."""
    return review_times.review_bursts(read_table(spark, tables_dir, "reviews"))


REVIEW_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT trim(business_id) AS b, review_id, reviewed_at FROM reviews
           WHERE business_id IS NOT NULL AND reviewed_at IS NOT NULL),
m AS (SELECT *, coalesce(reviewed_at - lag(reviewed_at) OVER (PARTITION BY b ORDER BY reviewed_at) > INTERVAL 1 HOUR, true) AS begins FROM r),
g AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY b ORDER BY reviewed_at) AS burst FROM m),
s AS (SELECT b, min(reviewed_at) AS started_at, max(reviewed_at) AS ended_at, count(*) AS n_reviews
      FROM g GROUP BY b, burst HAVING count(*) >= 3)
SELECT s.b AS business_id, started_at, ended_at, n_reviews, count(DISTINCT user_id) AS n_users
FROM s JOIN reviews ON trim(business_id) = s.b AND reviewed_at BETWEEN started_at AND ended_at GROUP BY ALL
"""


def coordinated_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users who reviewed two or more of the same businesses within six hours of each other."""
    return review_times.coordinated_reviewers(read_table(spark, tables_dir, "reviews"))


COORDINATED_REVIEWERS_SQL = """
WITH r AS (SELECT DISTINCT user_id AS u, trim(business_id) AS b, reviewed_at AS t FROM reviews
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND reviewed_at IS NOT NULL)
SELECT x.u AS user_a, y.u AS user_b, count(DISTINCT x.b) AS n_businesses, min(least(x.t, y.t)) AS first_at, max(greatest(x.t, y.t)) AS last_at
FROM r x JOIN r y ON x.b = y.b AND x.u < y.u AND y.t BETWEEN x.t - INTERVAL 6 HOUR AND x.t + INTERVAL 6 HOUR
GROUP BY x.u, y.u HAVING count(DISTINCT x.b) >= 2
"""


def rating_report_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and average rating by area, category and month, with every subtotal and the grand total."""
    return ratings.rating_report(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"))


RATING_REPORT_WITH_SUBTOTALS_SQL = f"""
WITH r AS (SELECT trim(business_id) AS id, stars, date_trunc('month', reviewed_at)::DATE AS day FROM reviews
           WHERE business_id IS NOT NULL AND stars IS NOT NULL AND reviewed_at IS NOT NULL),
a AS (SELECT trim(business_id) AS id, area FROM businesses, {_AREAS_SQL} WHERE contains(address, area) UNION SELECT id, NULL FROM r),
c AS (SELECT id, trim(item) AS category
      FROM (SELECT trim(business_id) AS id, unnest(string_split(categories[6:-2], ',')) AS item FROM businesses
            WHERE starts_with(categories, 'List(') AND ends_with(categories, ')')) WHERE trim(item) != '' UNION SELECT id, NULL FROM r),
m AS (SELECT *, unnest([day, NULL]) AS month FROM r)
SELECT area, category, month, count(*) AS n_reviews, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM m JOIN a USING (id) JOIN c USING (id) GROUP BY area, category, month
"""


def businesses_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of businesses that one in a hundred users has reviewed, for bundles and joint offers."""
    return affinity.reviewed_together(read_table(spark, tables_dir, "reviews"))


def steady_rating_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's history in periods of steady ratings, so that the days on which they shifted stand out."""
    return review_times.steady_periods(read_table(spark, tables_dir, "reviews"))
