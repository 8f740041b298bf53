"""Rating jobs over the review and business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import affinity
from kinrank.operators import ratings as rt
from kinrank.session import checkpoint_dir, scratch_path
from kinrank.sources import results
from kinrank.sources.tables import read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def _mean_sql(total: str, n: str) -> str:
    """SQL for an exact mean rounded to one decimal, halves away from zero.

    ``total`` is the sum of the stars in millionths (an integer).
    """
    return f"(sign({total}) * ((20 * abs({total}) + {n} * 1000000) // (2 * {n} * 1000000)))::DOUBLE / 10"


# Stars in millionths, summed exactly as a 128-bit integer.
_MICRO = "CAST(round(stars * 1000000) AS HUGEINT)"

BUSINESS_AVERAGE_RATINGS_SQL = f"""
SELECT trim(business_id) AS business_id, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars,
       count(*) AS n_reviews
FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL
GROUP BY trim(business_id) HAVING count(*) >= 2
"""


def business_average_ratings(spark: SparkSession, tables_dir: str, min_reviews: int = 2) -> DataFrame:
    """Exact rounded mean per trimmed business id, for businesses with enough reviews."""
    return rt.business_averages(_reviews(spark, tables_dir), min_reviews)


def businesses_ranked_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rated businesses numbered 1, 2, ... by rounded average, ties by id."""
    return rt.rank_by_rating(business_average_ratings(spark, tables_dir))


BUSINESSES_RANKED_BY_RATING_SQL = f"""
WITH a AS ({BUSINESS_AVERAGE_RATINGS_SQL})
SELECT row_number() OVER (ORDER BY avg_stars DESC, business_id) AS position, business_id, avg_stars FROM a
"""


def user_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rounded mean per user over all of their rated reviews."""
    return rt.user_averages(_reviews(spark, tables_dir))


USER_AVERAGE_RATINGS_SQL = f"""
SELECT user_id, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars, count(*) AS n_reviews
FROM reviews WHERE user_id IS NOT NULL AND stars IS NOT NULL GROUP BY user_id
"""


def top_rated_businesses(spark: SparkSession, tables_dir: str, k: int = 10, min_reviews: int = 2) -> DataFrame:
    """The ``k`` best-rated businesses (at least ``min_reviews`` reviews) with their details.

    The limit comes before the join: a winner without a business row is not
    replaced, and one with two distinct rows appears twice.
    """
    winners = rt.top_k_by_rating(business_average_ratings(spark, tables_dir, min_reviews), k)
    return rt.with_business_details(winners, _businesses(spark, tables_dir))


TOP_RATED_BUSINESSES_SQL = f"""
WITH a AS ({BUSINESS_AVERAGE_RATINGS_SQL}),
t AS (SELECT * FROM a ORDER BY avg_stars DESC, business_id LIMIT 10),
b AS (SELECT DISTINCT trim(business_id) AS business_id, address, categories FROM businesses)
SELECT t.business_id, t.avg_stars, b.address, b.categories FROM t JOIN b ON b.business_id = t.business_id
"""


def write_top_rated(averages: DataFrame, businesses: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write ``average``, ``sort`` and ``join`` subfolders of ``out_dir`` as tab-separated text.

    ``average``: every qualifying business and its mean, by id; ``sort``:
    the ranked top k, best first; ``join``: the winners with their details,
    by id. The averages are checkpointed once and reused by all three.
    """
    checkpoint_dir(averages.sparkSession)
    averages = averages.checkpoint()
    base = out_dir.rstrip("/")
    results.write_lines(results.keyed_lines(averages, "business_id", "avg_stars"), f"{base}/average")
    winners = rt.top_k_by_rating(averages, k)
    ranked = winners.select("business_id", "avg_stars",
                            F.concat_ws("\t", F.col("business_id"), F.col("avg_stars").cast("string")).alias("line"))
    results.write_ranked_lines(ranked, f"{base}/sort", [F.desc("avg_stars"), F.col("business_id")])
    joined = rt.with_business_details(winners, businesses)
    results.write_lines(results.keyed_lines(joined, "business_id", "avg_stars", "address", "categories"), f"{base}/join")
    return joined


def write_top_rated_businesses(spark: SparkSession, tables_dir: str, out_dir: str, k: int = 10) -> DataFrame:
    """Write the ``average``, ``sort`` and ``join`` folders of the top-rated job under ``out_dir``."""
    return write_top_rated(business_average_ratings(spark, tables_dir), _businesses(spark, tables_dir), out_dir, k)


def user_ratings_in_area(spark: SparkSession, tables_dir: str, area: str = rt.AREA) -> DataFrame:
    """Each user's rounded mean over reviews of businesses whose address contains ``area``."""
    return rt.user_ratings_in_area(_reviews(spark, tables_dir), _businesses(spark, tables_dir), area)


USER_RATINGS_IN_AREA_SQL = f"""
WITH ids AS (SELECT DISTINCT trim(business_id) AS business_id FROM businesses WHERE contains(address, 'Palo Alto'))
SELECT user_id, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM reviews WHERE user_id IS NOT NULL AND stars IS NOT NULL AND trim(business_id) IN (SELECT business_id FROM ids)
GROUP BY user_id
"""


def write_user_ratings(ratings: DataFrame, out_dir: str) -> None:
    """One line ``user<TAB>average`` per user, ordered by user id."""
    results.write_lines(results.keyed_lines(ratings, "user_id", "avg_stars"), out_dir)


def write_user_ratings_in_area(spark: SparkSession, tables_dir: str, out_dir: str, area: str = rt.AREA) -> None:
    """Write one ``user<TAB>average`` line per user of the area job, ordered by user id."""
    write_user_ratings(user_ratings_in_area(spark, tables_dir, area), out_dir)


def businesses_in_area(spark: SparkSession, tables_dir: str, area: str = rt.AREA) -> DataFrame:
    """Business rows, as stored, whose address contains ``area``."""
    return rt.businesses_in_area(_businesses(spark, tables_dir), area)


BUSINESSES_IN_AREA_SQL = "SELECT * FROM businesses WHERE contains(address, 'Palo Alto')"


def reviews_of_area_businesses(spark: SparkSession, tables_dir: str, area: str = rt.AREA) -> DataFrame:
    """Reviews, as stored, of businesses in ``area``; each review once."""
    return rt.reviews_of_businesses(_reviews(spark, tables_dir), rt.area_business_ids(_businesses(spark, tables_dir), area))


REVIEWS_OF_AREA_BUSINESSES_SQL = """
SELECT * FROM reviews WHERE trim(business_id) IN
  (SELECT trim(business_id) FROM businesses WHERE contains(address, 'Palo Alto'))
"""


def distinct_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows without exact duplicates (trimmed ids, whole rows compared)."""
    return rt.distinct_business_rows(_businesses(spark, tables_dir))


DISTINCT_BUSINESS_ROWS_SQL = "SELECT DISTINCT trim(business_id) AS business_id, address, categories FROM businesses"


def top_rated_businesses_with_ties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every business rated at least as well as the ``k``-th best."""
    return rt.top_k_with_ties(business_average_ratings(spark, tables_dir), k)


TOP_RATED_BUSINESSES_WITH_TIES_SQL = f"""
WITH a AS ({BUSINESS_AVERAGE_RATINGS_SQL})
SELECT * FROM a WHERE avg_stars >= (SELECT min(avg_stars) FROM (SELECT avg_stars FROM a ORDER BY avg_stars DESC LIMIT 10))
"""


def top_rated_businesses_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated businesses of each of several areas."""
    return rt.top_rated_per_area(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


_AREAS_SQL = "(VALUES ('Palo Alto'), ('Ithaca'), ('Pittsburgh'), ('Tempe'), ('Montréal')) AS areas(area)"

TOP_RATED_BUSINESSES_PER_AREA_SQL = f"""
WITH a AS ({BUSINESS_AVERAGE_RATINGS_SQL}),
m AS (SELECT DISTINCT area, trim(business_id) AS business_id FROM businesses, {_AREAS_SQL} WHERE contains(address, area)),
r AS (SELECT m.area, a.business_id, a.avg_stars,
             row_number() OVER (PARTITION BY m.area ORDER BY a.avg_stars DESC, a.business_id) AS rank
      FROM m JOIN a ON a.business_id = m.business_id)
SELECT area, rank, business_id, avg_stars FROM r WHERE rank <= 3
"""


def user_ratings_for_many_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rounded mean per area, for several areas in one pass."""
    return rt.user_ratings_for_areas(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


USER_RATINGS_FOR_MANY_AREAS_SQL = f"""
WITH m AS (SELECT DISTINCT area, trim(business_id) AS business_id FROM businesses, {_AREAS_SQL} WHERE contains(address, area))
SELECT m.area, r.user_id, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM reviews r JOIN m ON m.business_id = trim(r.business_id)
WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL
GROUP BY m.area, r.user_id
"""


def business_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of reviews per business and star value."""
    return rt.star_histogram(_reviews(spark, tables_dir))


BUSINESS_STAR_HISTOGRAM_SQL = """
SELECT trim(business_id) AS business_id, stars, count(*) AS n_reviews FROM reviews
WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY trim(business_id), stars
"""


def monthly_business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and rounded mean per business and calendar month."""
    return rt.monthly_trend(_reviews(spark, tables_dir))


MONTHLY_BUSINESS_RATING_TREND_SQL = f"""
SELECT trim(business_id) AS business_id, date_trunc('month', reviewed_at)::DATE AS month, count(*) AS n_reviews,
       {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY 1, 2
"""


def rolling_90_day_business_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 90-day mean per business for every day it was reviewed."""
    return rt.rolling_average(_reviews(spark, tables_dir), 90)


ROLLING_90_DAY_BUSINESS_AVERAGE_SQL = """
WITH d AS (SELECT trim(business_id) AS business_id, reviewed_at::DATE AS day, count(*) AS n, sum(stars) AS s
           FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL AND reviewed_at IS NOT NULL GROUP BY 1, 2)
SELECT business_id, day,
       sum(n) OVER w AS n_reviews, sum(s) OVER w / sum(n) OVER w AS avg_stars
FROM d WINDOW w AS (PARTITION BY business_id ORDER BY day RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""


def prolific_reviewers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most review rows, with their distinct businesses."""
    return rt.prolific_reviewers(_reviews(spark, tables_dir), k)


PROLIFIC_REVIEWERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank, user_id, count(*) AS n_reviews,
       count(DISTINCT trim(business_id)) AS n_businesses
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY rank LIMIT 20
"""


def review_counts_by_area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and rounded mean per area and calendar month, for area trend reports."""
    return rt.monthly_area_trend(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


REVIEW_COUNTS_BY_AREA_MONTH_SQL = f"""
WITH m AS (SELECT DISTINCT area, trim(business_id) AS business_id FROM businesses, {_AREAS_SQL} WHERE contains(address, area))
SELECT m.area, date_trunc('month', r.reviewed_at)::DATE AS month, count(*) AS n_reviews,
       {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM reviews r JOIN m ON m.business_id = trim(r.business_id)
WHERE r.stars IS NOT NULL AND r.reviewed_at IS NOT NULL
GROUP BY 1, 2
"""


def reload_saved_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every business's average rating as text lines and read them back typed.

    Ids that hold a tab or a line end do not fit such lines and are left out.
    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "rating-lines")
    fitting = business_average_ratings(spark, tables_dir).where(~F.col("business_id").rlike("[\\t\\r\\n]"))
    results.write_lines(results.keyed_lines(fitting, "business_id", "avg_stars"), out_dir)
    return results.read_keyed_values(spark, out_dir, "business_id", "avg_stars")


RELOAD_SAVED_RATINGS_SQL = f"""
WITH a AS ({BUSINESS_AVERAGE_RATINGS_SQL})
SELECT business_id, avg_stars FROM a WHERE NOT regexp_matches(business_id, '[\t\r\n]')
"""


def category_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many businesses and reviews each business category has, and its average rating."""
    return rt.category_averages(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


CATEGORY_AVERAGE_RATINGS_SQL = f"""
WITH c AS (SELECT DISTINCT id, trim(item) AS category
           FROM (SELECT trim(business_id) AS id, unnest(string_split(categories[6:-2], ',')) AS item FROM businesses
                 WHERE starts_with(categories, 'List(') AND ends_with(categories, ')')) WHERE trim(item) != '')
SELECT category, count(DISTINCT id) AS n_businesses, count(*) AS n_reviews, {_mean_sql(f'sum({_MICRO})', 'count(*)')} AS avg_stars
FROM reviews JOIN c ON c.id = trim(business_id) WHERE stars IS NOT NULL GROUP BY category
"""


def similar_businesses_by_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each business, the businesses whose reviewers overlap most with its own."""
    return affinity.similar_businesses(_reviews(spark, tables_dir), k)


SIMILAR_BUSINESSES_BY_REVIEWERS_SQL = """
WITH v AS (SELECT DISTINCT user_id AS u, trim(business_id) AS b FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
s AS (SELECT b, count(*) AS n FROM v GROUP BY b),
c AS (SELECT x.b AS a, y.b AS b, count(*) AS n FROM v x JOIN v y ON x.u = y.u AND x.b != y.b GROUP BY ALL),
r AS (SELECT c.a AS business_id, c.b AS similar_id, c.n AS n_common, c.n / (sa.n + sb.n - c.n) AS similarity
      FROM c JOIN s sa ON sa.b = c.a JOIN s sb ON sb.b = c.b)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, n_common, similarity FROM r QUALIFY rank <= 10
"""


def business_recommendations(spark: SparkSession, tables_dir: str, before: str = "2024-10-01", k: int = 10) -> DataFrame:
    """Ten businesses that each user is likely to review next, learned from the reviews before a day."""
    return affinity.suggested_businesses(_reviews(spark, tables_dir), before, k)
