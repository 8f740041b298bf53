"""Data-quality jobs: deduplication, validation, orphans and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import quality as q
from kinrank.session import checkpoint_dir
from kinrank.sources.tables import read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of each review."""
    return q.one_version_per_review(_reviews(spark, tables_dir), newest_first=True)


DEDUPE_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, reviewed_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, stars DESC NULLS LAST,
         user_id ASC NULLS LAST, business_id ASC NULLS LAST, reviewed_at ASC NULLS LAST) AS rn FROM reviews)
WHERE rn = 1
"""


def write_deduped_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the deduplicated review table as Parquet into a new folder."""
    dedupe_reviews(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)


def validate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows failing a check, each with the first failed check."""
    checked = q.check_reviews(_reviews(spark, tables_dir), _businesses(spark, tables_dir))
    return checked.where(F.col("reason").isNotNull())


VALIDATE_REVIEWS_SQL = """
WITH ids AS (SELECT DISTINCT trim(business_id) AS b FROM businesses),
c AS (SELECT r.*, CASE
    WHEN business_id IS NULL OR trim(business_id) = '' THEN 'missing_business'
    WHEN user_id IS NULL OR trim(user_id) = '' THEN 'missing_user'
    WHEN stars IS NULL THEN 'missing_stars'
    WHEN stars < 1 OR stars > 5 THEN 'stars_out_of_range'
    WHEN reviewed_at IS NULL THEN 'missing_reviewed_at'
    WHEN trim(business_id) NOT IN (SELECT b FROM ids) THEN 'unknown_business' END AS reason
  FROM reviews r)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def write_review_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write ``clean`` and ``quarantine`` review tables; return the row count per reason.

    The checked rows are checkpointed once so both tables and the counts come
    from one evaluation.
    """
    checkpoint_dir(spark)
    checked = q.check_reviews(_reviews(spark, tables_dir), _businesses(spark, tables_dir)).checkpoint()
    base = out_dir.rstrip("/")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{base}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{base}/quarantine")
    counts = checked.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).count().collect()
    return {r["reason"]: r["count"] for r in counts}


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids that reviews name but the business table lacks."""
    return q.orphan_business_ids(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


ORPHAN_REVIEWS_SQL = """
SELECT trim(business_id) AS business_id, count(*) AS n_reviews FROM reviews
WHERE business_id IS NOT NULL AND trim(business_id) <> ''
  AND trim(business_id) NOT IN (SELECT trim(business_id) FROM businesses)
GROUP BY 1
"""


def conflicting_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with more than one distinct set of details."""
    return q.conflicting_businesses(_businesses(spark, tables_dir))


CONFLICTING_BUSINESS_ROWS_SQL = """
SELECT trim(business_id) AS business_id, count(*) AS n_rows,
       count(DISTINCT (address, categories)) AS n_versions
FROM businesses GROUP BY 1 HAVING count(DISTINCT (address, categories)) >= 2
"""


def review_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered with differing contents."""
    return q.conflicting_review_ids(_reviews(spark, tables_dir))


REVIEW_ID_CONFLICTS_SQL = """
SELECT review_id, count(*) AS n_rows, count(DISTINCT (user_id, business_id, stars, reviewed_at)) AS n_versions
FROM reviews GROUP BY review_id HAVING count(DISTINCT (user_id, business_id, stars, reviewed_at)) >= 2
"""


def late_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: all rows, rows over two days late, rows of unknown age."""
    return q.late_arrivals_per_day(_reviews(spark, tables_dir), 48)


LATE_REVIEW_COUNTS_SQL = """
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) FILTER (WHERE reviewed_at IS NOT NULL AND received_at > reviewed_at + INTERVAL 48 HOURS) AS n_late,
       count(*) FILTER (WHERE reviewed_at IS NULL) AS n_unknown
FROM reviews GROUP BY 1
"""
