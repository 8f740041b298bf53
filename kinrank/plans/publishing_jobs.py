"""The business page table: raw deliveries in, checked reviews and published ratings out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators.changes import apply_business_updates
from kinrank.operators.quality import check_reviews, one_version_per_review
from kinrank.operators.ratings import business_averages
from kinrank.session import checkpoint_dir, scratch_path
from kinrank.sources.tables import read_table

#: Views of the latest run and the folder that each one reads.
VIEWS = {"clean_reviews": "clean", "quarantined_reviews": "quarantine", "business_pages": "pages"}


def business_pages(current: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Every current business row with its number of reviews, and their rounded mean from two reviews on."""
    rated = business_averages(clean_reviews, min_reviews=1)
    return current.join(rated, "business_id", "left").select(
        "business_id", "address", "categories", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        F.when(F.col("n_reviews") >= 2, F.col("avg_stars")).alias("avg_stars"))


def write_business_pages(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``clean`` and ``quarantine`` reviews and the ``pages`` built from the clean ones, then publish them.

    ``out_dir`` must be a new folder for each run. Only when all three tables are
    complete do the views in ``VIEWS`` turn from the previous run's folder to
    this one, so readers never see half a table, and a run that was stopped is
    simply started again with another folder.
    """
    checkpoint_dir(spark)
    out_dir = out_dir.rstrip("/")
    current = apply_business_updates(
        read_table(spark, tables_dir, "businesses"), read_table(spark, tables_dir, "business_updates")).checkpoint()
    checked = check_reviews(one_version_per_review(read_table(spark, tables_dir, "reviews")), current).checkpoint()
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out_dir}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    business_pages(current, spark.read.parquet(f"{out_dir}/clean")).write.mode("errorifexists").parquet(f"{out_dir}/pages")
    for view, folder in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{out_dir}/{folder}`")


def publish_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the business page table from reviews, businesses and updates, and return it."""
    write_business_pages(spark, tables_dir, scratch_path(spark, "pages"))
    return spark.table("business_pages")


PUBLISH_BUSINESS_RATINGS_SQL = """
WITH base AS (SELECT DISTINCT trim(business_id) AS business_id, address, categories FROM businesses),
u AS (SELECT trim(business_id) AS business_id,
             arg_max((op, address, categories), (updated_at, update_id)) AS x FROM business_updates GROUP BY 1),
cur AS (SELECT * FROM base WHERE business_id NOT IN (SELECT business_id FROM u)
        UNION ALL SELECT business_id, x[2], x[3] FROM u WHERE x[1] = 'upsert'),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, stars DESC NULLS LAST,
         user_id ASC NULLS LAST, business_id ASC NULLS LAST, reviewed_at ASC NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
rated AS (SELECT trim(business_id) AS business_id, count(*) AS n, sum(stars::DECIMAL(20, 10)) AS total FROM latest
          WHERE trim(business_id) <> '' AND trim(user_id) <> '' AND stars BETWEEN 1 AND 5 AND reviewed_at IS NOT NULL GROUP BY 1)
SELECT cur.business_id, address, categories, coalesce(n, 0) AS n_reviews,
       CASE WHEN n >= 2 THEN floor(total * 10 / n + 0.5) / 10 END AS avg_stars
FROM cur LEFT JOIN rated ON rated.business_id = cur.business_id
"""
