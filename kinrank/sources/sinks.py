"""Parquet tables of which a write replaces only the parts that changed.

A table is partitioned by a hash of its key. Spark's dynamic partition
overwrite replaces the partitions that a write has rows for and leaves the
others alone. Rows that mark a deleted key stay in the table, so that a
partition is replaced also when nothing else is left in it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET, DELETED = "bucket", "deleted"


def replace_changed(rows: DataFrame, path: str, key: str, changed: DataFrame, buckets: int = 64) -> None:
    """Write ``rows``, the whole new state of a table, as far as it lies in buckets with a key of ``changed``.

    Keys in ``changed`` without a row are deleted. A table that is missing, or
    lacks a bucket since its first write was interrupted, is written in full.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changed = changed.select(key).distinct()
    gone = changed.join(rows.select(key), key, "left_anti").withColumn(DELETED, F.lit(True))
    state = rows.withColumn(DELETED, F.lit(False)).unionByName(gone, allowMissingColumns=True).withColumn(BUCKET, bucket)
    try:
        present = rows.sparkSession.read.parquet(path).select(BUCKET).distinct().count()
    except AnalysisException:  # there is no table yet
        present = 0
    if present == buckets:
        touched = [r[0] for r in changed.select(bucket).distinct().collect()]  # at most as many as there are buckets
        state = state.where(F.col(BUCKET).isin(touched))
    state.repartition(BUCKET, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that :func:`replace_changed` writes."""
    return spark.read.parquet(path).where(~F.col(DELETED)).drop(BUCKET, DELETED)
