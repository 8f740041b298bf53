"""Declared schemas of the input tables and a reader that enforces them.

Tables are Parquet folders or files named ``<tables_dir>/<name>.parquet``.
Declaring the schema (rather than inferring it) keeps the scan's read schema
fixed and lets Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
])

LINE_FILE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PAIR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_a", T.LongType()),
    T.StructField("user_b", T.LongType()),
])

FRIEND_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

BUSINESS_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "friend_lists": FRIEND_LISTS,
    "friend_lines": LINE_FILE,
    "pair_requests": PAIR_REQUESTS,
    "friend_changes": FRIEND_CHANGES,
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "business_updates": BUSINESS_UPDATES,
    "review_lines": LINE_FILE,
    "business_lines": LINE_FILE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
