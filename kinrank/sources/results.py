"""The saved result format: headerless, tab-separated text lines.

* pair results: ``a,b<TAB>value`` where value is a comma-joined id list or a
  count; the tab stays when the list is empty.
* keyed results: ``key<TAB>field<TAB>...`` with doubles printed by Spark's
  cast (``5.0``).

Writers refuse an existing output folder rather than replace it.

Writers sort the lines by their key compared as text before writing, so the
files read in key order; readers declare the text schema and type the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_key(user_a: Column, user_b: Column) -> Column:
    """The text key ``a,b`` of an ordered pair."""
    return F.concat_ws(",", user_a.cast("string"), user_b.cast("string"))


def id_list_text(ids: Column) -> Column:
    """Comma-joined ids; a missing list is written as an empty one."""
    return F.array_join(F.coalesce(ids, F.array().cast("array<bigint>")), ",")


def pair_list_lines(df: DataFrame, list_col: str = "mutual_friends") -> DataFrame:
    """``(user_a, user_b, <list>)`` -> ``(key, line)`` with ``line = 'a,b<TAB>ids'``."""
    key = pair_key(F.col("user_a"), F.col("user_b"))
    return df.select(key.alias("key"), F.concat(key, F.lit("\t"), id_list_text(F.col(list_col))).alias("line"))


def keyed_lines(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    """``key<TAB>v1<TAB>v2...``; a null value is written as an empty field."""
    fields = [F.col(key_col).cast("string")] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in value_cols]
    return df.select(F.col(key_col).cast("string").alias("key"), F.concat_ws("\t", *fields).alias("line"))


def write_lines(lines: DataFrame, path: str, order: Column | str | None = "key") -> None:
    """Write ``line`` as text files into the new folder ``path``, sorted by ``order``.

    The sort is a range-partitioned global sort, so part files are in order
    and no single task holds the whole result. An existing ``path`` is an
    error, never replaced: each run writes to a folder of its own.
    """
    if order is not None:
        lines = lines.orderBy(order)
    lines.select("line").write.mode("errorifexists").text(path)


def write_ranked_lines(lines: DataFrame, path: str, order: list[Column]) -> None:
    """Write a small ranked result (top-k) in the given order as one file."""
    lines.orderBy(*order).coalesce(1).select("line").write.mode("errorifexists").text(path)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string").text(path)


def read_pair_lists(spark: SparkSession, path: str, list_col: str = "mutual_friends") -> DataFrame:
    """Read ``a,b<TAB>ids`` lines back into ``(user_a, user_b, <list> array<bigint>)``.

    A missing or empty list becomes an empty array, never null.
    """
    fields = F.split(F.col("value"), "\t", 2)
    key = F.split(F.get(fields, 0), ",", -1)
    items = F.filter(F.split(F.coalesce(F.get(fields, 1), F.lit("")), ",", -1), lambda x: x != F.lit(""))
    return _read_text(spark, path).select(
        F.get(key, 0).cast("bigint").alias("user_a"),
        F.get(key, 1).cast("bigint").alias("user_b"),
        F.transform(items, lambda x: x.cast("bigint")).alias(list_col),
    )


def read_keyed_values(spark: SparkSession, path: str, key_col: str, value_col: str) -> DataFrame:
    """Read ``key<TAB>double`` lines; lines without exactly two fields are dropped."""
    fields = F.split(F.col("value"), "\t", -1)
    return (
        _read_text(spark, path)
        .where(F.size(fields) == 2)
        .select(F.get(fields, 0).alias(key_col), F.get(fields, 1).cast("double").alias(value_col))
    )
