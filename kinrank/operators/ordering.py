"""Numbering all rows of a table in one order, without passing them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.session import checkpoint_dir


def numbered_in_order(rows: DataFrame, order: list[Column], number: str) -> DataFrame:
    """``rows`` with a column ``number``: 1, 2, 3 and so on in ``order``, without gaps.

    A range-partitioned sort is checkpointed, so that every row keeps its
    partition. A row's place within it comes from ``monotonically_increasing_id``
    (which has the partition in its high bits), and each partition's offset is a
    running sum over one row per partition.
    """
    checkpoint_dir(rows.sparkSession)
    tagged = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_place") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *(tagged[c] for c in rows.columns), (F.col("_offset") + local + 1).cast("bigint").alias(number))
