"""Shared pieces of the streaming jobs: sources, triggers and batch-keyed sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


BATCH = "batch_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_of(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder that files land in, or one file).

    A single file is addressed through a glob matching only itself, since
    the stream source watches folders.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint keeps the progress."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``base/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches written under ``base``, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    return reader.parquet(base)


def keep_changes(changes: DataFrame, table: str, checkpoint: str, after: Callable[[SparkSession, int], None] | None = None) -> None:
    """Add the rows that each micro-batch of ``changes`` updates to ``table``, under the batch's id, until caught up.

    :func:`newest` reads the table's current state. ``after`` is called with a
    session and the batch's id once its rows are written.
    """
    write_batch(changes.sparkSession.createDataFrame([], changes.schema), table, -1)  # so that there is a table to read

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if after:
            after(batch.sparkSession, batch_id)

    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(add), checkpoint)


def newest(spark: SparkSession, table: str, *key: str) -> DataFrame:
    """The row of each ``key`` from the last batch that wrote one."""
    rows = read_batches(spark, table)
    rest = [c for c in rows.columns if c not in (*key, BATCH)]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), BATCH).alias("_row")).select(*key, "_row.*")
