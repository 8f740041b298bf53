"""Friend changes that the other user answers with the same step, as both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators.changes import timely_changes, with_mirror
from kinrank.sources.tables import FRIEND_CHANGES
from kinrank.streaming.common import read_batches, run_until_caught_up, stream_of, write_batch


def mirrored_changes_stream(spark: SparkSession, source: str, settled: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Append each timely friend change to ``settled`` once, when no answer to it can still come.

    The stream is joined with itself. Changes arrive in the order of
    ``received_at`` and those received over 48 hours late are ignored, so with a
    watermark a little longer than that none is dropped for another reason, and
    the state holds no more than the changes of the last 32 days.
    """
    def changes() -> DataFrame:
        return timely_changes(stream_of(spark, source, FRIEND_CHANGES, max_files_per_trigger)).withWatermark("changed_at", "48 hours 1 second")

    outcome = with_mirror(changes(), changes())
    run_until_caught_up(outcome.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, settled, batch_id)), checkpoint)


def mirrored_changes(spark: SparkSession, changes: DataFrame, settled: str) -> DataFrame:
    """The settled changes, and those made since with the answers they have so far.

    Changes are settled in the order in which they were made, so only ``changes``
    after the last settled one are looked at.
    """
    done = read_batches(spark, settled).drop("batch_id")
    last = done.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    recent = timely_changes(changes if last is None else changes.where(F.col("changed_at") > F.timestamp_micros(F.lit(last))))
    return done.unionByName(with_mirror(recent, recent))
