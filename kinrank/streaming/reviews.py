"""Streaming jobs over arriving reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.functions.rating import exact_star_sum, half_up_mean
from kinrank.functions.time import DAY_MICROS, utc_date
from kinrank.operators import ratings as rt
from kinrank.operators.quality import REVIEW_COLUMNS, micros
from kinrank.session import materialize
from kinrank.sources import text_lines as tl
from kinrank.sources.tables import LINE_FILE, REVIEWS
from kinrank.streaming.common import (
    keep_changes,
    newest,
    read_batches,
    run_until_caught_up,
    stream_of,
    write_batch,
)


def _running_sums(reviews: DataFrame, key) -> DataFrame:
    """Streaming exact sums and counts of stars per key (kept in the state store)."""
    return reviews.groupBy(key).agg(
        exact_star_sum(F.col("stars")).alias("_total"), F.count(F.lit(1)).alias("_n"))


def _averages(sums: DataFrame, key: str) -> DataFrame:
    return sums.select(key, half_up_mean(F.col("_total"), F.col("_n")).alias("avg_stars"), F.col("_n").alias("n_reviews"))


def business_average_ratings_stream(spark: SparkSession, source: str, results: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    """Keep every business's exact rounded average current as review files arrive.

    Each micro-batch adds the averages it changed to the table ``results``, of
    which :func:`current_business_averages` reads the newest.
    """
    r = stream_of(spark, source, REVIEWS, max_files_per_trigger)
    counted = r.select(F.trim("business_id").alias("business_id"), "stars").where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    keep_changes(_averages(_running_sums(counted, "business_id"), "business_id"), results, checkpoint)


def current_business_averages(spark: SparkSession, results: str, min_reviews: int = 2) -> DataFrame:
    return newest(spark, results, "business_id").where(F.col("n_reviews") >= min_reviews).select("business_id", "avg_stars", "n_reviews")


def user_ratings_in_area_stream(spark: SparkSession, source: str, businesses: DataFrame, results: str,
                                checkpoint: str, area: str = rt.AREA,
                                max_files_per_trigger: int | None = None) -> None:
    """Keep each user's area average current: a stream-static semi-join, then running sums."""
    r = stream_of(spark, source, REVIEWS, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("stars").isNotNull())
    # The business table is fixed for the stream: its matching ids are computed once and kept.
    kept = rt.reviews_of_businesses(r, materialize(rt.area_business_ids(businesses, area)))
    keep_changes(_averages(_running_sums(kept, "user_id"), "user_id"), results, checkpoint)


def current_user_ratings(spark: SparkSession, results: str) -> DataFrame:
    return newest(spark, results, "user_id").select("user_id", "avg_stars")


def _first_version() -> Column:
    """Aggregate: the row received first; of several, that with most stars, then by the other columns, nulls last."""
    order = [F.col("received_at"), F.col("stars").isNull(), -F.col("stars")]
    for c in ("user_id", "business_id", "reviewed_at"):
        order += [F.col(c).isNull(), F.col(c)]
    return F.min_by(F.struct(*(c for c in REVIEW_COLUMNS if c != "review_id")), F.struct(*(c.alias(f"c{i}") for i, c in enumerate(order))))


def dedupe_reviews_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Pass each review on once, as it first arrived; later copies and edits are dropped.

    The first version of every review id is kept in the state store. Reviews come
    in the order of ``received_at``, but rows with the same time may be spread
    over files and batches, so those of the latest time wait under ``sink/held``
    until a later one arrives. A batch passes on the reviews whose first time lies
    between the latest time before it, which ``sink/times`` holds, and its own.
    """
    base = sink.rstrip("/")
    firsts = stream_of(spark, source, REVIEWS, max_files_per_trigger).groupBy("review_id").agg(
        _first_version().alias("row"), F.max(micros("received_at")).alias("latest"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        session, before = batch.sparkSession, None
        latest = batch.agg(F.max("latest")).first()[0]
        rows = batch.select("review_id", "row.*")
        if batch_id:
            before = session.read.parquet(f"{base}/times/batch_id={batch_id - 1}").first()[0]
            latest = max((t for t in (before, latest) if t is not None), default=None)
            held = session.read.schema(REVIEWS).parquet(f"{base}/held/batch_id={batch_id - 1}")
            rows = rows.where(micros("received_at") >= F.lit(before)) if before is not None else rows
            rows = rows.unionByName(held).groupBy("review_id").agg(_first_version().alias("row")).select("review_id", "row.*")
        waits = micros("received_at") >= F.lit(latest)
        write_batch(rows.where(~waits).select(*REVIEW_COLUMNS), f"{base}/passed", batch_id)
        write_batch(rows.where(waits).select(*REVIEW_COLUMNS), f"{base}/held", batch_id)
        write_batch(session.createDataFrame([(latest,)], "latest long"), f"{base}/times", batch_id)

    run_until_caught_up(firsts.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def first_versions(spark: SparkSession, sink: str) -> DataFrame:
    """Every review as first received: those passed on, and those of the last batch that still wait."""
    base = sink.rstrip("/")
    last = read_batches(spark, f"{base}/times").agg(F.max("batch_id")).first()[0]
    return read_batches(spark, f"{base}/passed", REVIEWS).drop("batch_id").unionByName(
        spark.read.schema(REVIEWS).parquet(f"{base}/held/batch_id={last}"))


def daily_review_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                               max_delay_hours: int = 48, max_files_per_trigger: int | None = None) -> None:
    """Count reviews per writing day, dropping rows received over ``max_delay_hours`` late.

    Running totals per day are streaming state; each batch adds the days it
    changed to the table ``out/totals``. Reviews arrive in arrival order, so once
    arrivals pass a day's end by ``max_delay_hours`` no counted row for that day
    can still come: the day is final and is appended to ``out/final``, exactly
    once, under the batch's id.
    """
    r, base = stream_of(spark, source, REVIEWS, max_files_per_trigger), out.rstrip("/")
    delay = micros("received_at") - micros("reviewed_at")
    counted = F.coalesce(delay <= max_delay_hours * 3_600_000_000, F.lit(False))
    # A review without a writing time counts for no day, but tells how far arrivals have come.
    day = utc_date(F.coalesce("reviewed_at", "received_at"))
    totals = r.groupBy(day.alias("review_date")).agg(
        F.count(F.when(counted, 1)).alias("n_reviews"), F.count(F.when(counted, F.col("stars"))).alias("n_stars_known"),
        F.max(micros("received_at")).alias("latest"))

    def finish(session: SparkSession, batch_id: int) -> None:
        days = newest(session, f"{base}/totals", "review_date")
        end = (F.unix_date("review_date").cast("long") + 1) * DAY_MICROS + max_delay_hours * 3_600_000_000
        final = days.where((F.col("n_reviews") > 0) & (end <= F.lit(days.agg(F.max("latest")).first()[0]))).drop("latest")
        if batch_id:
            earlier = read_batches(session, f"{base}/final").where(F.col("batch_id") < batch_id)
            final = final.join(earlier.select("review_date"), "review_date", "left_anti")
        write_batch(final, f"{base}/final", batch_id)

    keep_changes(totals, f"{base}/totals", checkpoint, finish)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts per writing day over everything consumed so far, final or not."""
    return newest(spark, f"{out.rstrip('/')}/totals", "review_date").where("n_reviews > 0").drop("latest")


def finalized_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Only the days already finalized."""
    return read_batches(spark, f"{out.rstrip('/')}/final").drop("batch_id")


def load_review_lines_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Parse line files as they land: accepted reviews to ``out/reviews``, rejects to ``out/quarantine``."""
    lines = stream_of(spark, source, LINE_FILE, max_files_per_trigger)
    base = out.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = tl.parse_review_lines(batch).persist()
        write_batch(tl.accepted(parsed, "source_file", "line_no", "review_id", "user_id", "business_id", "stars"),
                    f"{base}/reviews", batch_id)
        write_batch(tl.quarantined(parsed), f"{base}/quarantine", batch_id)
        parsed.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(per_batch), checkpoint)
