"""Days, months and cut-offs are UTC, whatever time zone the session has."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from kinrank.functions.time import utc_date, utc_midnight
from kinrank.plans import estimate_jobs, quality_jobs, rating_jobs


@pytest.fixture(params=["America/Los_Angeles", "Asia/Tokyo"])
def other_zone(request, spark):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_of_a_moment(spark, other_zone):
    times = [datetime(2024, 3, 1, 0, 0, tzinfo=timezone.utc), datetime(2024, 2, 29, 23, 59, 59, 999999, timezone.utc),
             datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc), None]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(utc_date(F.col("t")).alias("d")).collect()
    assert [r["d"] for r in rows] == [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31), None]
    assert spark.range(1).select(F.unix_micros(utc_midnight(F.lit(date(1970, 1, 3))))).first()[0] == 2 * 86_400_000_000


@pytest.mark.parametrize("job", [
    quality_jobs.late_review_counts, rating_jobs.monthly_business_rating_trend, rating_jobs.rolling_90_day_business_average,
    rating_jobs.review_counts_by_area_month, estimate_jobs.rating_prediction,
])
def test_jobs_give_the_same_rows_in_any_zone(spark, small_tables, job):
    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(str, job(spark, small_tables).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
