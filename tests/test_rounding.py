import math

import pytest
from pyspark.sql import functions as F

from kinrank.functions.rating import exact_star_sum, half_up_mean


@pytest.mark.parametrize("stars, expected", [
    ([5, 4, 4, 4], 4.3),          # a half rounds away from zero, not to even
    ([1.2, 1.9], 1.6),            # the double sum would give 3.0999... and 1.5
    ([1.5, 2], 1.8),
    ([4.25], 4.3),
    ([-1, -2], -1.5),             # negative means round away from zero too
    ([0.5, 0.0], 0.3),
    ([5.0] * 4504 + [4.0] * 5505, 4.4),   # 4.44999... must not round twice
    ([45.0, 1.0], 23.0),
    ([4.2499999, 4.2499999], 4.2),
    ([4.249999999999999, 4.25], 4.2),
    ([1e20], 1e20),
    ([123456789.05], 123456789.1),
    ([float("inf"), 3.0], float("inf")),
])
def test_half_up_mean(spark, stars, expected):
    df = spark.createDataFrame([(float(s),) for s in stars], "stars double")
    out = df.agg(exact_star_sum(F.col("stars")).alias("t"), F.count(F.lit(1)).alias("n")).select(
        half_up_mean(F.col("t"), F.col("n")).alias("avg")).first()["avg"]
    assert out == expected


def test_a_rating_that_is_no_number_shows_in_the_mean(spark):
    df = spark.createDataFrame([(float("nan"),), (4.0,)], "stars double")
    assert math.isnan(df.agg(half_up_mean(exact_star_sum(F.col("stars")), F.count(F.lit(1)))).first()[0])
