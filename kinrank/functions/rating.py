"""Exact averages of star ratings, rounded half away from zero.

Averaging doubles and rounding afterwards is wrong twice over: the double sum
of 1.2 and 1.9 is 3.0999999999999996, so its rounded mean is 1.5 instead of
1.6; and rounding a decimal average that Spark has already rounded to a
fixed scale can round a second time. Instead the stars are summed exactly as
decimals, and the rounded mean is checked against the exact sum: ``c`` tenths
are right for the sum ``t`` of ``n`` ratings if

    (2 * c - 1) * n / 20 <= |t| < (2 * c + 1) * n / 20
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


# Holds every digit of a double between 1 and 10, and sums of 10^11 ratings of any size below the limit.
_EXACT, _LIMIT = "decimal(26,16)", 1e9


def exact_star_sum(stars: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of ``stars`` in two parts, for :func:`half_up_mean`; of a window if ``over`` is given.

    ``exact`` is a decimal sum. Ratings that no sum of decimals could hold
    (from 10^9 on, infinite ones and NaN) are added up in ``rest`` as doubles.
    """
    fits = F.abs(stars) < _LIMIT  # not so for NaN, which Spark puts above all numbers
    parts = F.sum(F.when(fits, stars).cast(_EXACT)), F.sum(F.when(~fits, stars))
    return F.struct(*((part.over(over) if over else part).alias(name) for part, name in zip(parts, ("exact", "rest"), strict=True)))


def added_star_sums(a: Column, b: Column) -> Column:
    """The sum of two results of :func:`exact_star_sum`."""
    return F.struct(*(F.coalesce(a[part] + b[part], a[part], b[part]).cast(kind).alias(part)
                      for part, kind in (("exact", "decimal(36,16)"), ("rest", "double"))))


def plain_mean(total: Column, count: Column) -> Column:
    """The mean as a double, not rounded further."""
    parts = F.coalesce(total["exact"].cast("double") + total["rest"], total["exact"].cast("double"), total["rest"])
    return parts / count


def half_up_mean(total: Column, count: Column) -> Column:
    """The mean of ``count`` ratings with the sum ``total``, to one decimal, halves away from zero.

    E.g. 4.3 for the ratings 5, 4, 4, 4. With ratings too large for exact sums
    the mean of the doubles is rounded instead; with NaN it is NaN.
    """
    mean = plain_mean(total, count)
    near = F.floor(F.abs(mean) * 10 + 0.5)
    size = F.abs(total["exact"])

    def edge(tenths: Column) -> Column:
        return (tenths * count).cast("decimal(19,0)") * F.lit("0.05").cast("decimal(2,2)")

    right = near - (size < edge(2 * near - 1)).cast("long") + (size >= edge(2 * near + 1)).cast("long")
    return F.when(total["rest"].isNull() & (F.abs(mean) < 1e5), F.signum(mean) * right / 10).otherwise(F.round(mean, 1))
