"""Calendar dates in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(time: Column) -> Column:
    """The UTC day of a timestamp."""
    micros = F.unix_micros(time.cast("timestamp"))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The timestamp at which a day begins in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS)
