"""Column expressions shared by the operators."""

from kinrank.functions.rating import exact_star_sum, half_up_mean, plain_mean
from kinrank.functions.text import (
    drop_trailing_empty,
    is_ascii_decimal,
    is_ascii_integer,
    java_split,
    java_trim,
)
from kinrank.functions.time import utc_date, utc_midnight


__all__ = [
    "exact_star_sum",
    "half_up_mean",
    "plain_mean",
    "drop_trailing_empty",
    "is_ascii_decimal",
    "is_ascii_integer",
    "java_split",
    "java_trim",
    "utc_date",
    "utc_midnight",
]
