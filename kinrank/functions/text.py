"""Text expressions for delivered line files.

Delivered files were produced for (and by) Java programs, so the parsing rules
follow Java's ``String.trim`` and ``String.split`` rather than Spark's own
``trim`` and ``split``:

* ``trim`` removes every character up to U+0020 (tabs and carriage returns
  included), not only spaces.
* ``split`` drops trailing empty fields, so ``a::b::`` has two fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters Java's String.trim removes from both ends: U+0000 through U+0020.
_JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"

# An ASCII integer with an optional minus sign.
_ASCII_INTEGER = r"^-?[0-9]+$"

# An ASCII decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.
_ASCII_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def java_trim(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends, as Java's ``trim`` does."""
    return F.regexp_replace(col, _JAVA_TRIM_PATTERN, "")


def drop_trailing_empty(parts: Column) -> Column:
    """Drop the empty strings at the end of an array, as Java's ``split`` does."""
    keep = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0)))
    )
    return F.slice(parts, F.lit(1), F.coalesce(keep, F.lit(0)))


def java_split(col: Column, pattern: str) -> Column:
    """Split on a regular expression and drop trailing empty fields."""
    return drop_trailing_empty(F.split(col, pattern, -1))


def is_ascii_integer(col: Column) -> Column:
    return col.rlike(_ASCII_INTEGER)


def is_ascii_decimal(col: Column) -> Column:
    return col.rlike(_ASCII_DECIMAL)
