"""Parsers for delivered text lines.

Each parser takes a DataFrame of ``(source_file, line_no, line)`` -- the shape
of a line file, whether it came from a Parquet table of lines or from
:func:`read_line_files` -- and returns a struct-free DataFrame with a
``status`` column: ``'ok'`` for typed rows, ``'skipped'`` for lines the format
ignores silently, or ``'rejected'`` with a ``reason``. :func:`accepted` and
:func:`quarantined` split the result.

Every expression is a built-in Spark expression, so parsing runs inside
whole-stage code generation and partitions with the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrank.functions.text import is_ascii_decimal, is_ascii_integer, java_split, java_trim
from kinrank.session import checkpoint_dir
from kinrank.sources.tables import LINE_FILE


OK, SKIPPED, REJECTED = "ok", "skipped", "rejected"

QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "reason"]


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as ``(source_file, line_no, line)``.

    Files are split into blocks and read in parallel like any text source;
    only ``\n`` ends a line, so a carriage return stays in the line (the
    parsers trim it). Line numbers are 1-based positions within each file:
    each row's position inside its block comes from
    ``monotonically_increasing_id`` (rows of a block are contiguous and in
    order within a task), and each block's offset is the number of lines in
    the earlier blocks of the same file, from a table with one row per block.
    The numbered lines are checkpointed so ids stay fixed between the two uses.
    """
    checkpoint_dir(spark)
    raw = spark.read.option("lineSep", "\n").schema("value string").text(path)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mono"),
        F.col("value").alias("line"),
    ).checkpoint()
    blocks = tagged.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("mono").alias("first_mono"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_path", "block", "first_mono",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = tagged.join(offsets, ["file_path", "block"])
    return numbered.select(
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("source_file"),
        (F.col("offset") + F.col("mono") - F.col("first_mono") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _status(skip: Column, reason: Column) -> tuple[Column, Column]:
    status = F.when(skip, F.lit(SKIPPED)).when(reason.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(OK))
    return status, F.when(~skip, reason)


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Adjacency lines ``user_id<TAB...>friend,friend,...``.

    Split on runs of tabs (trailing empty fields dropped); fewer than two
    fields is skipped; fields after the second are ignored. The id and each
    comma-separated item are Java-trimmed, empty items dropped. A line whose id
    or any item is not an ASCII integer that fits in 64 bits is rejected.
    Friends keep line order, repeats and self-listings.
    """
    fields = java_split(F.col("line"), "\t+")
    uid_text = java_trim(F.get(fields, 0))
    items = F.filter(
        F.transform(F.split(F.get(fields, 1), ",", -1), java_trim),
        lambda x: x != F.lit(""),
    )
    uid = uid_text.try_cast("bigint")
    friends = F.transform(items, lambda x: x.try_cast("bigint"))
    bad_item = F.exists(
        F.transform(items, lambda x: F.struct(x.alias("t"), x.try_cast("bigint").alias("v"))),
        lambda s: ~is_ascii_integer(s["t"]) | s["v"].isNull(),
    )
    skip = F.size(fields) < 2
    reason = (
        F.when(~is_ascii_integer(uid_text) | uid.isNull(), F.lit("user_id is not an integer"))
        .when(bad_item, F.lit("friend id is not an integer"))
    )
    status, reason = _status(skip, reason)
    return lines.select(
        "source_file", "line_no", "line",
        status.alias("status"), reason.alias("reason"),
        uid.alias("user_id"), friends.alias("friends"),
    )


def _colon_fields(line: Column) -> Column:
    return java_split(line, "::")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Review lines ``review_id::user_id::business_id::stars``.

    Split on ``::`` with trailing empty fields dropped; other than exactly four
    fields is skipped. Fields are Java-trimmed. ``stars`` must be an ASCII
    decimal number (sign, fraction, exponent allowed) with a finite value;
    otherwise the line is rejected. Out-of-range ratings are kept.
    """
    fields = _colon_fields(F.col("line"))
    stars_text = java_trim(F.get(fields, 3))
    stars = stars_text.try_cast("double")
    skip = F.size(fields) != 4
    reason = (
        F.when(~is_ascii_decimal(stars_text), F.lit("stars is not a number"))
        .when(stars.isNull() | F.isnan(stars) | (F.abs(stars) == F.lit(float("inf"))),
              F.lit("stars is not a finite number"))
    )
    status, reason = _status(skip, reason)
    return lines.select(
        "source_file", "line_no", "line",
        status.alias("status"), reason.alias("reason"),
        java_trim(F.get(fields, 0)).alias("review_id"),
        java_trim(F.get(fields, 1)).alias("user_id"),
        java_trim(F.get(fields, 2)).alias("business_id"),
        F.when(reason.isNull(), stars).alias("stars"),
    )


def parse_business_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Business lines ``business_id::address::categories``.

    Strict: exactly three fields after the ``::`` split (trailing empty fields
    dropped). Lenient: two or more fields, only id and address are used.
    Fields are Java-trimmed; case, accents and inner spacing stay as delivered.
    Adds ``n_fields`` so callers can count skipped lines by field count.
    """
    fields = _colon_fields(F.col("line"))
    n_fields = F.size(fields)
    skip = (n_fields < 2) if lenient else (n_fields != 3)
    status, reason = _status(skip, F.lit(None).cast("string"))
    cols = [
        "source_file", "line_no", "line",
        status.alias("status"), reason.alias("reason"), n_fields.alias("n_fields"),
        java_trim(F.get(fields, 0)).alias("business_id"),
        java_trim(F.get(fields, 1)).alias("address"),
    ]
    if not lenient:
        cols.append(java_trim(F.get(fields, 2)).alias("categories"))
    return lines.select(*cols)


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    """Rows that parsed, with the requested columns."""
    return parsed.where(F.col("status") == OK).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return parsed.where(F.col("status") == REJECTED).select(*QUARANTINE_COLUMNS)


def load_friend_lines(lines: DataFrame) -> DataFrame:
    return accepted(parse_friend_lines(lines), "source_file", "line_no", "user_id", "friends")


def load_review_lines(lines: DataFrame) -> DataFrame:
    return accepted(
        parse_review_lines(lines),
        "source_file", "line_no", "review_id", "user_id", "business_id", "stars",
    )


def load_business_lines(lines: DataFrame) -> DataFrame:
    return accepted(
        parse_business_lines(lines), "source_file", "line_no", "business_id", "address", "categories"
    )


def load_business_addresses(lines: DataFrame) -> DataFrame:
    return accepted(
        parse_business_lines(lines, lenient=True), "source_file", "line_no", "business_id", "address"
    )


def skipped_by_field_count(parsed_business_lines: DataFrame) -> DataFrame:
    """How many business lines were skipped, per field count."""
    return (
        parsed_business_lines.where(F.col("status") == SKIPPED)
        .groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))
    )


__all__ = [
    "LINE_FILE", "read_line_files", "parse_friend_lines", "parse_review_lines",
    "parse_business_lines", "accepted", "quarantined", "load_friend_lines",
    "load_review_lines", "load_business_lines", "load_business_addresses",
    "skipped_by_field_count",
]
