"""Shared helpers: Arrow-batched work on whole texts, collision-free names, bounded pair cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20
#: Documents are long rows: this many, not the usual 10,000, go to Python at a time.
BATCH_ROWS = 1_000

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` without arguments splits at exactly these bytes.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def column(name: str) -> Column:
    """The column called exactly ``name``, also when it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_hash(df: DataFrame, *more: Column) -> Column:
    """A hash of ``more`` and all columns of ``df``; what cannot be hashed itself, such as a map at any depth, is hashed as JSON."""
    return F.xxhash64(*more, *(F.to_json(F.struct(column(c))) if "map<" in kind or "variant" in kind else column(c) for c, kind in df.dtypes))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    The optimizer may put a column's expression in place of each reference, also
    inside functions that run for every element of an array.
    """
    return F.transform(F.array(value), use)[0]


def slices(lengths: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ``(start, end)`` row ranges of at most ``limit`` bytes each, or of one longer row."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns called c0, c1 and so on, since Arrow functions accept no dots in names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def map_texts(docs: DataFrame, text_col: str, keep: list[str], fields: str,
              compute: Callable[[], Callable[[list[bytes | None]], list]]) -> DataFrame:
    """The ``keep`` columns of each row, plus ``fields`` computed from the whole text of the row.

    ``compute`` is called once per task and returns the function that turns a
    list of UTF-8 texts (None for null) into one list or array per field. Texts
    are handed over in slices of about ``SLICE_BYTES``, so memory does not
    follow the size of an Arrow batch. ``fields`` must not clash with ``keep``.
    The session's Arrow batches are limited to ``BATCH_ROWS`` rows from here on.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    columns = list(dict.fromkeys([*keep, text_col]))
    source = numbered(docs.select(*(column(c).cast("string").alias(c) if c == text_col else column(c) for c in columns)))
    added = _parse_datatype_string(fields)
    schema = StructType([StructField(c, f.dataType) for c, f in zip(keep, source.schema, strict=False)] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added]
    at, kept, names = columns.index(text_col), len(keep), [*keep, *added.names]

    def run(batches):
        function = compute()
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            for start, end in slices(_lengths(texts)):
                rows = batch.slice(start, end - start)
                found = function(texts.slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:kept], *(pa.array(x, kind) for x, kind in zip(found, types, strict=True))], names=names)

    return source.mapInArrow(run, schema)


def _lengths(texts: pa.Array) -> list[int]:
    return pc.fill_null(pc.binary_length(texts), 0).to_pylist()


def meeting_cells(rows: DataFrame, keys: list[str], row_id: Column, limit: int) -> DataFrame:
    """``rows`` with columns ``i, j, side``: each row once per cell of its group in which it meets others.

    Groups of up to ``limit`` rows have the single cell (0, 0). A larger group
    is dealt by hash into parts of about ``limit`` rows, and each two parts meet
    in a cell of their own, so that every pair of rows meets and no task ever
    holds more than two parts. ``side`` is the row's own part.
    """
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
             .select(*keys, F.ceil(F.col("n") / F.lit(limit)).cast("int").alias("parts"))).checkpoint()
    if large.isEmpty():
        return rows.select("*", *(F.lit(0).alias(c) for c in ("i", "j", "side")))
    # There is at most one large group per ``limit`` rows.
    dealt = rows.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "side", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *rows.columns, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side")
