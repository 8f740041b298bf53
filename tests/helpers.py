"""Helpers shared by the tests: small tables built in the test, row normalisation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from kinrank.sources.tables import SCHEMAS


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def _key(value):
    if isinstance(value, tuple):
        return (1, tuple(_key(v) for v in value))
    return (0, value is None, value if value is not None else 0)


def rows_of(df_or_rows) -> list[tuple]:
    """Rows as normalised tuples in a stable order (nulls last per field)."""
    rows = df_or_rows.collect() if isinstance(df_or_rows, DataFrame) else df_or_rows
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write small tables as ``<dir>/<name>.parquet`` with their declared schemas; return the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def lines_table(lines: list[str], source_file: str = "part-0.txt") -> list[tuple]:
    return [(source_file, i + 1, line) for i, line in enumerate(lines)]
