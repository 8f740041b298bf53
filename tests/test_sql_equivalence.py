"""Every job that has a SQL statement beside it must return what DuckDB returns for that SQL."""

import glob
import os

import duckdb
import importlib
import pytest

from tests.helpers import rows_of


BATCH_MODULES = ["kinrank.plans.friend_jobs", "kinrank.plans.rating_jobs", "kinrank.plans.text_jobs",
                 "kinrank.plans.quality_jobs", "kinrank.plans.change_jobs", "kinrank.plans.graph_jobs", "kinrank.plans.review_jobs",
                 "kinrank.plans.publishing_jobs"]
STREAM_MODULES = ["kinrank.plans.stream_jobs"]


def jobs_with_sql(modules):
    out = []
    for name in modules:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            job = attr[:-4].lower()
            if attr.endswith("_SQL") and callable(getattr(module, job, None)):
                out.append(pytest.param(module, job, getattr(module, attr), id=job))
    return out


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def check(spark, tables_dir, module, job, sql):
    df = getattr(module, job)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns
    assert rows_of(df) == rows_of(expected)


@pytest.mark.parametrize("module, job, sql", jobs_with_sql(BATCH_MODULES))
def test_batch_job_matches_sql_on_odd_tables(spark, odd_tables, module, job, sql):
    check(spark, odd_tables, module, job, sql)


@pytest.mark.parametrize("module, job, sql", jobs_with_sql(STREAM_MODULES))
def test_stream_job_matches_sql(spark, small_tables, module, job, sql):
    check(spark, small_tables, module, job, sql)
