"""Complete jobs: functions of ``(spark, tables_dir)`` returning DataFrames.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that also write text results have ``write_*`` companions taking an
output folder. SQL constants beside a job state the same result in plain SQL
over the input tables (registered as views under their table names); tests
run them in DuckDB and compare.
"""
