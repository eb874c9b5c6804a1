"""End-to-end jobs over a folder of input tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it
needs from ``data_dir`` (``<name>.parquet``), writes what it publishes under the
session's shared folder (``rareclass.workspace``), and returns its result lazily where
it can. Where plain SQL can state a job's result, the SQL sits beside the job as a
constant named after what it computes; the tests run it in DuckDB over the same tables.
"""
