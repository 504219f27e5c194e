"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

Jobs that publish tables also take ``out_dir``. If it is omitted, they write to a new directory
under the session's scratch directory.

Each job module has a companion ``_sql`` module of DuckDB reference queries that define its
expected results. They are written for clarity rather than performance and run only in tests.
"""
