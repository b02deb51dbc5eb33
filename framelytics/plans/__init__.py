"""Predefined queries over a snapshot: a directory with one Parquet dataset per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is never modified:
queries that write rows use temporary tables in the session's scratch directory. Companion ``*_sql``
modules define the equivalent DuckDB SQL queries, which the tests compare against.
"""
