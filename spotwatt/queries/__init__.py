"""Predefined reports and dry runs, each taking a Spark session and a data directory.

A data directory stores tables as ``<name>.parquet``. Queries never modify it: a query that wraps a write job runs
that job against copies in a new directory under ``spark.checkpoint.dir`` and returns the written output.

Most modules have a companion ``*_sql`` module that computes the same results in plain DuckDB SQL, without the
scalability optimizations. The tests check each query against its reference SQL.
"""
