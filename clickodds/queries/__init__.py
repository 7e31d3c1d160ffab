"""Predefined queries, each running one job with default settings on a directory of Parquet tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that persist output write
to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent
DuckDB SQL, which the tests use as a reference.
"""
