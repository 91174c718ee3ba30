"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains reference DuckDB SQL for
the corresponding query module, which the tests use to compute expected results.
"""
