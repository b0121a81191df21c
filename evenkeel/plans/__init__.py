"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan binds an operator or a job to the standard tables and thresholds. Plans that write tables
also take an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``. Each
group of plans has a ``*_sql`` module with reference queries in DuckDB SQL, which the tests use to
compute the expected results.
"""
