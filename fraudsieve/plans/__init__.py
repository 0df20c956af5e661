"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that persist data
also accept ``output``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module defines the DuckDB reference queries used to test the corresponding jobs.
"""
