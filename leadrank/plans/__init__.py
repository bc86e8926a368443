"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output take an
``out_dir``, which defaults to a temporary folder scoped to the application.
The ``*_sql`` modules hold DuckDB reference queries that independently verify the jobs' results.
"""
