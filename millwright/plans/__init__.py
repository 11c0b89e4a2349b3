"""Predefined queries over a directory of plant tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new working
directory and return the output written there. The ``*_sql`` modules provide equivalent DuckDB
SQL, which the tests use as a reference implementation.
"""
