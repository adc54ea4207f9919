"""Predefined queries: each takes a SparkSession and an input folder and returns a DataFrame.

Queries that write tables use a new folder under ``spark.checkpoint.dir``. The ``.sql`` file next to
each query is a simple DuckDB reference implementation that the tests compare results against.
"""
