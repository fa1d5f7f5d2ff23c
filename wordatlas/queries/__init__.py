"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, folder)`` that returns a DataFrame. Queries that write data
use a new directory under ``spark.checkpoint.dir``. Where plain SQL can express the result, a
``*_SQL`` constant next to the query holds the DuckDB reference SQL, and the tests compare the two.
"""
