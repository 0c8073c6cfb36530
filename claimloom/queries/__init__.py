"""Predefined queries over a directory of extracts. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL have an equivalent DuckDB statement, and the tests compare the two results.
"""
