"""Predefined queries over a directory of input tables. Each is a function that takes ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have an accompanying ``*_SQL`` constant in the DuckDB dialect. It is an
independent, brute-force reference implementation that the tests compare results against; the query never runs it.
"""
