"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in the DuckDB
dialect. The tests compare each query's output against this reference SQL.
"""
