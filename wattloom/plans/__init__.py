"""Predefined queries. Each takes `(spark, data_dir)`, where `data_dir` holds the market's Parquet tables.

Queries that can be expressed in SQL have a matching `*_SQL` constant: a minimal DuckDB reference
implementation that the tests compare the query's result against.
"""
