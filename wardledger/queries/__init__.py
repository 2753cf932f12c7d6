"""Predefined queries over a directory of Parquet tables, each a function of (spark, data_dir).

Amounts are returned as doubles. Queries that write output take an optional `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.

Where a query can be expressed in plain SQL, a constant next to it holds the equivalent DuckDB
statement. The tests compare the two results.
"""
