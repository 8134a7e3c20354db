"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Keyword arguments override a query's defaults. Queries that persist tables write them to `folder`, or to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules provide equivalent DuckDB queries for the tests.
"""
