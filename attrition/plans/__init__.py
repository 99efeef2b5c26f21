"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Any data a query writes goes to a new directory under `spark.checkpoint.dir`. The `sql` directory holds
DuckDB reference implementations of many of the queries, which the tests compare against.
"""
