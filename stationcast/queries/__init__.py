"""Predefined reports and jobs over a directory of the standard tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that persist
output write it to a new directory under `spark.checkpoint.dir`. Each `*_sql` module defines the
DuckDB reference SQL for the corresponding query module; the tests compare their results.
"""
