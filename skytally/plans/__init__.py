"""Preconfigured entry points that run each job against a data directory.

Each plan takes `(spark, data_dir)` and returns a DataFrame. Plans that write output use a new
directory under `spark.checkpoint.dir`; call the job directly to choose the destination.
Modules ending in `_sql` hold equivalent DuckDB queries that the tests use as a reference.
"""
