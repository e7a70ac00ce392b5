"""Predefined queries over a directory of tables.

Each takes `(spark, data_dir)` and returns a DataFrame. A query that runs a job creates new sinks under
`spark.checkpoint.dir` and returns the job's output from them. The `..._sql` modules reimplement queries in DuckDB
SQL, as an independent reference to test against.
"""
