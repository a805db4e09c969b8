"""Predefined jobs with standard settings. Each takes a SparkSession and a `SourceTables` directory and returns a DataFrame.

Jobs that write data take an optional `output` directory, which defaults to a new one under `spark.checkpoint.dir`.
Where a result can be expressed in SQL, `sql/` holds an independent DuckDB reference implementation used by the tests.
"""
