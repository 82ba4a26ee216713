"""Jobs: functions that take a SparkSession and a data directory, read tables, apply operators and return a DataFrame.

A job that writes files takes an ``out_dir`` and writes named tables under it, defaulting to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with a DuckDB SQL reference implementation,
and the tests compare the two.
"""
