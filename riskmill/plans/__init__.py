"""Named queries over a directory of the lender's Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any artifacts, such as fitted models or
reports, are written to a new directory under ``spark.checkpoint.dir``; to choose the output
paths, call the underlying job directly.

Each module's companion ``<module>_sql.py`` defines the expected results in plain DuckDB SQL, as
an independent reference implementation for the tests.
"""
