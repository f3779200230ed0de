"""Runnable jobs over a folder of landed tables.

Each job is a function ``(spark, tables_dir, **parameters) -> DataFrame`` that
reads the landed Parquet tables under ``tables_dir`` and composes the
library's operators. Where the result can be stated in SQL, the module also
holds that statement as a constant (DuckDB dialect, over views named like
the tables), used by the test-suite as an independent check.
"""
