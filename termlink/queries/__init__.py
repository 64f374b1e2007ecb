"""Predefined jobs over a directory of Parquet tables. Each is a function taking (spark, data_dir).

Run them with ``python -m termlink query NAME``. Jobs that write output use a new store under
``spark.checkpoint.dir``; to retain results, call ``termlink.plans`` with your own ``Store``.

Modules ending in ``_sql`` contain equivalent DuckDB queries, used as reference implementations in tests.
"""
