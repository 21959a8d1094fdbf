"""Runnable jobs: each reads the tables in a folder, runs the operators and
returns (and where it says so, writes) its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that write put their tables under the session's
shared checkpoint folder (see :mod:`roadwatch.config`).
"""
