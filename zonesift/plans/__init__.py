"""Batch jobs, with one module per subject area.

Functions that take ``(spark, data_dir)`` are named queries. They read their input tables from ``data_dir``, each stored
as ``NAME.parquet``. Every job module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
