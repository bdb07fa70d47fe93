"""Runnable jobs: ``job(spark, data_dir)`` reads the input tables and returns its result.

A job that persists tables also takes a ``store``, which defaults to a temporary one. Each module
lists its jobs in ``__all__``. The matching ``*_sql`` module defines equivalent DuckDB reference
queries, which the tests use to verify job output.
"""
