"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the tables in ``sources.schemas.INPUTS``. Queries that write tables take
an output ``root``, which defaults to a new scratch directory. Each ``*_sql`` module reimplements
the corresponding module's queries in plain DuckDB SQL, as a reference for the tests.
"""
