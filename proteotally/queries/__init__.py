"""Predefined queries over a directory of study tables, each called as ``query(spark, data_dir)``.

Queries that write results accept an ``output`` directory, which defaults to a new one in the
shared scratch space. The ``*_sql`` modules compute the same results in plain DuckDB SQL and serve
as independent reference implementations.
"""
