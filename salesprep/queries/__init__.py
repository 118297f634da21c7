"""Predefined queries over a directory of point-of-sale (till) tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. The tables in
``data_dir`` are never modified: a query that writes output uses its own store under the
session's checkpoint directory.

The companion ``_sql`` modules define the equivalent queries in DuckDB SQL.
The tests compare the results of the two implementations.
"""
