"""Predefined queries over a directory containing the service's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir``; to set the output location, pass ``folder`` or call
the underlying job. Each module has a companion ``*_sql`` module with equivalent queries in plain
DuckDB SQL.
"""
