"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write data accept
an output directory, which defaults to a new one under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL wherever the query can
be expressed in SQL. The tests check each query against that reference.
"""
