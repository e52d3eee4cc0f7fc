"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Any additional parameters have defaults. Queries that write tables use a new directory under the session's shared
directory. The ``sql`` directory holds DuckDB SQL versions of most queries, which the tests use as a reference.
"""
