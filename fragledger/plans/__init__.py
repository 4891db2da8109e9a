"""Ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables write them to ``output``, or to a new scratch directory if none is given.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL to cross-check the results.
"""
