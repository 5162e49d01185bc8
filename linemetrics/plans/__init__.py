"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries only connect readers to operators and jobs. Queries that write use a new store in the
session's shared directory and never modify their input. Each module has a ``<module>_sql``
counterpart with an independent DuckDB SQL implementation that the tests use as a reference.
"""
