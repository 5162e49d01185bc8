"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` and return one dictionary per row."""
    return run_sql(data_dir, sql).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as one dictionary per row, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floats use a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col))
                if not a.equals(b)
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` equals the result of ``sql`` over the tables in ``data_dir``."""
    assert_same_tables(df.toArrow(), run_sql(data_dir, sql))
