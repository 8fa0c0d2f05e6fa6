"""Helpers for comparing Spark results with DuckDB SQL over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents, where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, query: str) -> list[tuple]:
    return connect(data_dir).execute(query).fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not affect comparisons."""
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, data_dir, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    cursor = connect(data_dir).execute(query)
    columns = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    assert result_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    actual = to_multiset(result_df.collect())
    expected = to_multiset(cursor.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        actual == expected
    ), f"{len(extra)} surplus, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"
