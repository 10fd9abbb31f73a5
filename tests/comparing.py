"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with every table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_as_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows (in any order) match DuckDB's. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert_same_rows(actual_df, expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order: doubles to nine digits, all other values exactly."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for got, wanted in zip(unexpected, missing):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
