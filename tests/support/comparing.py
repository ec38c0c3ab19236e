"""Helpers for comparing results with expected rows or DuckDB queries, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the input tables and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the input tables and return its rows."""
    return run_sql(sql, data_dir)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, with a tolerance for floats."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows(df, rows)


def _sort_key(row: Sequence) -> tuple[str, str]:
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [
        round(value, 7) + 0.0 if isinstance(value, float) else None for value in row
    ]
    return repr(exact), repr(rounded)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
