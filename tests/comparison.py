"""Helpers for comparing a Spark result with expected rows or a DuckDB query."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "TINYINT": "tinyint",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, using Arrow to avoid timestamp conversion."""
    table: pa.Table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance=1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared within ``tolerance``."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for actual_row, expected_row in zip(left, right):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(left)} and {len(right)} rows)"
    extra_rows = (left[len(right) :] or right[len(left) :])[:3]
    assert len(left) == len(
        right
    ), f"{len(left)} rows, expected {len(right)}: {extra_rows}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(df, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return [
            non_float_key,
            [value if isinstance(value, float) else -math.inf for value in row],
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b
