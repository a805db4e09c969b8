"""Helpers for comparing Spark results against DuckDB queries or plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def create_duckdb_views(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return exact_key, [
        f"{value:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(actual, expected, tolerance: float, slack: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=slack)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame,
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
    slack: float = 1e-15,
) -> None:
    """Assert that rows match in any order, comparing floats with relative `tolerance` and absolute `slack`."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance, slack)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, conn: duckdb.DuckDBPyConnection, query: str, **tolerances
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = conn.sql(query)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_rows_equal(actual, expected.fetchall(), **tolerances)
