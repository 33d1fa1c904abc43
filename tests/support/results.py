"""Helpers for comparing query results regardless of row order and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lockstep.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if name in sql:
            connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within an absolute or relative ``tolerance``."""
    columns = (column.to_pylist() for column in actual_df.toArrow().columns)
    actual = sorted(zip(*columns), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or _values_match(
            left, right, tolerance
        ), f"{left} instead of {right}"


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error does not affect which rows are paired."""
    exact_values = [
        "" if isinstance(value, float | None) else repr(value)
        for value in map(_tuple_to_list, row)
    ]
    return exact_values, [
        _float_sort_key(value) for value in row if isinstance(value, float | None)
    ]


def _tuple_to_list(value: object) -> object:
    return list(value) if isinstance(value, tuple) else value


def _float_sort_key(value: float | None) -> tuple:
    return (0, 0.0) if value is None else (2, 0.0) if math.isnan(value) else (1, value)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
