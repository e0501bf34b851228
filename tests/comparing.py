"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from dinescope.specifications import load_specification

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files, hive_partitioning=False).create_view(path.stem)
    return connection.sql(sql)


def run_specification(folder: str, name: str) -> duckdb.DuckDBPyRelation:
    return run_sql(folder, load_specification(name))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def assert_matches_sql(actual: DataFrame, expected: duckdb.DuckDBPyRelation):
    """Assert that column names, types and rows match the DuckDB result."""
    types = [_SQL_TYPES.get(str(name), str(name).lower()) for name in expected.types]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(actual, expected.fetchall())


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-10, abs=1e-10)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
