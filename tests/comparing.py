"""Helpers for comparing a DataFrame with a DuckDB query result or explicit expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(table_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `table_dir`."""
    connection = duckdb.connect()
    for path in Path(table_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # OFFSET 0 prevents predicate pushdown, since Parquet statistics don't account for NaN.
        connection.execute(
            f"create view {path.stem} as from read_parquet('{files}') offset 0"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for ours, theirs in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, ours, theirs)) and len(ours) == len(
            theirs
        ), f"{ours} != {theirs}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, table_dir: Path | str, query: str) -> None:
    with connect_duckdb(table_dir) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows_equal(df, expected.fetchall())


def _to_naive_utc(value: object) -> object:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: Sequence) -> tuple:
    """Sort by exactly compared values first, so floating-point error doesn't reorder rows."""
    exact_values = [repr(value) if not _is_finite_float(value) else "" for value in row]
    return exact_values, [round(value, 7) for value in row if _is_finite_float(value)]


def _is_finite_float(value: object) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _values_equal(ours: object, theirs: object) -> bool:
    if _is_finite_float(ours) and _is_finite_float(theirs):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-8)
    return repr(ours) == repr(theirs)
