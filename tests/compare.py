"""Helpers for comparing Spark results with each other and with DuckDB."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Sequence]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _flatten_value(value: object) -> list:
    if isinstance(value, (list, tuple)):
        return [
            len(value),
            *(item for element in value for item in _flatten_value(element)),
        ]
    return ["NaN" if isinstance(value, float) and math.isnan(value) else value]


def _sort_key(row: list) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(_flatten_value, rows_of(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row[1:]} != {expected_row[1:]}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for ``sql`` on the ``data_dir`` tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            frame.columns == expected.columns
        ), f"{frame.columns} != {expected.columns}"
        assert_same_rows(frame, expected.fetchall())
