"""Compare DataFrames with DuckDB query results over the same files."""

import inspect
import math
from pathlib import Path

import duckdb

from pairmargin import queries


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(columns: list[str], rows: list, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


def statement_of(name: str) -> str | None:
    """Return the reference SQL defined in a built-in job's module, if any."""
    return getattr(
        inspect.getmodule(queries.get_jobs_by_name()[name]), f"{name.upper()}_SQL", None
    )
