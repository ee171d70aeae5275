"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import FEED_SCHEMAS


def run_sql(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the feeds in ``source_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in FEED_SCHEMAS:
            if (path := Path(source_dir, f"{name}.parquet")).exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Floats are compared within a tolerance, other values exactly."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{tuple(actual_row)}\n!=\n{tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that ``result`` matches the reference query's columns and rows, and return the number of rows compared."""
    expected_columns, expected_rows = run_sql(sql, source_dir)
    assert result.columns == expected_columns, f"{result.columns} != {expected_columns}"
    assert_same_rows(result.collect(), expected_rows)
    return len(expected_rows)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _order(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error doesn't determine row order."""
    exact_values = [
        f"{v:.12f}" if isinstance(v, (int, Decimal)) else repr(v)
        for v in row
        if not isinstance(v, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
