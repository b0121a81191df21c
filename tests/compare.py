"""Helpers for order-insensitive result comparison and for running SQL over a data folder."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from evenkeel.sources.tables import SCHEMAS


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"
    for row, expected_row in zip(rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a data folder and return its column names and rows."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "4GB"}
    ) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows(actual, rows)
