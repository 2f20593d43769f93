"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_pandas(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for every table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        map(_strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to about nine digits."""
    row_sets = (
        collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data)
        for data in (actual, expected)
    )
    actual_rows, expected_rows = (sorted(rows, key=_row_sort_key) for rows in row_sets)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = duck(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class InMemoryReporter(dict):
    """A reporter that stores each report as a pandas DataFrame, keyed by name."""

    def __call__(self, name: str, build: Callable[[], DataFrame]) -> None:
        self[name] = build().toPandas()


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value) if not isinstance(value, float) else "float" for value in row
    ]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_keys, [
        -math.inf if math.isnan(value) else float(f"{value:.7g}")
        for value in float_values
    ]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
