"""Assertions that compare a DataFrame with expected rows or a DuckDB query on the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardledger.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = df.toArrow().columns
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    floats = [value for value in row if isinstance(value, float)]
    float_keys = [
        (True, 0) if math.isnan(value) else (False, round(value, 5)) for value in floats
    ]
    return exact_keys, null_mask, float_keys


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall(), ordered)
