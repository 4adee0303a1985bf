"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wirefold.sources.datasets import TABLES


def get_data_dir(scale: str) -> str:
    """Return the data directory for the given scale under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as tuples."""
    return _to_tuples(_query_duckdb(data_dir, sql))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    string_keys = [
        value.isoformat() if hasattr(value, "isoformat") else repr(value)
        for value in non_floats
    ]
    return string_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, and return the row count."""
    expected = _query_duckdb(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))
    return expected.num_rows
