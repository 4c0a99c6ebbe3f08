"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_trips",
    "hourly_weather",
    "public_holidays",
    "zone_lookup",
    "zone_shapes",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files, hive_partitioning=False).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_key(row: tuple) -> list:
    """Sort by exact values first so that floating-point error cannot reorder rows."""
    exact = [str(value) for value in row if not isinstance(value, float | list)]
    return exact + [
        _format_rounded(value) for value in row if isinstance(value, float | list)
    ]


def _format_rounded(value) -> str:
    if isinstance(value, list):
        return ",".join(map(_format_rounded, value))
    return f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)


def _is_close(actual, wanted, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(wanted, list | tuple):
        pairs = zip(actual, wanted)
        return len(actual) == len(wanted) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(
            actual, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == wanted
