"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9
INPUT_TABLES = (
    "web_sessions",
    "export_lines",
    "session_feed",
    "session_predictions",
    "visitor_predictions",
    "place_zones",
    "region_patches",
    "category_rules",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, *key: str) -> dict:
    """Index rows by ``key``, asserting that it is unique."""
    rows = records(result)
    by_key = {
        tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_fields, expected_fields = (
        [(f.name, _normalize_type(f.type)) for f in t.schema] for t in tables
    )
    assert actual_fields == expected_fields
    assert_same_rows(*map(records, tables))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_place), sorted(expected, key=_place), strict=True
    ):
        assert row.keys() == expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)


def _place(row: dict) -> list:
    exact_fields = {
        name: value
        for name, value in row.items()
        if not isinstance(value, float | list | None)
    }
    return [(name, str(exact_fields[name])) for name in sorted(exact_fields)]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
