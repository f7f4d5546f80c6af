"""Helpers for order-independent table comparison and running the DuckDB reference queries."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentkit.plans.sql import duckdb_statements

TABLES = (
    "households",
    "household_updates",
    "extract_lines",
    "verticals",
    "data_dictionary",
    "start_centres",
)


def run_duckdb_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query in DuckDB to get its expected result for `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(duckdb_statements()[query_name]).to_arrow_table()


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(_is_close, first, second))
    return first == second


def _sort_key(value) -> str:
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(table.schema, key=lambda field: "double" in str(field.type))
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[field.name]) for field in sort_fields],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diffs, f"{str(diffs)[:600]} in {str(expected_row)[:200]}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]
