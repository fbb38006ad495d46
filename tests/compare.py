"""Helpers for comparing results against DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.sources.tables import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any passed as keyword arguments."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - tables.keys() if data_dir else ():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table, sort_columns: list[str]) -> list[dict]:
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in sort_columns],
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles may differ, within ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: "double" in str(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in row {actual_row}"
