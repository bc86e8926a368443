"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from leadrank.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors can't reorder them."""
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table, label: str = "") -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, label
    assert (
        actual.schema.types == expected.schema.types
    ), f"{label}: {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{label}: {actual.num_rows}, {expected.num_rows}"
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{label}: {row} != {expected_row}"
