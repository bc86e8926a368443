"""Scalar expression helpers. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_literal(value: float | None) -> str:
    """Return a SQL literal for the exact double value, or a typed null for None."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: str) -> Column:
    """Exclude NaN and infinities with two comparisons that allow Parquet predicate pushdown."""
    return expr(f"{value} > double('-inf') AND {value} < double('inf')")


def truncate_to_long(value: str) -> Column:
    """Truncate toward zero; NaN, infinities and values outside the 64-bit range become null."""
    limit = double_literal(2**63)
    return expr(
        f"CASE WHEN {value} >= -{limit} AND {value} < {limit} THEN bigint({value}) END"
    )


def random_sort_key(key: str, seed: int) -> str:
    """Return SQL for a deterministic pseudo-random sort key: the MD5 digest of ``<key>:<seed>``."""
    return f"md5(concat(string({key}), ':{seed:d}'))"
