"""Joins with summaries and lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, when, xxhash64
from pyspark.sql.types import StructType

from leadrank.sources.scratch import create_literal_table, materialize

# Maximum number and byte length of the most frequent keys broadcast from a large lookup table.
COMMON_KEYS = 10_000
COMMON_KEY_BYTES = 1_000


def null_safe_join(
    rows: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys with null-safe equality, so a null key matches the null group."""
    aliases = {key: f"_group_{key}" for key in join_keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = rows.join(summary_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def fill_missing_keys(
    summary_df: DataFrame, key: str, expected_values: Iterable
) -> DataFrame:
    """Return a row for each expected key value, with nulls where the summary has no match."""
    schema = StructType([summary_df.schema[key]])
    keys_df = create_literal_table(
        summary_df.sparkSession, [(value,) for value in expected_values], schema
    )
    return keys_df.join(summary_df, key, "left")


def map_categories(
    rows: DataFrame, column: str, lookup_df: DataFrame, small: bool
) -> DataFrame:
    """Map a column's categories to their values in a ``(key, value, support)`` lookup table.

    Null and unknown categories become null. A table known to be ``small`` is broadcast in full.
    Otherwise, only the keys with the highest support are broadcast, and a shuffle join resolves
    the rest. Rows that already matched or have a null key are salted before that join, so that
    frequent categories do not cause partition skew.
    """
    broadcast_df = lookup_df = lookup_df.toDF("_key", "_value", "_support")
    if not small:
        short_keys_df = lookup_df.filter(
            f"octet_length(string(_key)) <= {COMMON_KEY_BYTES}"
        )
        broadcast_df = materialize(
            short_keys_df.orderBy(desc("_support"), "_key").limit(COMMON_KEYS)
        )
    joined_df = rows.join(broadcast(broadcast_df), expr(f"`{column}` = _key"), "left")
    value_sql = "_value"
    if not small:
        is_resolved = expr(f"_key IS NOT NULL OR `{column}` IS NULL")
        salt = when(is_resolved, xxhash64(*rows.columns)).otherwise(0)
        fallback_df = lookup_df.selectExpr(
            "_key AS _rare_key",
            "_value AS _rare_value",
            "xxhash64(_key, 0L) AS _rare_slot",
        )
        joined_df = joined_df.withColumn("_slot", xxhash64(column, salt)).join(
            fallback_df, expr(f"_slot = _rare_slot AND `{column}` = _rare_key"), "left"
        )
        value_sql = "coalesce(_value, _rare_value)"
    return joined_df.selectExpr(
        *(
            f"{value_sql} AS `{name}`" if name == column else f"`{name}`"
            for name in rows.columns
        )
    )
