"""Data profiling: summary statistics with one row per attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from leadrank.functions.exact import widen_integer
from leadrank.operators.joins import fill_missing_keys
from leadrank.operators.tallies import add_cumulative_counts, compute_quantiles


def is_present(field: StructField) -> str:
    """Return a SQL predicate that is true unless the column's value is null or NaN."""
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    not_nan_sql = f" AND NOT isnan(`{field.name}`)" if is_float else ""
    return f"`{field.name}` IS NOT NULL{not_nan_sql}"


def describe(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type, kind and missing count, with the table's dimensions."""
    column_structs = [
        f"""struct('{field.name}' AS attribute, {ordinal} AS ordinal,
            '{field.dataType.simpleString()}' AS data_type,
            '{"numeric" if isinstance(field.dataType, NumericType) else "categorical"}' AS kind,
            count(*) AS n_rows, {len(df.schema)} AS n_columns,
            count(*) - count_if({is_present(field)}) AS n_missing)"""
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.selectExpr(f"array({', '.join(column_structs)}) AS found").selectExpr(
        "inline(found)"
    )


def numeric_profile(counts_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute descriptive statistics from the value counts of integer attributes.

    ``std`` is the population standard deviation; ``skew`` and excess ``kurtosis`` are corrected
    for sample size. Moments are taken about the median, using exact differences. The median lies
    within one standard deviation of the mean, so converting to central moments loses no precision.
    """
    ordering = add_cumulative_counts(counts_df)
    medians_df = compute_quantiles(ordering, 2).filter("part = 1")
    # The medians are safe to broadcast: there is one row per attribute.
    centred_df = ordering.rows.join(broadcast(medians_df), "attribute").withColumn(
        "d", expr(f"double({widen_integer('value')} - lower)")
    )
    moments_df = centred_df.groupBy("attribute").agg(
        expr("sum(n) AS n"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr(f"double(sum({widen_integer('value')} * n)) / sum(n) AS mean"),
        expr("max(quantile) AS median"),
        *(
            expr(f"sum(n * pow(d, {power})) / sum(n) AS d{power}")
            for power in (1, 2, 3, 4)
        ),
    )
    central_moments_df = moments_df.selectExpr(
        "*",
        "double(n) AS size",
        "d2 - pow(d1, 2) AS m2",
        "d3 - 3 * d1 * d2 + 2 * pow(d1, 3) AS m3",
        "d4 - 4 * d1 * d3 + 6 * pow(d1, 2) * d2 - 3 * pow(d1, 4) AS m4",
    )
    return fill_missing_keys(central_moments_df, "attribute", attributes).selectExpr(
        "attribute",
        "coalesce(n, 0) AS n",
        "double(low) AS min_value",
        "double(high) AS max_value",
        f"double({widen_integer('high')} - low) AS value_range",
        "mean",
        "median",
        "sqrt(m2) AS std",
        """CASE WHEN size < 3 THEN NULL WHEN low = high THEN 0D
           ELSE m3 / pow(m2, 1.5) * sqrt(size * (size - 1)) / (size - 2) END AS skew""",
        """CASE WHEN size < 4 THEN NULL WHEN low = high THEN 0D
           ELSE (size - 1) / ((size - 2) * (size - 3)) * ((size + 1) * (m4 / (m2 * m2) - 3) + 6)
           END AS kurtosis""",
    )


def categorical_profile(counts_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute count, cardinality and mode from ``(attribute, category, n)`` rows."""
    categories_df = counts_df.groupBy("attribute", "category").agg(expr("sum(n) AS n"))
    summary_df = categories_df.groupBy("attribute").agg(
        expr("sum(n) AS total"),
        expr("count(*) AS variety"),
        expr("min(struct(-n AS rarity, category)) AS top"),
    )
    return fill_missing_keys(summary_df, "attribute", attributes).selectExpr(
        "attribute",
        "coalesce(total, 0) AS n",
        "coalesce(variety, 0) AS n_distinct",
        "top.category AS top_value",
        "-top.rarity AS top_count",
        "-top.rarity / total AS top_share",
    )
