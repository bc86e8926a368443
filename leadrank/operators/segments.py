"""Interest rates and shares of customer segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from leadrank.functions.exact import rounded_ratio
from leadrank.operators.ordering import Ordering


@dataclass(frozen=True)
class Comparison:
    """Segments of one attribute, as a mapping from label to SQL condition.

    The hypothesis is that the first segment has a higher positive response rate than the last.
    """

    attribute: str
    segments: Mapping[str, str]


def compare_segments(
    labelled_df: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Count every segment of every comparison in a single aggregation.

    Returns one row per segment, including empty ones, numbered from 1 by ``comparison`` and
    ``segment``. ``verdict`` indicates whether the hypothesis holds; it is null if the first or
    last segment is empty.
    """
    segment_structs = []
    for comparison_id, comparison in enumerate(comparisons, start=1):
        conditions = [
            f"{comparison.attribute} {predicate}"
            for predicate in comparison.segments.values()
        ]
        sizes = [f"count_if({condition})" for condition in conditions]
        positives = [
            f"count_if({condition} AND response = 1)" for condition in conditions
        ]
        verdict_sql = f"try_divide({positives[0]}, {sizes[0]}) > try_divide({positives[-1]}, {sizes[-1]})"
        segment_structs += [
            f"""struct({comparison_id} AS comparison, {index + 1} AS segment,
                '{comparison.attribute}' AS attribute, '{label}' AS label,
                {sizes[index]} AS n, {positives[index]} AS interested, {verdict_sql} AS verdict)"""
            for index, label in enumerate(comparison.segments)
        ]
    return labelled_df.selectExpr(
        f"array({', '.join(segment_structs)}) AS cells"
    ).selectExpr("inline(cells)")


def size_and_interest() -> list[Column]:
    """Return the ``n`` and ``interested`` aggregates for counts grouped by a 0/1 response."""
    return [expr("sum(n) AS n"), expr("sum(n * response) AS interested")]


def crosstabs(counts_df: DataFrame) -> DataFrame:
    """Cross-tabulate responses by category from ``(attribute, category, response, n)`` rows."""
    return (
        counts_df.groupBy("attribute", "category")
        .agg(*size_and_interest())
        .selectExpr(
            "attribute",
            "category",
            "n - interested AS not_interested",
            "interested",
            "interested / n AS interest_share",
        )
    )


def with_attribute_shares(counts_df: DataFrame) -> DataFrame:
    """Add ``pct``: each count as an integer percentage of its attribute's total."""
    totals_df = counts_df.groupBy("attribute").agg(expr("sum(n) AS total"))
    joined_df = counts_df.join(broadcast(totals_df), "attribute")
    return joined_df.selectExpr(
        *counts_df.columns, f"{rounded_ratio('100 * n', 'total')} AS pct"
    )


def ranked_combinations(counts_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the count, percentage and rank of each attribute combination that has no nulls."""
    combinations_df = (
        counts_df.dropna(subset=list(attributes))
        .groupBy(*attributes)
        .agg(expr("sum(n) AS n"))
    )
    return (
        Ordering(combinations_df, ("-n", *attributes), sums={"seen": "n"})
        .numbered()
        .selectExpr(
            *attributes,
            "n",
            f"{rounded_ratio('100 * n', 'total_seen')} AS pct",
            "position AS place",
        )
    )


def threshold_rates(counts_df: DataFrame) -> DataFrame:
    """Compute the positive response rate at or below, and above, each value.

    Expects value counts that are also grouped by response.
    """
    values_df = counts_df.groupBy("attribute", "value").agg(*size_and_interest())
    running_sums = {"n_low": "n", "interested_low": "interested"}
    return (
        Ordering(values_df, ("value",), ("attribute",), running_sums)
        .running()
        .selectExpr(
            "attribute",
            "value AS threshold",
            "n_low",
            "interested_low",
            "100 * interested_low / n_low AS pct_low",
            "total_n_low - n_low AS n_high",
            "total_interested_low - interested_low AS interested_high",
            "try_divide(100 * interested_high, n_high) AS pct_high",
        )
    )
