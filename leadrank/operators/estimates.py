"""Approximate metrics with error bounds, computed from mergeable sketches instead of a sort.

Quantile sketches bound their error in *rank*, so none of these guarantees depends on the range
of the values or on the number of ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from leadrank.functions.exact import ceil_share
from leadrank.functions.values import double_literal
from leadrank.operators.joins import null_safe_join
from leadrank.sources.scratch import broadcast_or_materialize

# The relative rank error of an approximate quantile is at most 1 / ACCURACY.
ACCURACY = 5_000
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
PROFILE_SKETCH_SIZE = 1 << 14
# An HLL sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
AUC_POINTS = 1_000
GAIN_BOUNDARY_BITS = 8


def _quantile_sketch(value_sql: str, probabilities_sql: str) -> str:
    return f"approx_percentile({value_sql}, {probabilities_sql}, {ACCURACY})"


def _quantile_midpoints_sql(n_points: int) -> str:
    """Return a constant SQL array of the midpoints of ``n_points`` equal intervals in [0, 1]."""
    midpoints = ",".join(str((index + 0.5) / n_points) for index in range(n_points))
    return f"CAST(split('{midpoints}', ',') AS ARRAY<DOUBLE>)"


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each integer column's exact count and approximate quartiles and distinct count."""
    sketch_template = f"kll_sketch_agg_bigint({{}}, {PROFILE_SKETCH_SIZE})"
    quartiles_template = (
        f"kll_sketch_get_quantile_bigint({sketch_template}, array(0.25D, 0.5D, 0.75D))"
    )
    summary_exprs = [
        f"""struct('{name}' AS attribute, count({name}) AS n,
            if(count({name}) > 0, {quartiles_template.format(name)}, NULL) AS quartiles,
            hll_sketch_estimate(hll_sketch_agg({name}, {DISTINCT_SKETCH_BITS})) AS n_distinct)"""
        for name in columns
    ]
    return (
        df.selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "attribute",
            "n",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
            "n_distinct",
        )
    )


def sketched_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per group to within 0.002 in a single scan.

    Each class is approximated by ``AUC_POINTS`` evenly spaced quantiles, and the two sets of
    quantiles are compared exactly. Each approximation contributes an error of at most
    ``1 / (2 * AUC_POINTS) + 1 / ACCURACY``.
    """
    class_quantiles_df = scored_df.groupBy(*by, "response").agg(
        expr("count(*) AS size"),
        expr(
            f"{_quantile_sketch('score', _quantile_midpoints_sql(AUC_POINTS))} AS points"
        ),
    )
    group_keys_sql = ", ".join(by)
    # Each group has 2 * AUC_POINTS rows here. RANGE frames include all tied scores.
    points_df = class_quantiles_df.selectExpr(
        *by, "response", "size", "explode(points) AS score"
    ).selectExpr(
        "*",
        f"sum(1 - response) OVER (PARTITION BY {group_keys_sql} ORDER BY score) AS at_or_below",
        f"sum(1 - response) OVER (PARTITION BY {group_keys_sql} ORDER BY score DESC) AS at_or_above",
    )
    auc_sql = f"0.5 + sum(response * (at_or_below - at_or_above)) / {2 * AUC_POINTS**2}"
    return points_df.groupBy(*by).agg(
        expr(f"sum(size) div {AUC_POINTS} AS n"),
        expr("max(size * response) AS interested"),
        expr(f"if(min(response) < max(response), {auc_sql}, NULL) AS roc_auc"),
    )


def sketched_gain_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate gain (to within 0.005) and lift at every percentile of each group with positives.

    The first scan finds equal-frequency bin boundaries for the *positive* rows' scores; the second
    counts the rows on and between the boundaries. Only the position within a bin is estimated, and
    a bin between two boundaries holds at most 1 / 255 + 2 / ``ACCURACY`` of the positives.
    """
    n_boundaries = (1 << GAIN_BOUNDARY_BITS) - 1
    boundaries_df = (
        scored_df.filter("response = 1")
        .groupBy(*by)
        .agg(
            expr(
                f"{_quantile_sketch('score', _quantile_midpoints_sql(n_boundaries))} AS borders"
            )
        )
    )
    binned_df = null_safe_join(
        scored_df, broadcast_or_materialize(boundaries_df), by
    ).withColumn("below", lit(0))
    for step in (1 << bit for bit in reversed(range(GAIN_BOUNDARY_BITS))):
        binned_df = binned_df.withColumn(
            "below", expr(f"below + if(borders[below + {step - 1}] < score, {step}, 0)")
        )
    bin_counts_df = binned_df.groupBy(
        *by, expr("2 * below + int(get(borders, below) <=> score) AS bin")
    ).agg(expr("count(*) AS size"), expr("sum(response) AS hits"))

    partition_clause = f"PARTITION BY {', '.join(by)}"
    cumulative_df = bin_counts_df.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY bin DESC) - size AS rows_before",
        f"sum(hits) OVER ({partition_clause} ORDER BY bin DESC) - hits AS hits_before",
        f"sum(size) OVER ({partition_clause}) AS n",
        f"sum(hits) OVER ({partition_clause}) AS interested",
    )
    scaled_offset_sql = "(n * pct - 100 * rows_before)"
    return (
        cumulative_df.selectExpr("*", "explode(sequence(1, 100)) AS pct")
        .filter(f"{scaled_offset_sql} > 0 AND {scaled_offset_sql} <= 100 * size")
        .selectExpr(
            *by,
            "pct",
            f"(hits_before + hits * ({scaled_offset_sql} / (100 * size))) / interested AS gain",
            "gain * 100 / pct AS lift",
        )
    )


def sure_floor(count: int) -> str:
    """Return a SQL aggregate for a guaranteed lower bound on the top ``count`` scores.

    At least ``count`` rows meet the bound, or all rows if there are fewer. The bound allows for
    the sketch's error, which therefore affects only how many extra rows meet it.
    """
    tail_fractions = [0.5**exponent for exponent in range(1, ACCURACY.bit_length())]
    quantiles_sql = _quantile_sketch(
        "score",
        f"array({', '.join(f'{1 - fraction}D' for fraction in tail_fractions)})",
    )
    n_valid_sql = " + ".join(
        f"int(count(*) * {fraction - 1 / ACCURACY}D > {count + 1})"
        for fraction in tail_fractions
    )
    return f"coalesce(get({quantiles_sql}, {n_valid_sql} - 1), double('-inf'))"


def approx_cutoffs(scored_df: DataFrame, budgets: Mapping[str, Fraction]) -> DataFrame:
    """Estimate each budget's cutoff score, with exact counts of the rows above and equal to it."""
    probabilities_sql = ", ".join(
        f"{float(1 - fraction)}D" for fraction in budgets.values()
    )
    quantiles = scored_df.selectExpr(
        _quantile_sketch("score", f"array({probabilities_sql})")
    ).first()[0]
    cutoffs = [double_literal(cutoff) for cutoff in quantiles or [None] * len(budgets)]
    report_exprs = [
        f"""struct('{name}' AS budget, count(*) AS n, {ceil_share("count(*)", fraction)} AS calls,
            {cutoff} AS cutoff_score, count_if(score > {cutoff}) AS n_above,
            count_if(score = {cutoff}) AS n_equal)"""
        for (name, fraction), cutoff in zip(budgets.items(), cutoffs)
    ]
    reports_df = scored_df.selectExpr(f"array({', '.join(report_exprs)}) AS reports")
    return reports_df.selectExpr("inline(reports)").filter("n > 0")
