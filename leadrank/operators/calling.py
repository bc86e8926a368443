"""Rank scored customers for calling and apply call budgets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.functions.exact import ceil_share
from leadrank.operators.ordering import Ordering
from leadrank.session import shuffle_partitions

# The campaign's base and raised call budgets, and the prospect count they were planned for.
BASE_CALLS = 20_000
RAISED_CALLS = 40_000
PLANNED_PROSPECTS = 127_000

# The same budgets as fractions, so they scale to any number of prospects.
BASE_SHARE = Fraction(BASE_CALLS, PLANNED_PROSPECTS)
RAISED_SHARE = Fraction(RAISED_CALLS, PLANNED_PROSPECTS)
SCALED_BUDGETS = {
    f"scaled_{BASE_CALLS}": BASE_SHARE,
    f"scaled_{RAISED_CALLS}": RAISED_SHARE,
}

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


def calling_order(score_col: str = "score") -> tuple[str, str]:
    """Return ascending sort keys: highest score first, nulls last, ties broken by id."""
    return f"coalesce(-{score_col}, double('inf'))", "id"


def with_ranking(
    scored: DataFrame, by: Sequence[str] = (), share: Fraction | None = None
) -> DataFrame:
    """Add a 1-based ``ranking`` per group, keeping only the top ``share`` of each if given."""
    ranked = Ordering(scored, calling_order(), by).numbered()
    if share is not None:
        ranked = ranked.filter(f"position <= {ceil_share('total_rows', share)}")
    return ranked.selectExpr(*scored.columns, "position AS ranking")


def with_wave(
    scored: DataFrame,
    shares: Sequence[Fraction],
    by: Sequence[str] = (),
    score_col: str = "score",
) -> DataFrame:
    """Add ``wave``: 1-based index of the first of the ascending ``shares`` to cover the row, or null."""
    when_clauses = " ".join(
        f"WHEN position <= {ceil_share('total_rows', share)} THEN {wave}"
        for wave, share in enumerate(shares, start=1)
    )
    ranked = Ordering(scored, calling_order(score_col), by).numbered()
    return ranked.selectExpr(*scored.columns, f"CASE {when_clauses} END AS wave")


def select_top_calls(scored: DataFrame, n_calls: int = BASE_CALLS) -> DataFrame:
    """Return the top ``n_calls`` rows with their ``ranking``, in rank order.

    Each task emits only its local top rows. These are merged in two stages, so each merge task's
    fan-in is limited to the square root of the total task count.
    """
    sort_keys = calling_order()
    sort_cols = list(map(expr, sort_keys))
    locally_ranked = scored.sortWithinPartitions(*sort_cols).selectExpr(
        "*", f"{_ROW_INDEX_IN_PARTITION} AS _place"
    )
    n_merge_tasks = math.isqrt(shuffle_partitions(scored.sparkSession))
    candidates = (
        locally_ranked.filter(f"_place < {n_calls}")
        .drop("_place")
        .repartition(n_merge_tasks, "id")
    )
    top_rows = candidates.orderBy(*sort_cols).limit(n_calls)
    rank_expr = f"row_number() OVER (ORDER BY {', '.join(sort_keys)})"
    return top_rows.selectExpr("*", f"bigint({rank_expr}) AS ranking")
