"""Deterministic holdout and fold assignments with exact sizes.

Rows are ordered by a seeded hash of their ``id``, so an assignment depends only on the set
of ids: never on row order, file layout or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from leadrank.functions.values import random_sort_key
from leadrank.operators.ordering import Ordering
from leadrank.sources.scratch import materialize

HOLDOUT_SHARE = Fraction(1, 5)
HOLDOUT_SEED = 42
FOLDS = 5
FOLD_SEED = 28

# The ``ticket`` column holds the leading bits of a row's hash as an integer.
TICKET_BITS = 28
BITS_PER_PASS = 10
MAX_ROWS_TO_SORT = 50_000


def add_holdout_flag(
    rows: DataFrame, share: Fraction = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Add ``is_holdout``, true for exactly the first ``ceil(share * n)`` rows in hash order.

    Each row is compared with the boundary row, which avoids a global sort. The rows are
    materialized to scratch storage with a short hash prefix, because training reads them many
    times and hashing costs more than the read. Select the columns you need before calling this.
    """
    hash_expr = random_sort_key("id", seed)
    leading_bits_expr = f"int(conv(left({hash_expr}, {TICKET_BITS // 4}), 16, 10))"
    prefix_expr = f"left({hash_expr}, {_get_prefix_length()}) AS _prefix"
    materialized_df = materialize(rows.selectExpr("*", prefix_expr))
    hashed_df = materialized_df.selectExpr(
        "_prefix", f"{leading_bits_expr} AS ticket", f"{hash_expr} AS digest", "id"
    )
    flag_expr = "false"
    if boundary := _find_holdout_boundary(hashed_df, share):
        tiebreak_expr = f"{hash_expr} < '{boundary.digest}' OR ({hash_expr} = '{boundary.digest}' AND id <= {boundary.id})"
        flag_expr = f"if(_prefix = '{boundary['_prefix']}', {tiebreak_expr}, _prefix < '{boundary['_prefix']}')"
    return materialized_df.selectExpr(
        "* EXCEPT (_prefix)", f"{flag_expr} AS is_holdout"
    )


def _get_prefix_length() -> int:
    return math.ceil(BITS_PER_PASS / 4)


def _find_holdout_boundary(rows: DataFrame, share: Fraction) -> Row | None:
    """Return the last holdout row in hash order, or ``None`` if the holdout is empty.

    Narrows the search by counting rows per hash prefix, then per ``ticket`` range, until few
    enough remain to sort. Deriving ``ticket`` doubles the cost of hashing, so it is only computed
    for rows that share the boundary row's prefix.
    """
    position = None
    remaining_bits = TICKET_BITS - 4 * _get_prefix_length()
    shifts = [*range(remaining_bits - BITS_PER_PASS, 0, -BITS_PER_PASS), 0]
    for bucket_col in map(
        expr, ["_prefix", *(f"shiftright(ticket, {shift})" for shift in shifts)]
    ):
        bucket_counts = sorted(rows.groupBy(bucket_col).count().collect())
        if position is None:
            position = math.ceil(share * sum(count for _, count in bucket_counts))
        if position == 0:
            return None
        for bucket, count in bucket_counts:
            if position <= count:
                break
            position -= count
        rows = rows.filter(bucket_col == bucket)
        if count <= MAX_ROWS_TO_SORT:
            break
    return rows.orderBy("digest", "id").offset(position - 1).first()


def assign_stratified_folds(
    rows: DataFrame,
    strata: Sequence[str] = ("response",),
    num_folds: int = FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin in hash order within each stratum."""
    hashed_df = rows.selectExpr("*", f"unhex({random_sort_key('id', seed)}) AS _digest")
    numbered_df = Ordering(hashed_df, ("_digest", "id"), strata).numbered()
    return numbered_df.selectExpr(
        *rows.columns, f"int(1 + (position - 1) % {num_folds}) AS fold"
    )
