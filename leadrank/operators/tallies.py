"""Value counts, the common ground of the descriptive statistics.

A *tally* has the columns ``attribute``, ``value`` and ``n``, and possibly further keys. Counting
combines on the map side, so one scan reduces any number of rows to their distinct values, and
exact medians, moments, histograms and box plots then cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.operators.ordering import Ordering


def explode_slots_sql(count: int) -> str:
    """SQL that repeats each row ``count`` times, numbering the copies by ``slot``."""
    return f"explode(sequence(0, {count - 1})) AS slot"


def select_by_slot_sql(expressions: Iterable[str]) -> str:
    """SQL that picks the slot's own expression. Unlike ``stack`` it allocates nothing per row."""
    *others, last = expressions
    cases = " ".join(f"WHEN {slot} THEN {sql}" for slot, sql in enumerate(others))
    return f"CASE slot {cases} ELSE {last} END" if others else last


def slot_name_sql(names: Iterable[str]) -> str:
    return select_by_slot_sql(f"'{name}'" for name in names)


def _unpivot_to_slots(
    rows: DataFrame, attributes: Sequence[str], keep: Sequence[str], as_type: str
) -> DataFrame:
    value = select_by_slot_sql(f"CAST(`{name}` AS {as_type})" for name in attributes)
    copies = rows.selectExpr("*", explode_slots_sql(len(attributes)))
    return copies.selectExpr(*keep, "slot", f"{value} AS value")


def unpivot(
    rows: DataFrame,
    attributes: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "bigint",
) -> DataFrame:
    """One row ``(*keep, attribute, value)`` for each non-null attribute of each row."""
    values = _unpivot_to_slots(rows, attributes, keep, as_type).filter(
        "value IS NOT NULL"
    )
    return values.selectExpr(
        *keep, f"{slot_name_sql(attributes)} AS attribute", "value"
    )


def unpivot_categories(
    rows: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`stack`, with each value as the text column ``category``."""
    return unpivot(rows, attributes, keep, "string").withColumnRenamed(
        "value", "category"
    )


def count_values(
    rows: DataFrame,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "bigint",
) -> DataFrame:
    """Count the non-null values of all the attributes in one scan."""
    values = _unpivot_to_slots(rows, attributes, by, as_type)
    counts = (
        values.groupBy("slot", "value", *by)
        .agg(expr("count(value) AS n"))
        .filter("n > 0")
    )
    return counts.selectExpr(
        f"{slot_name_sql(attributes)} AS attribute", "value", *by, "n"
    )


def add_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> Ordering:
    """A tally ordered by value, with ``seen``: how many values are at or below each."""
    return Ordering(counts, ("value",), ("attribute", *by), {"seen": "n"})


def compute_quantiles(ordered: Ordering, parts: int) -> DataFrame:
    """The exact quantiles ``part / parts`` for ``part`` from 0 to ``parts``.

    ``quantile`` interpolates linearly at position ``(n - 1) * part / parts``, counted from 0;
    ``lower`` is the value at or just before that position.
    """
    position = "(total_seen - 1) * part"
    neighbours = f"""flatten(transform(sequence(0, {parts}), part -> array(
        named_struct('part', part, 'target', 1 + {position} div {parts}),
        named_struct('part', part, 'target', 1 + ({position} + {parts - 1}) div {parts}))))"""
    gap = "double(max(value)) - double(min(value))"
    return (
        ordered.reaching("seen", neighbours)
        .groupBy(*ordered.by, "part")
        .agg(
            expr("min(value) AS lower"),
            expr(
                f"min(value) + ({gap}) * max({position} % {parts}) / {parts} AS quantile"
            ),
        )
    )
