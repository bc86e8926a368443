"""Distributed row numbers and running sums that avoid sorting a whole group in one task.

A window over a whole table, or over a group that holds a third of it, runs in a single task.
This module instead range-partitions the rows into *slices* of similar size, so a large group or a
long run of ties spans many of them. The sorted slices are materialized, which keeps them stable
even if executors are lost. One small aggregation then computes each slice's offset, and a row's
position is that offset plus its row number within the slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.operators.joins import null_safe_join
from leadrank.sources.scratch import broadcast_or_materialize, materialize


def partition_by(keys: Sequence[str]) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no keys."""
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


class Ordering:
    """Rows sorted in ascending order of ``sort_keys`` (SQL expressions) within each ``by`` group.

    ``sums`` maps names to SQL expressions to accumulate in that order. Every result has the input
    columns, a 1-based ``position``, and the group's *totals*: ``total_rows``, and ``total_s``
    for each sum ``s``.
    """

    def __init__(
        self,
        rows: DataFrame,
        sort_keys: Sequence[str],
        by: Sequence[str] = (),
        sums: Mapping[str, str] | None = None,
    ) -> None:
        self.by, self._sums = list(by), dict(sums or {})
        self._cell = [*by, "_slice"]
        self._columns = [
            *rows.columns,
            "total_rows",
            *(f"total_{name}" for name in self._sums),
        ]
        sort_cols = [expr(key) for key in (*by, *sort_keys)]
        self.rows = materialize(
            rows.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .selectExpr(
                "*",
                "spark_partition_id() _slice",
                "monotonically_increasing_id() _index",
            )
        )
        self._slices = self._offsets_and_totals()

    def numbered(self, **group_exprs: str) -> DataFrame:
        """Return every row with its position, without shuffling the rows again.

        ``group_exprs`` defines extra columns as SQL expressions over the group totals.
        """
        aliased_exprs = [f"{sql} AS {name}" for name, sql in group_exprs.items()]
        slices_df = broadcast_or_materialize(
            self._slices.selectExpr("*", *aliased_exprs)
        )
        joined_df = null_safe_join(self.rows, slices_df, self._cell)
        return joined_df.selectExpr(
            *self._columns, "_index + _shift AS position", *group_exprs
        )

    def running(self) -> DataFrame:
        """Return every row with the running sums up to and including that row."""
        return self._accumulated(self.rows, broadcast_or_materialize(self._slices))

    def reaching(self, sum_name: str, targets_sql: str) -> DataFrame:
        """Return the first row at which the running sum ``sum_name`` reaches each target.

        ``targets_sql`` is an expression over the totals that yields an array of structs with a
        positive ``target`` field; all struct fields become columns. Running sums are computed
        only for slices that contain a target.
        """
        offset_col = f"_before_{sum_name}"
        targets_df = self._slices.selectExpr("*", f"inline({targets_sql})")
        target_slices_df = broadcast_or_materialize(
            targets_df.filter(f"target - {offset_col} BETWEEN 1 AND _inside_{sum_name}")
        )
        candidates_df = null_safe_join(
            self.rows, target_slices_df, self._cell, "left_semi"
        )
        target_cols = targets_df.columns[len(self._slices.columns) :]
        crosses_target = (
            f"{sum_name} - ({self._sums[sum_name]}) < target AND target <= {sum_name}"
        )
        return self._accumulated(candidates_df, target_slices_df, target_cols).filter(
            crosses_target
        )

    def _offsets_and_totals(self) -> DataFrame:
        """Compute offsets and group totals, one row per group and slice.

        Each window therefore processes at most one row per range partition.
        """
        sums = {"rows": "1", **self._sums}
        subtotal_exprs = [
            expr(f"sum({sql}) AS _inside_{name}") for name, sql in sums.items()
        ]
        slices_df = self.rows.groupBy(self._cell).agg(
            expr("min(_index) AS _start"), *subtotal_exprs
        )
        partition_clause = partition_by(self.by)
        offset_exprs = {
            name: f"sum(_inside_{name}) OVER ({partition_clause} ORDER BY _slice) - _inside_{name}"
            for name in sums
        }
        return slices_df.selectExpr(
            "*",
            f"{offset_exprs['rows']} + 1 - _start AS _shift",
            *(f"{offset_exprs[name]} AS _before_{name}" for name in self._sums),
            *(
                f"sum(_inside_{name}) OVER ({partition_clause}) AS total_{name}"
                for name in sums
            ),
        )

    def _accumulated(
        self, rows: DataFrame, slices_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        window_spec = (
            f"{partition_by(self._cell)} ORDER BY _index ROWS UNBOUNDED PRECEDING"
        )
        local_sum_exprs = [
            f"sum({sql}) OVER ({window_spec}) AS _local_{name}"
            for name, sql in self._sums.items()
        ]
        return null_safe_join(
            rows.selectExpr("*", *local_sum_exprs), slices_df, self._cell
        ).selectExpr(
            *self._columns,
            "_index + _shift AS position",
            *(f"_before_{name} + _local_{name} AS {name}" for name in self._sums),
            *extra_cols,
        )
