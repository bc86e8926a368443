"""Quantile binning and pre-aggregation of training rows for tree models.

Trees split on quantile bins, so rows with identical bins are interchangeable. A single aggregation
merges them into weighted *cells*. There are at most ``n_bins ** n_features`` cells regardless of
table size, and all later passes run over the cells.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from leadrank.functions.lookups import BinEncoder
from leadrank.functions.trees import MAX_BINS
from leadrank.functions.values import double_literal
from leadrank.operators.tallies import (
    add_cumulative_counts,
    compute_quantiles,
    count_values,
)
from leadrank.sources.scratch import materialize_with_metrics

_BINS_PER_WORD = 8


@dataclass(frozen=True)
class Bins:
    """Bins for one feature. Edges are inclusive lower bounds; nulls are imputed with the median."""

    feature: str
    edges: list[float]
    median: float

    @classmethod
    def from_quantiles(cls, feature: str, quantiles: Sequence[float]) -> Bins:
        """Build bins from ``quantiles`` sorted from min to max. Frequent values get their own bin."""
        if not quantiles:
            return cls(feature, [], 0.0)
        interior_counts = Counter(quantiles[1:-1])
        upper_edges = {math.nextafter(value, math.inf) for value in interior_counts}
        frequent_values = {
            value for value, count in interior_counts.items() if count > 1
        }
        edges = sorted(
            edge
            for edge in upper_edges | frequent_values
            if quantiles[0] < edge <= quantiles[-1]
        )
        return cls(feature, edges, quantiles[len(quantiles) // 2])

    def filled(self) -> Column:
        return expr(
            f"coalesce(double(`{self.feature}`), {double_literal(self.median)})"
        )

    def locate(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, values, side="right").astype(np.uint8)


@dataclass(frozen=True, eq=False)
class Grid:
    """Binned data. ``cells`` has one-byte bins packed into bigints, ``n_rows`` and ``n_hits``."""

    bins: list[Bins]
    cells: DataFrame
    n_cells: int
    n_rows: int
    n_hits: int

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str], n_bins: int) -> Grid:
        """Build a grid from exact quantiles, so the result is independent of partitioning."""
        # Import lazily: every Python worker loads this module, and Spark ML adds over a second.
        from pyspark.ml.feature import Bucketizer

        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"a feature can have 2 to {MAX_BINS} bins")
        cumulative_counts = add_cumulative_counts(
            count_values(rows, features, as_type="double")
        )
        quantiles = (
            compute_quantiles(cumulative_counts, n_bins)
            .select("attribute", "lower")
            .collect()
        )
        bins = [
            Bins.from_quantiles(
                name, sorted(value for feature, value in quantiles if feature == name)
            )
            for name in features
        ]
        # The extra split meets Bucketizer's minimum of three when a feature has no edges.
        binned = Bucketizer(
            splitsArray=[
                [-math.inf, *b.edges, sys.float_info.max, math.inf] for b in bins
            ],
            inputCols=[f"_{name}" for name in features],
            outputCols=list(features),
        ).transform(
            rows.select("response", *(b.filled().alias(f"_{b.feature}") for b in bins))
        )
        packed_bins = map(_pack_bins, batched(features, _BINS_PER_WORD))
        group_keys = [
            word.alias(f"bins{index}") for index, word in enumerate(packed_bins)
        ]
        aggregations = expr("count(*) AS n_rows"), expr("sum(response) AS n_hits")
        cells, totals = materialize_with_metrics(
            binned.groupBy(group_keys).agg(*aggregations),
            n_cells="count(*)",
            n_rows="coalesce(sum(n_rows), 0)",
            n_hits="coalesce(sum(n_hits), 0)",
        )
        return cls(bins, cells, **totals)

    @property
    def top_bins(self) -> list[int]:
        return [len(binning.edges) for binning in self.bins]

    @cached_property
    def coding(self) -> BinEncoder:
        return BinEncoder(self.top_bins)

    @property
    def cell_hash(self) -> str:
        """SQL expression that hashes a cell's bins and counts."""
        offsets = (
            divmod(feature_index, _BINS_PER_WORD)
            for feature_index in range(len(self.bins))
        )
        bin_exprs = (
            f"int(shiftright(bins{word}, {8 * byte}) & 255)" for word, byte in offsets
        )
        return f"xxhash64({', '.join(bin_exprs)}, n_rows, n_hits)"


def _pack_bins(features: Sequence[str]) -> Column:
    """Pack several bin columns into one key, which is far cheaper to group, shuffle and write."""
    shifted = (
        f"shiftleft(bigint(`{name}`), {8 * byte})" for byte, name in enumerate(features)
    )
    return expr(" | ".join(shifted))
