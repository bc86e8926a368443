"""Histograms for finding a tree's next level of splits, accumulated over batches of rows.

Each row's target and weight are packed into one complex number, so one operation sums both.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import numpy as np

from leadrank.functions.lookups import (
    LEAVES_PER_WORD,
    N_CODES,
    BoxFilter,
    BinEncoder,
    TreeLookup,
)
from leadrank.functions.trees import TreeBuilder

_SPLITS_PER_TABLE = 4


def build_histogram_weights(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    packed_weights = np.empty(len(target), complex)
    packed_weights.real, packed_weights.imag = target, weight
    return packed_weights


def to_row_major(bins: np.ndarray) -> np.ndarray:
    """Transpose ``bins`` to row-major order, padding each row to a multiple of eight bytes."""
    rows = np.zeros((bins.shape[1], _padded(len(bins))), np.uint8)
    rows[:, : len(bins)] = bins.T
    return rows


def _padded(n_features: int) -> int:
    return n_features + -n_features % 8


def _slots(builder: TreeBuilder, encoder: BinEncoder) -> TreeLookup:
    """Map each measured leaf to its own histogram slot and all others to a shared last slot."""
    measured = builder.open[builder.measured]
    slot_by_node = np.full(len(builder.tree.left), len(measured))
    slot_by_node[measured] = np.arange(len(measured))
    return TreeLookup(builder.tree, encoder, slot_by_node)


def _build_row_selector(
    builder: TreeBuilder, encoder: BinEncoder
) -> Callable[[np.ndarray], tuple]:
    """Build a function mapping row codes to the indices and slots of rows in measured leaves."""
    measured = builder.measured
    if len(measured) <= LEAVES_PER_WORD:
        return BoxFilter(encoder, builder.low[measured], builder.high[measured])
    slot_lookup = _slots(builder, encoder)

    def select_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = slot_lookup(codes)
        rows = np.flatnonzero(slot < len(measured))
        return rows, slot[rows]

    return select_rows


class AllFeatureHistogram:
    """Accumulate per-bin sums for every feature, adding each row once per feature group."""

    def __init__(self, builder: TreeBuilder, encoder: BinEncoder) -> None:
        self._shape = builder.histogram_shape
        self._coding = encoder
        self._pick = (
            _build_row_selector(builder, encoder) if builder.tree.depth else None
        )
        self._tables = np.zeros(
            (len(encoder.groups), self._shape[1] * N_CODES), complex
        )

    def select(
        self, codes: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray | int, ...]:
        """Return the table offsets, codes and ``columns`` of the rows in measured leaves."""
        if self._pick is None:
            return 0, codes, *columns
        rows, slot = self._pick(codes)
        return slot * N_CODES, *(
            x.take(rows, -1, mode="wrap") for x in (codes, *columns)
        )

    def add(
        self, offset: np.ndarray | int, codes: np.ndarray, packed_weights: np.ndarray
    ) -> None:
        """Accumulate the rows returned by :meth:`select`."""
        for table, code in zip(self._tables, codes):
            np.add.at(
                table, code if len(table) == N_CODES else offset + code, packed_weights
            )

    def histogram(self) -> np.ndarray:
        histogram = np.zeros(self._shape)
        for group, table in zip(self._coding.groups, self._tables):
            table = table.reshape(-1, N_CODES)[:, : self._coding.n_codes(group)]
            for feature in group:
                table = table.reshape(len(table), self._coding.widths[feature], -1)
                sums = np.einsum("ijk->ij", table)
                table = np.einsum("ijk->ik", table)
                histogram[:, :, feature, : sums.shape[1]] = sums.real, sums.imag
        return histogram


class RandomFeatureHistogram:
    """Accumulate per-bin sums for each leaf's randomly sampled features."""

    def __init__(self, builder: TreeBuilder, encoder: BinEncoder) -> None:
        _, n_slots, n_candidates, n_bins = builder.histogram_shape
        self._slots = _slots(builder, encoder)
        self._features = np.ascontiguousarray(builder.trials()[0].T)
        self._tables = np.zeros((n_candidates, n_slots + 1, n_bins), complex)

    def add(
        self, codes: np.ndarray, rows: np.ndarray, packed_weights: np.ndarray
    ) -> None:
        """Accumulate ``rows`` from :func:`to_row_major`. Closed leaves use the last slot."""
        slot = self._slots(codes)
        offset = slot * self._tables.shape[2]
        row_start = np.arange(0, rows.size, rows.shape[1])
        for features, table in zip(self._features, self._tables):
            flat_idx = features.take(slot, mode="wrap")
            flat_idx += row_start
            np.add(offset, rows.take(flat_idx, mode="wrap"), out=flat_idx)
            np.add.at(table.ravel(), flat_idx, packed_weights)

    def histogram(self) -> np.ndarray:
        sums = self._tables[:, :-1].swapaxes(0, 1)
        return np.array([sums.real, sums.imag])


class RandomSplitHistogram:
    """Accumulate left and right sums for each leaf's random splits, several per joint table."""

    def __init__(self, builder: TreeBuilder, encoder: BinEncoder) -> None:
        self._slots = _slots(builder, encoder)
        features, thresholds = builder.trials()
        self._cuts = np.zeros(
            (len(thresholds) + 1, _padded(len(encoder.widths))), np.uint8
        )
        np.put_along_axis(self._cuts[:-1], features, thresholds, axis=1)
        self._tables = []
        for splits in batched(range(thresholds.shape[1]), _SPLITS_PER_TABLE):
            bits = np.zeros_like(self._cuts)
            np.put_along_axis(
                bits[:-1], features[:, splits], 1 << np.arange(len(splits)), axis=1
            )
            table = np.zeros((len(bits), 1 << len(splits)), complex)
            self._tables.append((bits.view(">i8").astype(np.int64), table))

    def add(
        self, codes: np.ndarray, rows: np.ndarray, packed_weights: np.ndarray
    ) -> None:
        """Accumulate ``rows`` from :func:`to_row_major`. Closed leaves use the last slot."""
        slot = self._slots(codes)
        goes_right = (rows > self._cuts.take(slot, axis=0, mode="wrap")).view("<i8")
        for bits, table in self._tables:
            # Multiplying words of opposite endianness puts their dot product in the top byte.
            side_bits = bits.take(slot, axis=0, mode="wrap")
            side_bits *= goes_right
            side_bits >>= 56
            np.add.at(
                table.ravel(), sum(side_bits.T, slot * table.shape[1]), packed_weights
            )

    def histogram(self) -> np.ndarray:
        split_sums = []
        for _, table in self._tables:
            while table.shape[1] > 1:
                table = table.reshape(len(table), -1, 2)
                split_sums.append(np.einsum("ijk->ik", table[:-1]))
                table = table[..., 0] + table[..., 1]
        sums = np.stack(split_sums, axis=1)
        return np.array([sums.real, sums.imag])
