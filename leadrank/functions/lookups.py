"""Vectorized leaf assignment using lookup tables instead of node-by-node tree traversal.

Each leaf covers a box: one range of bins per feature. Every leaf is assigned a bit, and every bin
has a bitmask of the leaves that cover it. The bitwise AND of a row's masks identifies its leaf.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np

from leadrank.functions.trees import MAX_BINS, Tree

N_CODES = 1 << 10
MAX_SUMS = 1 << 13
LEAVES_PER_WORD = 64
_LOOKUP_CACHE_SIZE = 512


class BinEncoder:
    """Pack features into ``groups`` so that each group's bins encode as one code below N_CODES."""

    def __init__(self, max_bin_ids: Sequence[int]) -> None:
        self.widths = [max_bin + 1 for max_bin in max_bin_ids]
        self.groups: list[list[int]] = []
        for feature in np.argsort(self.widths, kind="stable")[::-1].tolist():
            available = [
                grp for grp in self.groups if self.n_codes([*grp, feature]) <= N_CODES
            ]
            if available:
                available[0].append(feature)
            else:
                self.groups.append([feature])

    def n_codes(self, group: Sequence[int]) -> int:
        return math.prod(self.widths[feature] for feature in group)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Encode ``bins`` as an array of codes with shape (n_groups, n_rows)."""
        codes = np.empty((len(self.groups), bins.shape[1]), np.uint16)
        for code, (first, *rest) in zip(codes, self.groups):
            code[:] = bins[first]
            for feature in rest:
                np.add(
                    code * self.widths[feature],
                    bins[feature].astype(np.uint16),
                    out=code,
                )
        return codes


class TreeLookup:
    """Map row codes to their leaf's entry in ``node_values``, six or more levels per lookup."""

    def __init__(
        self, tree: Tree, encoder: BinEncoder, node_values: np.ndarray
    ) -> None:
        self._tiers: list[_LookupTier] = []
        node = subtree = np.zeros(1, int)
        low, end = np.zeros((1, len(encoder.widths)), int), np.array([encoder.widths])
        while (is_internal := tree.cut[node] < MAX_BINS).any():
            source_idx = np.arange(len(node)).repeat(1 + is_internal)
            if np.bincount(subtree[source_idx]).max() > LEAVES_PER_WORD:
                self._tiers.append(_LookupTier(encoder, subtree, low, end))
                subtree = np.arange(len(node))
            right = np.cumsum(1 + is_internal)[is_internal] - 1
            split_nodes = node[is_internal]
            node, subtree, low, end = (
                x[source_idx] for x in (tree.left[node], subtree, low, end)
            )
            node[right] += 1
            feature = tree.feature[split_nodes]
            end[right - 1, feature] = low[right, feature] = tree.cut[split_nodes] + 1
        self._tiers.append(_LookupTier(encoder, subtree, low, end))
        self._by_box = node_values[node]
        # Fast path: small trees often use only one feature group, so codes map directly to values.
        self._by_code = None
        self._group, *other_groups = {
            group_id for tier in self._tiers for group_id in tier.tables
        }
        if not other_groups:
            all_codes = np.arange(encoder.n_codes(encoder.groups[self._group]))
            self._by_code = self(np.tile(all_codes, (len(encoder.groups), 1)))

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if self._by_code is not None:
            return self._by_code.take(codes[self._group], mode="wrap")
        box = None
        for tier in self._tiers:
            box = tier.boxes(codes, box)
        return self._by_box.take(box, mode="wrap")


def get_value_lookup(tree: Tree, encoder: BinEncoder) -> TreeLookup:
    """Return a lookup for the tree's leaf values. Small trees use a per-process LRU cache."""
    if tree.n_leaves > LEAVES_PER_WORD:
        return TreeLookup(tree, encoder, tree.value)
    return _get_cached_lookup(pickle.dumps((tree, encoder)))


@lru_cache(_LOOKUP_CACHE_SIZE)
def _get_cached_lookup(content: bytes) -> TreeLookup:
    tree, encoder = pickle.loads(content)
    return TreeLookup(tree, encoder, tree.value)


class BoxFilter:
    """Match row codes to at most LEAVES_PER_WORD disjoint boxes, returning row and box indices."""

    def __init__(self, encoder: BinEncoder, low: np.ndarray, high: np.ndarray) -> None:
        self._tier = _LookupTier(
            encoder, np.zeros(len(low), int), low.astype(int), high.astype(int) + 1
        )

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = self._tier.bits(codes, None)
        rows = np.flatnonzero(bits != 0)
        return rows, np.bitwise_count(bits.take(rows, mode="wrap") - 1).astype(np.intp)


class _LookupTier:
    """Bitmask tables for boxes with bin ranges [low, end), grouped by the subtree they divide."""

    def __init__(
        self, encoder: BinEncoder, subtree: np.ndarray, low: np.ndarray, end: np.ndarray
    ) -> None:
        self._first = np.searchsorted(subtree, np.arange(subtree[-1] + 1))
        bit_idx = np.arange(len(subtree)) - self._first[subtree]
        mask_dtype = np.min_scalar_type(1 << int(bit_idx.max()))
        bit = (1 << bit_idx.astype(mask_dtype)).repeat(low.shape[1])
        deltas = np.zeros(
            (len(self._first), low.shape[1], max(encoder.widths) + 1), mask_dtype
        )
        offset = (
            subtree[:, None] * low.shape[1] + np.arange(low.shape[1])
        ) * deltas.shape[2]
        np.add.at(deltas.ravel(), (offset + low).ravel(), bit)
        np.subtract.at(deltas.ravel(), (offset + end).ravel(), bit)
        masks = deltas.cumsum(axis=2, dtype=mask_dtype)
        split_feats = set(
            np.flatnonzero((end - low < encoder.widths).any(axis=0)).tolist()
        ) or {0}
        self.tables = {}
        for group_id, group in enumerate(encoder.groups):
            if split_feats.intersection(group):
                joint, *rest = (
                    masks[:, feat, : encoder.widths[feat]] for feat in group[::-1]
                )
                for mask in rest:
                    joint = (mask[:, :, None] & joint[:, None]).reshape(len(joint), -1)
                self.tables[group_id] = np.zeros((len(joint), N_CODES), mask_dtype)
                self.tables[group_id][:, : joint.shape[1]] = joint

    def bits(self, codes: np.ndarray, subtree: np.ndarray | None) -> np.ndarray:
        """Return the bitmask of each row's box, or 0 if the row is outside all boxes."""
        offset = None if subtree is None else subtree * N_CODES
        masks = (
            table.take(
                codes[group_id] if offset is None else codes[group_id] + offset,
                mode="wrap",
            )
            for group_id, table in self.tables.items()
        )
        return reduce(np.bitwise_and, masks)

    def boxes(self, codes: np.ndarray, subtree: np.ndarray | None) -> np.ndarray:
        """Return each row's box index, given its box in the previous tier, if any."""
        box = np.bitwise_count(self.bits(codes, subtree) - 1).astype(np.intp)
        if subtree is not None:
            box += self._first.take(subtree, mode="wrap")
        return box


@dataclass(frozen=True)
class SumTable:
    """Summed predictions of trees with few distinct thresholds, one per box defined by ``cuts``."""

    cuts: list[np.ndarray]
    sums: np.ndarray

    @classmethod
    def constant(cls, value: float, n_features: int) -> SumTable:
        return cls([np.zeros(0, np.uint8)] * n_features, np.array([value]))

    def plus(self, tree: Tree) -> SumTable | None:
        """Return a new table that includes ``tree``, or None if it would exceed MAX_SUMS boxes."""
        bin_edges = [
            np.union1d(
                edges, tree.cut[(tree.feature == feature) & (tree.cut < MAX_BINS)]
            )
            for feature, edges in enumerate(self.cuts)
        ]
        n_boxes = math.prod(len(edges) + 1 for edges in bin_edges)
        if n_boxes > MAX_SUMS:
            return None
        quotient = np.arange(n_boxes)
        lower_bounds = np.empty((len(bin_edges), n_boxes), np.uint8)
        for lower_bound, edges in zip(lower_bounds, bin_edges):
            quotient, interval_idx = np.divmod(quotient, len(edges) + 1)
            lower_bound[:] = np.append(0, edges + 1)[interval_idx]
        parent_boxes = sum(map(np.take, self._steps(), lower_bounds))
        return SumTable(bin_edges, self.sums[parent_boxes] + tree.predict(lower_bounds))

    def lookup(self, encoder: BinEncoder) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps row codes to their summed predictions."""
        offsets = [
            offset[:width] for offset, width in zip(self._steps(), encoder.widths)
        ]
        joint = [
            reduce(np.add.outer, (offsets[feat] for feat in grp))
            for grp in encoder.groups
        ]
        split_groups = [
            group_id for group_id, table in enumerate(joint) if table.any()
        ] or [0]

        def lookup_sums(codes: np.ndarray) -> np.ndarray:
            group_offsets = (
                joint[idx].take(codes[idx], mode="wrap") for idx in split_groups
            )
            return self.sums.take(reduce(np.add, group_offsets), mode="wrap")

        return lookup_sums

    def _steps(self) -> list[np.ndarray]:
        """Return the offset that each feature and bin contributes to the flat box index."""
        strides = np.cumprod([1, *(len(edges) + 1 for edges in self.cuts)])
        bins = np.arange(MAX_BINS)
        return [
            stride * edges.searchsorted(bins)
            for stride, edges in zip(strides, self.cuts)
        ]
