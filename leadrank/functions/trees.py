"""NumPy helpers for growing decision trees level by level from aggregated histograms.

The input is a ``bins`` matrix of shape (n_features, n_rows), plus a *target* and a *weight* per
row. Using their sums, a leaf predicts ``target / (weight + l2)``, and a split's gain is the
increase in total ``target**2 / (weight + l2)``. With positive and total customer counts, these are
the leaf's positive rate and half the Gini decrease; with residuals and Hessians, a Newton step.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

DEFAULT_BINS = 32
# Bins are stored as uint8, and the largest value is reserved as the sentinel threshold for leaves.
MAX_BINS = 255
MIN_GAIN = 1e-9
_TOP_LEVELS = 6
_TOP_NODES = (2 << _TOP_LEVELS) - 1


@dataclass(frozen=True)
class Tree:
    """A tree as per-node arrays. Bins above ``cut`` go to ``left + 1``; a leaf points to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    gain_by_feature: np.ndarray

    @property
    def n_leaves(self) -> int:
        return (len(self.left) + 1) // 2

    def crown(self) -> Tree:
        """Return the tree truncated to its first nodes, covering at least the top levels."""
        node = np.arange(min(len(self.left), _TOP_NODES))
        has_children = self.left[node] < _TOP_NODES
        cut = np.where(has_children, self.cut[node], MAX_BINS)
        left = np.where(has_children, self.left[node], node)
        return replace(
            self, feature=self.feature[node], cut=cut, left=left, value=self.value[node]
        )

    def leaves(
        self, bins: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf, resuming from ``start_nodes`` (:meth:`crown` leaves) if given."""
        if start_nodes is not None and len(self.left) <= _TOP_NODES:
            return start_nodes
        row = np.arange(bins.shape[1])
        node, level = (
            (np.zeros_like(row), 0)
            if start_nodes is None
            else (start_nodes, _TOP_LEVELS)
        )
        offset = self.feature.astype(np.intp) * len(row)
        left = self.left.astype(np.intp)
        for _ in range(level, self.depth):
            node = left.take(node) + (
                bins.take(offset.take(node) + row) > self.cut.take(node)
            )
        return node

    def predict(
        self, bins: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        return self.value.take(self.leaves(bins, start_nodes))

    def branched(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> Tree:
        """Return a copy one level deeper with ``leaves`` split. New leaves have value 0."""
        children = len(self.left) + np.arange(2 * len(leaves), dtype=np.int32)
        old = (self.feature, self.cut, self.left, self.value)
        features, thresholds, lefts, values = map(
            np.concatenate, zip(old, _init_leaf_arrays(children))
        )
        features[leaves], thresholds[leaves], lefts[leaves] = (
            feature,
            threshold,
            children[::2],
        )
        gains = self.gain_by_feature + np.bincount(
            feature, gain, len(self.gain_by_feature)
        )
        return Tree(features, thresholds, lefts, values, self.depth + 1, gains)


@dataclass(frozen=True)
class GrowthParams:
    max_depth: int | None
    min_leaf_weight: float
    n_bins: int
    max_leaves: int | None = None
    l2: float = 0.0
    shrinkage: float = 1.0
    # Grow an oblivious tree: all leaves in a level share the split with the highest total gain.
    symmetric: bool = False
    # Sample this many features per split, optionally with a single random threshold for each.
    features_per_split: int | None = None
    random_cuts: bool = False
    # Only valid when the target is a count.
    close_pure_leaves: bool = False


@dataclass(frozen=True)
class TreeBuilder:
    """State of a growing tree. ``low`` and ``high`` are the bin bounds of each ``open`` leaf.

    Only ``measured`` leaves have their histograms computed from the data. ``siblings`` holds pairs
    of indices into ``open``. The first, lower-weight sibling is measured, and the other is derived
    by histogram subtraction from ``parents``. Leading open leaves that the previous level did not
    split are not measured either: their histograms are cached in ``known``.
    """

    rule: GrowthParams
    seed: tuple[int, ...]
    tree: Tree
    open: np.ndarray
    low: np.ndarray
    high: np.ndarray
    siblings: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), int))
    parents: np.ndarray | None = None
    n_known: int = 0
    known: np.ndarray | None = None

    @classmethod
    def plant(
        cls, params: GrowthParams, max_bin_ids: list[int], seed: tuple[int, ...] = ()
    ) -> TreeBuilder:
        root = np.zeros(1, dtype=np.int32)
        initial_tree = Tree(*_init_leaf_arrays(root), 0, np.zeros(len(max_bin_ids)))
        high = np.array([max_bin_ids], dtype=np.uint8)
        return cls(params, seed, initial_tree, root, np.zeros_like(high), high)

    @property
    def finished(self) -> bool:
        full = (
            self.tree.depth == self.rule.max_depth
            or self.tree.n_leaves == self.rule.max_leaves
        )
        return full or not len(self.open)

    @property
    def measured(self) -> np.ndarray:
        return np.delete(np.arange(len(self.open)), self.siblings[1])[self.n_known :]

    def for_measuring(self) -> TreeBuilder:
        """Return a lightweight copy, without cached histograms, for the aggregation tasks."""
        return replace(self, parents=None, known=None)

    @property
    def histogram_shape(self) -> tuple[int, int, int, int]:
        """The shape (target/weight, measured leaf, candidate feature, bin or random split side)."""
        n_features = self.rule.features_per_split or self.low.shape[1]
        return (
            2,
            len(self.measured),
            n_features,
            2 if self.rule.random_cuts else self.rule.n_bins,
        )

    def trials(self) -> tuple[np.ndarray | None, np.ndarray | None]:
        """Sample features and thresholds per open leaf, if enabled. Deterministic across tasks."""
        if not self.rule.features_per_split:
            return None, None
        rng = np.random.default_rng([*self.seed, self.tree.depth])
        is_constant = self.low == self.high
        shuffled = np.argsort(rng.random(self.low.shape) + is_constant, axis=1)
        features = shuffled[:, : self.rule.features_per_split]
        if not self.rule.random_cuts:
            return features, None
        low, high = (
            np.take_along_axis(bound, features, 1) for bound in (self.low, self.high)
        )
        return features, (low + rng.random(features.shape) * (high - low)).astype(
            np.uint8
        )

    def grow(self, histogram: np.ndarray) -> TreeBuilder:
        """Split the open leaves with positive gain, given the histogram over all rows."""
        histogram = self._completed(histogram)
        totals = histogram[:, :, 0].sum(axis=-1)
        gain, feature, threshold, left_sums = self._best_splits(histogram, totals)
        split = self._chosen(gain)
        feature = feature[split]
        threshold = threshold[split]
        left_sums = left_sums[:, split]
        tree = self.tree.branched(self.open[split], feature, threshold, gain[split])

        # Unsplit leaves come first, then each pair of children, initialized from their parent.
        unsplit = np.delete(np.arange(len(self.open)), split)
        source_idx = np.concatenate([unsplit, np.repeat(split, 2)])
        leaves = np.concatenate([self.open[unsplit], tree.left[len(self.tree.left) :]])
        sums = totals[:, source_idx]
        low = self.low[source_idx]
        high = self.high[source_idx]
        left = len(unsplit) + 2 * np.arange(len(split))
        sums[:, left], sums[:, left + 1] = left_sums, totals[:, split] - left_sums
        high[left, feature], low[left + 1, feature] = threshold, threshold + 1

        target, weight = sums
        tree.value[leaves] = self.rule.shrinkage * target / self._padded(weight)
        is_open = (weight >= 2 * self.rule.min_leaf_weight) & (low < high).any(axis=1)
        # An unsplit leaf stays open only if the next level evaluates different candidate splits.
        retry_unsplit = (
            self.rule.features_per_split or self.rule.symmetric and len(split)
        )
        is_open[: len(unsplit)] &= bool(retry_unsplit)
        if self.rule.close_pure_leaves:
            is_open &= (target > 0) & (target < weight)
        builder = TreeBuilder(
            self.rule, self.seed, tree, leaves[is_open], low[is_open], high[is_open]
        )
        if self.rule.features_per_split:
            return builder
        both_open = is_open[left] & is_open[left + 1]
        left_open_idx = np.cumsum(is_open)[left] - 1
        left_heavier = weight[left] > weight[left + 1]
        pairs = np.stack([left_open_idx + left_heavier, left_open_idx + ~left_heavier])[
            :, both_open
        ]
        builder = replace(
            builder, siblings=pairs, parents=histogram[:, split[both_open]]
        )
        # Each pass over the data needs at least one measured leaf.
        cached_idx = unsplit[is_open[: len(unsplit)]][: len(builder.open) - 1]
        return replace(builder, n_known=len(cached_idx), known=histogram[:, cached_idx])

    def _completed(self, partial_histogram: np.ndarray) -> np.ndarray:
        if partial_histogram.shape[1] == len(self.open):
            return partial_histogram
        histogram = np.empty((2, len(self.open), *partial_histogram.shape[2:]))
        histogram[:, : self.n_known] = self.known
        histogram[:, self.measured] = partial_histogram
        histogram[:, self.siblings[1]] = self.parents - histogram[:, self.siblings[0]]
        return histogram

    def _chosen(self, gain: np.ndarray) -> np.ndarray:
        """Select open leaves with positive gain, keeping the best that fit in ``max_leaves``."""
        candidates = np.argsort(-gain, kind="stable")[
            : np.count_nonzero(gain > MIN_GAIN)
        ]
        if self.rule.max_leaves:
            candidates = candidates[: self.rule.max_leaves - self.tree.n_leaves]
        return np.sort(candidates)

    def _padded(self, weight: np.ndarray) -> np.ndarray:
        return np.maximum(weight + self.rule.l2, MIN_GAIN)

    def _best_splits(
        self, histogram: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each open leaf's best split as (gain, feature, threshold, left child sums)."""
        left = histogram.cumsum(axis=-1)[..., :-1]
        right = totals[..., None, None] - left
        gains = left[0] ** 2 / self._padded(left[1]) + right[0] ** 2 / self._padded(
            right[1]
        )
        gains -= (totals[0] ** 2 / self._padded(totals[1]))[:, None, None]
        gains[np.minimum(left[1], right[1]) < self.rule.min_leaf_weight] = 0
        leaf = np.arange(len(self.open))
        scores = gains.reshape(len(leaf), -1)
        if self.rule.symmetric:
            scores = np.broadcast_to(scores.clip(min=0).sum(axis=0), scores.shape)
        feat_idx, bin_idx = np.divmod(scores.argmax(axis=1), gains.shape[2])
        features, thresholds = self.trials()
        feature = feat_idx if features is None else features[leaf, feat_idx]
        threshold = bin_idx if thresholds is None else thresholds[leaf, feat_idx]
        return (
            gains[leaf, feat_idx, bin_idx],
            feature,
            threshold,
            left[:, leaf, feat_idx, bin_idx],
        )


def _init_leaf_arrays(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (feature, cut, left, value) arrays for new leaves, with a threshold no bin exceeds."""
    count = len(nodes)
    return (
        np.zeros(count, np.int16),
        np.full(count, MAX_BINS, np.uint8),
        nodes,
        np.zeros(count),
    )
