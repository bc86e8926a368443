"""Random forests and extremely randomised trees, trained level-wise with one pass per level."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD

from leadrank.functions.histograms import (
    RandomSplitHistogram,
    RandomFeatureHistogram,
    build_histogram_weights,
    to_row_major,
)
from leadrank.functions.lookups import BinEncoder
from leadrank.functions.trees import DEFAULT_BINS, GrowthParams, TreeBuilder, Tree
from leadrank.models.base import TrainingCheckpoint, Learner
from leadrank.models.ensemble import TreeEnsemble
from leadrank.models.grid import Grid
from leadrank.models.training_set import TrainingSet
from leadrank.models.tree_passes import (
    SHARD_STORAGE,
    Shard,
    grow_one_level,
    load_shards,
)
from leadrank.session import run_concurrently

# Bootstrap samples are cached during training. Above this many draws, trees are trained in groups.
MAX_CACHED_DRAWS = 300_000_000
MIN_TREES_PER_GROUP = 25
# Inverse CDF of Poisson(1), discretised into 2 ** 16 equally likely outcomes.
_POISSON_LOOKUP_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
)


@dataclass(frozen=True)
class Forest(Learner):
    """Forest learner that splits by Gini impurity on a random subset of sqrt(n_features) features.

    With ``resample``, each tree weights every row by a Poisson(1) draw. This Poisson bootstrap
    needs no coordination between tasks.
    """

    trees: int = 100
    max_depth: int = 12
    min_leaf_rows: int = 1
    resample: bool = False
    random_cuts: bool = False
    seed: int = 42
    n_bins: int = DEFAULT_BINS

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        grid = training.grid(self.n_bins)
        # Trees are independent, so the training passes treat each as a separate model.
        shards = load_shards([grid] * self.trees)
        max_group_size = max(
            MIN_TREES_PER_GROUP, MAX_CACHED_DRAWS // max(grid.n_cells, 1)
        )
        n_groups = math.ceil(self.trees / max_group_size) if self.resample else 1
        fitted_trees: dict[int, Tree] = {}
        try:
            for group_index in range(n_groups):
                fitted_trees |= self._grow(
                    grid, shards, range(group_index, self.trees, n_groups)
                )
        finally:
            shards.unpersist()
        return TreeEnsemble(
            grid.bins, [fitted_trees[tree_id] for tree_id in range(self.trees)]
        )

    @classmethod
    def fit_many(
        cls,
        fits: Sequence[tuple[Forest, TrainingSet]],
        checkpoints: Sequence[TrainingCheckpoint] = (),
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        """Fit sequentially: one forest saturates a cluster, and an interruption loses only one."""
        run_concurrently(
            fits[0][1].rows.sparkSession, lambda fit: fit[1].grid(fit[0].n_bins), fits
        )
        yield from enumerate(forest.fit(training) for forest, training in fits)

    def _grow(
        self, grid: Grid, shards: RDD[Shard], trees: Sequence[int]
    ) -> dict[int, Tree]:
        builders = {tree_id: self._plant(grid.top_bins, tree_id) for tree_id in trees}
        if self.resample:
            seeds = {tree_id: builder.seed for tree_id, builder in builders.items()}
            shards = shards.map(partial(_resampled, seeds)).persist(SHARD_STORAGE)
        try:
            while growing := {
                tree_id: builder
                for tree_id, builder in builders.items()
                if not builder.finished
            }:
                histogram_fn = partial(_compute_histograms, growing, grid.coding)
                builders |= grow_one_level(
                    shards, [grid] * self.trees, growing, histogram_fn
                )
        finally:
            if self.resample:
                shards.unpersist()
        return {tree_id: builder.tree for tree_id, builder in builders.items()}

    def _plant(self, top_bins: list[int], tree_id: int) -> TreeBuilder:
        params = GrowthParams(
            self.max_depth,
            min_leaf_weight=self.min_leaf_rows,
            n_bins=self.n_bins,
            features_per_split=math.ceil(math.sqrt(len(top_bins))),
            random_cuts=self.random_cuts,
            close_pure_leaves=True,
        )
        return TreeBuilder.plant(params, top_bins, (self.seed, tree_id))


def _compute_histograms(
    growing: Mapping[int, TreeBuilder],
    coding: BinEncoder,
    trees: Sequence[int],
    shards: Iterator[Shard],
) -> Iterator[tuple[int, np.ndarray]]:
    """Buffer the task's cells and build one histogram at a time, as deep trees need large tables."""
    buffered_shards = [
        (shard, coding.encode(shard.bins), to_row_major(shard.bins)) for shard in shards
    ]
    for tree_id in growing.keys() & trees:
        histogram_cls = (
            RandomSplitHistogram
            if growing[tree_id].rule.random_cuts
            else RandomFeatureHistogram
        )
        accumulator = histogram_cls(growing[tree_id], coding)
        for shard, codes, rows in buffered_shards:
            n_hits, n_rows = shard.drawn.get(tree_id, (shard.n_hits, shard.n_rows))
            for batch in shard.batches():
                weights = build_histogram_weights(n_hits[batch], n_rows[batch])
                accumulator.add(codes[:, batch].astype(np.intp), rows[batch], weights)
        yield tree_id, accumulator.histogram()


def _resampled(seeds: Mapping[int, tuple[int, ...]], shard: Shard) -> Shard:
    tree_ids = seeds.keys() & shard.models
    return replace(
        shard, drawn={tree_id: _resample(shard, seeds[tree_id]) for tree_id in tree_ids}
    )


def _resample(shard: Shard, seed: tuple[int, ...]) -> np.ndarray:
    """Bootstrap each cell's positive and total counts. Single-row cells use a fast table lookup."""
    rng = np.random.default_rng(np.random.SeedSequence(seed, spawn_key=[shard.index]))
    n_rows = _POISSON_LOOKUP_TABLE.take(
        rng.integers(1 << 16, size=len(shard.n_rows), dtype=np.uint16)
    )
    n_hits = n_rows * shard.n_hits
    multi_row_cells = np.flatnonzero(shard.n_rows > 1)
    hits = shard.n_hits[multi_row_cells]
    n_hits[multi_row_cells] = rng.poisson(hits)
    n_rows[multi_row_cells] = n_hits[multi_row_cells] + rng.poisson(
        shard.n_rows[multi_row_cells] - hits
    )
    return np.stack([n_hits, n_rows]).astype(np.min_scalar_type(n_rows.max()))
