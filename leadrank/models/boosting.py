"""Gradient-boosted trees with logistic loss.

Trees are built sequentially, so every split uses the residuals of all earlier trees. This takes
one pass per level of each tree; all hyperparameter settings and folds share those passes.
"""

from __future__ import annotations

import itertools
import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from leadrank.functions.histograms import AllFeatureHistogram
from leadrank.functions.lookups import (
    BinEncoder,
    SumTable,
    TreeLookup,
    get_value_lookup,
)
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
from leadrank.sources.scratch import new_scratch_path

# Finished trees are applied on the fly, and added to the cached margins at this interval.
PASSES_PER_REFRESH = 24
REFRESHES_PER_CHECKPOINT = 8
SECONDS_PER_DRAFT = 60
# Most levels process about a third of a batch, so batches can be larger than for a random forest.
CELLS_PER_SELECTION = 48_000
# Multiples of this value sum exactly, so the model does not depend on summation order.
RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class Boosting(Learner):
    """Boosting with Newton leaf values. It does no sampling, so it is deterministic without a seed.

    Trees grow level-wise until they reach ``max_depth`` levels or ``max_leaves`` leaves, or no
    split has positive gain. In a ``symmetric`` tree, all nodes of a level share one split.
    """

    iterations: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int | None = None
    l2: float = 1.0
    min_leaf_curvature: float = 1.0
    symmetric: bool = False
    n_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        limits = [self.max_depth, self.max_leaves and self.max_leaves - 1]
        if (
            min(self.iterations, min((n for n in limits if n is not None), default=0))
            < 1
        ):
            raise ValueError(
                "boosting needs an iteration, and a limit on either depth or leaves"
            )

    def fit(self, training_set: TrainingSet) -> TreeEnsemble:
        return dict(self.fit_many([(self, training_set)]))[0]

    @classmethod
    def fit_many(
        cls,
        fits: Sequence[tuple[Boosting, TrainingSet]],
        checkpoints: Sequence[TrainingCheckpoint] = (),
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        """Fit several models, deduplicating fits that differ only in an unreachable tree limit."""
        indices_by_fit = defaultdict(list)
        for index, (learner, training_set) in enumerate(fits):
            indices_by_fit[learner._with_tightest_limits(), training_set].append(index)
        indices = list(indices_by_fit.values())
        group_checkpoints = (
            [checkpoints[first] for first, *_ in indices] if checkpoints else []
        )
        with closing(
            cls._fit_distinct(list(indices_by_fit), group_checkpoints)
        ) as fitted:
            for model, ensemble in fitted:
                yield from ((index, ensemble) for index in indices[model])

    @staticmethod
    def _fit_distinct(
        fits: Sequence[tuple[Boosting, TrainingSet]],
        checkpoints: Sequence[TrainingCheckpoint],
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        spark = fits[0][1].rows.sparkSession
        grids = run_concurrently(spark, lambda fit: fit[1].grid(fit[0].n_bins), fits)
        margin_cache = _MarginCache(spark, grids)
        restored = run_concurrently(
            spark, lambda checkpoint: checkpoint.load(spark, TreeEnsemble), checkpoints
        )
        for model, ensemble in enumerate(restored):
            if ensemble:
                margin_cache.trees[model] += ensemble.trees
        unfinished = {model: learner for model, (learner, _) in enumerate(fits)}
        growing: dict[int, TreeBuilder] = {}
        last_checkpoint_time = time.monotonic()

        def save_checkpoint(model: int) -> None:
            checkpoints[model].save(spark, margin_cache.ensemble(model))

        try:
            for step in itertools.count():
                for model in sorted(unfinished.keys() - growing.keys()):
                    if len(margin_cache.trees[model]) < unfinished[model].iterations:
                        growth_params = unfinished[model]._rule()
                        growing[model] = TreeBuilder.plant(
                            growth_params, grids[model].top_bins
                        )
                    else:
                        del unfinished[model]
                        yield model, margin_cache.ensemble(model)
                if not growing:
                    return
                growing = margin_cache.deepen(
                    growing, refresh=step % PASSES_PER_REFRESH == 0
                )
                for model in [
                    model for model, builder in growing.items() if builder.finished
                ]:
                    margin_cache.trees[model].append(growing.pop(model).tree)
                if (
                    checkpoints
                    and time.monotonic() - last_checkpoint_time >= SECONDS_PER_DRAFT
                ):
                    run_concurrently(spark, save_checkpoint, unfinished)
                    last_checkpoint_time = time.monotonic()
        finally:
            margin_cache.shards.unpersist()

    def _with_tightest_limits(self) -> Boosting:
        leaves = self.max_leaves or math.inf
        depth = min(self.max_depth or math.inf, leaves - 1)
        return replace(self, max_depth=depth, max_leaves=min(leaves, 2**depth))

    def _rule(self) -> GrowthParams:
        return GrowthParams(
            self.max_depth,
            min_leaf_weight=self.min_leaf_curvature,
            n_bins=self.n_bins,
            max_leaves=self.max_leaves,
            l2=self.l2,
            shrinkage=self.learning_rate,
            symmetric=self.symmetric,
        )


def _base_margin(grid: Grid) -> float:
    """Return the log-odds of response 1, kept finite when a class is absent."""
    epsilon = 1e-6
    return math.log((grid.n_hits or epsilon) / (grid.n_rows - grid.n_hits or epsilon))


@dataclass(frozen=True)
class _MarginUpdate:
    """The pending trees that have not yet been applied to a model's margins.

    Until margins are cached, they start from the ``table`` of the earliest trees, or from ``base``.
    """

    base: float
    coding: BinEncoder
    trees: list[Tree]
    table: SumTable | None = None

    def margins(
        self, codes: np.ndarray, cached: np.ndarray | None = None
    ) -> np.ndarray:
        initial_margins = self._uncached(codes) if cached is None else cached
        return sum((lookup(codes) for lookup in self._lookups), initial_margins)

    @cached_property
    def _uncached(self) -> Callable[[np.ndarray], np.ndarray]:
        table = self.table or SumTable.constant(self.base, len(self.coding.widths))
        return table.lookup(self.coding)

    @cached_property
    def _lookups(self) -> list[TreeLookup]:
        return [get_value_lookup(tree, self.coding) for tree in self.trees]


class _MarginCache:
    """Tracks every cell's log-odds under each model's finished ``trees``.

    Small trees and low learning rates use few distinct split thresholds, so their margins fit in
    one small lookup table. Margins are cached with the shards only once a model exceeds its table.
    """

    def __init__(self, spark: SparkSession, grids: Sequence[Grid]) -> None:
        self.shards: RDD[Shard] = load_shards(grids)
        self.trees: list[list[Tree]] = [[] for _ in grids]
        self._spark, self._grids = spark, grids
        self._tables = {
            model: SumTable.constant(_base_margin(grid), len(grid.bins))
            for model, grid in enumerate(grids)
        }
        self._outgrown: set[int] = set()
        self._n_applied = [0] * len(grids)
        self._refreshes = 0

    def ensemble(self, model: int) -> TreeEnsemble:
        grid = self._grids[model]
        return TreeEnsemble(grid.bins, self.trees[model], _base_margin(grid))

    def deepen(
        self, growing: Mapping[int, TreeBuilder], refresh: bool
    ) -> dict[int, TreeBuilder]:
        """Grow each tree by one level using the current residuals."""
        for model in growing.keys() - self._outgrown:
            self._tabulate(model)
        previous_shards = self.shards
        if refresh and any(self.trees):
            self._refresh(self._updates(growing))
        task_builders = {
            model: builder.for_measuring() for model, builder in growing.items()
        }
        compute_histograms = partial(
            _compute_histograms, task_builders, self._updates(growing)
        )
        updated_builders = grow_one_level(
            self.shards, self._grids, growing, compute_histograms
        )
        if previous_shards is not self.shards:
            previous_shards.unpersist()
        return updated_builders

    def _tabulate(self, model: int) -> None:
        for tree in self.trees[model][self._n_applied[model] :]:
            if not (table := self._tables[model].plus(tree)):
                self._outgrown.add(model)
                return
            self._tables[model] = table
            self._n_applied[model] += 1

    def _updates(self, growing: Mapping[int, TreeBuilder]) -> dict[int, _MarginUpdate]:
        return {model: self._update(model) for model in growing}

    def _update(self, model: int) -> _MarginUpdate:
        grid = self._grids[model]
        pending_trees = self.trees[model][self._n_applied[model] :]
        return _MarginUpdate(
            _base_margin(grid), grid.coding, pending_trees, self._tables.get(model)
        )

    def _refresh(self, updates: Mapping[int, _MarginUpdate]) -> None:
        self.shards = self.shards.map(partial(_apply_margin_updates, updates))
        self.shards.persist(SHARD_STORAGE)
        self._n_applied = list(map(len, self.trees))
        for model in self._outgrown:
            self._tables.pop(model, None)
        self._refreshes += 1
        if self._refreshes % REFRESHES_PER_CHECKPOINT == 0:
            if not self.shards.context.getCheckpointDir():
                self.shards.context.setCheckpointDir(
                    new_scratch_path(self._spark, "checkpoints")
                )
            self.shards.checkpoint()


def _encode_shard(shard: Shard, encoder: BinEncoder) -> Shard:
    if shard.codes is not None:
        return shard
    return replace(shard, bins=None, codes=encoder.encode(shard.bins))


def _apply_margin_updates(updates: Mapping[int, _MarginUpdate], shard: Shard) -> Shard:
    margins, codes = {}, None
    for model in updates.keys() & shard.models:
        update = updates[model]
        if codes is None:
            shard = _encode_shard(shard, update.coding)
            codes = shard.codes.astype(np.intp)
        if update.trees or model in shard.margins:
            margins[model] = update.margins(codes, shard.margins.get(model))
    return replace(shard, margins=margins)


def _compute_histograms(
    growing: Mapping[int, TreeBuilder],
    updates: Mapping[int, _MarginUpdate],
    models: Sequence[int],
    shards: Iterator[Shard],
) -> Iterator[tuple[int, np.ndarray]]:
    """Accumulate histograms one shard at a time, using only the cells needed for this level."""
    if not (models := sorted(growing.keys() & models)):
        return
    encoder = updates[models[0]].coding
    accumulators = {
        model: AllFeatureHistogram(growing[model], encoder) for model in models
    }
    for shard in shards:
        shard_codes = _encode_shard(shard, encoder).codes
        for batch in shard.batches(CELLS_PER_SELECTION):
            cells = (
                shard_codes[:, batch].astype(np.intp),
                shard.n_rows[batch],
                shard.n_hits[batch],
            )
            for model, accumulator in accumulators.items():
                cached = [shard.margins[model][batch]] if model in shard.margins else []
                start, codes, n_rows, n_hits, *cached = accumulator.select(
                    *cells, *cached
                )
                margin = updates[model].margins(codes, *cached)
                accumulator.add(start, codes, _derivatives(margin, n_rows, n_hits))
    for model, accumulator in accumulators.items():
        yield model, accumulator.histogram() * RESOLUTION


def _derivatives(
    margin: np.ndarray, n_rows: np.ndarray, n_hits: np.ndarray
) -> np.ndarray:
    """Return residuals (real part) and Hessians (imaginary part) in whole ``RESOLUTION`` units."""
    # exp costs a third as much as tanh, and its overflow correctly gives probability 0.
    prob = -margin
    with np.errstate(over="ignore"):
        np.exp(prob, out=prob)
    prob += 1
    np.divide(1, prob, out=prob)
    expected = n_rows * prob
    derivatives = np.empty((len(margin), 2))
    np.subtract(n_hits, expected, out=derivatives[:, 0])
    np.multiply(expected, np.subtract(1, prob, out=prob), out=derivatives[:, 1])
    derivatives *= 1 / RESOLUTION
    return np.rint(derivatives, out=derivatives).ravel().view(complex)
