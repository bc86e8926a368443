"""Test the task count and data volume of tree training passes as the shard count grows."""

import pickle
import threading
import weakref

import numpy as np
import pytest
from pyspark import RDD

from leadrank.functions import lookups
from leadrank.functions.trees import GrowthParams, TreeBuilder
from leadrank.models import boosting, forest, tree_passes
from leadrank.models.base import TrainingCheckpoint
from leadrank.models.boosting import Boosting
from leadrank.models.ensemble import TreeEnsemble
from leadrank.models.forest import Forest
from leadrank.models.grid import Grid
from leadrank.models.training_set import TrainingSet


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    features = [
        f"pmod(hash(id, {modulus}), {modulus}) AS x{modulus}"
        for modulus in (2, 3, 20, 30)
    ]
    df = spark.range(4_000).selectExpr("id", *features)
    response_expr = "bigint(pmod(hash(id), 60) < x20 + x2 * x30) AS response"
    return TrainingSet(df.selectExpr("*", response_expr), df.columns[1:])


@pytest.fixture
def many_shards(training, monkeypatch) -> None:
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 100)
    assert tree_passes.shard_count(training.grid()) == 32


def test_more_shards_keep_task_count_bounded_and_trees_unchanged(
    spark, training, monkeypatch, results_of
):
    learner = Boosting(iterations=3, max_leaves=8)
    expected_trees = learner.fit(training).trees
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 100)
    shard_rdds = results_of(boosting, "load_shards")
    for tree, expected in zip(learner.fit(training).trees, expected_trees, strict=True):
        assert np.array_equal(tree.cut, expected.cut) and np.array_equal(
            tree.value, expected.value
        )
    assert shard_rdds[0].count() == 32
    assert shard_rdds[0].getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.usefixtures("many_shards")
def test_task_merges_shards_into_one_histogram_per_tree(spark, training, results_of):
    n_trees = 2 * spark.sparkContext.defaultParallelism
    collected = results_of(RDD, "collect")
    Forest(n_trees, max_depth=2, resample=True).fit(training)
    assert list(map(len, collected)) == [n_trees] * 2


@pytest.mark.usefixtures("many_shards")
def test_empty_bins_are_not_sent_to_driver(spark, training, results_of):
    collected = results_of(RDD, "collect")
    Boosting(iterations=1, max_depth=1, n_bins=32).fit(training)
    dense_histogram_bytes = 2 * 8 * len(training.features) * 32
    n_tasks = min(32, spark.sparkContext.defaultParallelism)
    assert len(pickle.dumps(collected)) < 0.75 * n_tasks * dense_histogram_bytes


def test_boosting_pass_releases_each_shard_after_aggregation(training):
    grid = training.grid()
    margin_refs = []
    live_counts = []

    def generate_shards():
        for index in range(10):
            live_counts.append(sum(ref() is not None for ref in margin_refs))
            margin, ones = np.zeros(50), np.ones(50, np.uint8)
            margin_refs.append(weakref.ref(margin))
            yield tree_passes.Shard(
                index, (0,), np.stack([ones] * 4), ones, ones, {0: margin}
            )

    builders = {0: TreeBuilder.plant(GrowthParams(1, 1, 32), grid.top_bins)}
    updates = {0: boosting._MarginUpdate(0.0, grid.coding, [])}
    histogram = dict(
        boosting._compute_histograms(builders, updates, (0,), generate_shards())
    )[0]
    assert histogram[:, 0, 0, 1].tolist() == [250, 125] and max(live_counts) == 1


@pytest.mark.usefixtures("many_shards")
def test_bootstrap_sample_is_drawn_once_per_tree_and_independent_of_grouping(
    spark, training, monkeypatch
):
    learner = Forest(5, max_depth=3, resample=True)
    original_resampled = forest._resampled
    expected_trees = learner.fit(training).trees
    draw_count = spark.sparkContext.accumulator(0)

    def resample_and_count(seeds, shard):
        shard = original_resampled(seeds, shard)
        assert len(seeds) <= 3
        draw_count.add(len(shard.drawn))
        return shard

    monkeypatch.setattr(forest, "_resampled", resample_and_count)
    monkeypatch.setattr(forest, "MIN_TREES_PER_GROUP", 1)
    monkeypatch.setattr(forest, "MAX_CACHED_DRAWS", 3 * training.grid().n_cells)
    for tree, expected in zip(learner.fit(training).trees, expected_trees, strict=True):
        assert np.array_equal(tree.cut, expected.cut) and np.array_equal(
            tree.value, expected.value
        )
    assert draw_count.value == 5 * 32


@pytest.mark.parametrize(
    "millions, n_models, n_tasks",
    [(17, 1, 12), (17, 100, 12), (90, 1, 12), (90, 100, 48)],
)
def test_pass_uses_minimum_task_waves_for_cell_count(millions, n_models, n_tasks):
    grid = Grid([], None, n_cells=millions * 10**6, n_rows=0, n_hits=0)
    assert tree_passes._layout([grid] * n_models, cores=12) == (n_tasks, 1)


def test_collected_result_count_does_not_grow_with_many_tasks(
    training, monkeypatch, results_of
):
    learner = Boosting(iterations=1, max_depth=2)
    expected = learner.fit(training).trees[0]
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 100)
    monkeypatch.setattr(tree_passes, "_layout", lambda grids, cores: (32, 1))
    collected = results_of(RDD, "collect")
    tree = learner.fit(training).trees[0]
    assert list(map(len, collected)) == [1, 1]
    assert np.array_equal(tree.cut, expected.cut) and np.array_equal(
        tree.value, expected.value
    )


@pytest.mark.parametrize(
    "learner", [Boosting(2, max_depth=1), Forest(1, 1, resample=True)]
)
def test_shards_are_cached_with_deserialized_storage_level(
    training, monkeypatch, learner
):
    storage_levels, original_persist = [], RDD.persist

    def record_and_persist(shards, level):
        storage_levels.append(level)
        return original_persist(shards, level)

    monkeypatch.setattr(RDD, "persist", record_and_persist)
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 1)
    learner.fit(training)
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


def test_margins_are_cached_only_above_lookup_limit_without_changing_trees(
    training, monkeypatch
):
    def fit(max_sums: int) -> tuple[list, list[bool]]:
        cached_by_pass = []

        def unpersist_and_grow(shards, *args):
            cached_by_pass.append(bool(shards.first().margins))
            shards.unpersist(blocking=True)
            return tree_passes.grow_one_level(shards, *args)

        monkeypatch.setattr(lookups, "MAX_SUMS", max_sums)
        monkeypatch.setattr(boosting, "grow_one_level", unpersist_and_grow)
        trees = Boosting(4, learning_rate=1, max_depth=2).fit(training).trees
        return [
            (tree.cut.tolist(), tree.value.tolist()) for tree in trees
        ], cached_by_pass

    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 3)
    (trees, cached), (trees_8, cached_8), (trees_1, cached_1) = map(
        fit, [lookups.MAX_SUMS, 8, 1]
    )
    assert trees == trees_8 == trees_1
    assert 0 == sum(cached) < sum(cached_8) < sum(cached_1)


def test_fit_many_deduplicates_equivalent_hyperparameters(training, results_of):
    limits = [(1, 10), (2, 10), (1, 50), (None, 2), (2, 3)]
    learners = [Boosting(1, 0.1, *pair) for pair in limits] + [Boosting(1, 0.2, 1)]
    builders = results_of(TreeBuilder, "plant")
    models = dict(Boosting.fit_many([(learner, training) for learner in learners]))
    trees = [models[index].trees[0] for index in range(6)]
    assert [tree.n_leaves for tree in trees] == [2, 4, 2, 2, 3, 2] and len(
        builders
    ) == 4
    assert trees[5].value == pytest.approx(2 * trees[0].value)


def test_checkpoints_are_saved_concurrently(spark, training, tmp_path, monkeypatch):
    barrier = threading.Barrier(2, timeout=30)
    original_save = TrainingCheckpoint.save

    def save_after_barrier(*args):
        barrier.wait()
        original_save(*args)

    monkeypatch.setattr(TrainingCheckpoint, "save", save_after_barrier)
    monkeypatch.setattr(boosting, "SECONDS_PER_DRAFT", 0)
    checkpoints = [
        TrainingCheckpoint(str(tmp_path / name), "stamp") for name in ("slow", "fast")
    ]
    fits = [(Boosting(1, rate, max_depth=1), training) for rate in (0.1, 0.3)]
    for index, model in Boosting.fit_many(fits, checkpoints):
        saved_model = checkpoints[index].load(spark, TreeEnsemble)
        assert np.array_equal(saved_model.trees[0].value, model.trees[0].value)
