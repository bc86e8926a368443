"""Test histogram-based tree training on Spark against a row-level reference implementation."""

from dataclasses import replace

import numpy as np
import pytest

from leadrank.models import boosting, tree_passes
from leadrank.models.boosting import Boosting
from leadrank.models.catalogue import LEARNERS
from leadrank.models.ensemble import sigmoid
from leadrank.models.forest import Forest
from leadrank.models.grid import Bins
from leadrank.models.training_set import TrainingSet


@pytest.fixture(scope="module")
def training(odd_dataset) -> TrainingSet:
    return odd_dataset.holdout.training


@pytest.fixture(scope="module")
def examples(training):
    """Return the median-imputed feature columns, their bin indices, and the responses."""
    pdf = training.rows.toPandas()
    bins = training.grid().bins
    columns = [
        pdf[binning.feature].fillna(binning.median).to_numpy() for binning in bins
    ]
    return (
        columns,
        np.stack(list(map(Bins.locate, bins, columns))),
        pdf.response.to_numpy(),
    )


def newton_tree(bins, residual, hessian, depth):
    """Fit a reference tree by exhaustive split search and return each row's leaf value."""

    def score(mask):
        return residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = (
        [column <= cutoff for column in bins for cutoff in np.unique(column)]
        if depth
        else []
    )
    valid_splits = [
        left for left in splits if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    best = max(
        valid_splits,
        key=lambda left: round(score(left) + score(~left), 9),
        default=None,
    )
    values = np.full(len(residual), residual.sum() / (hessian.sum() + 1))
    if best is not None and score(best) + score(~best) > score(...):
        for mask in (best, ~best):
            values[mask] = newton_tree(
                bins[:, mask], residual[mask], hessian[mask], depth - 1
            )
    return values


def test_binning_isolates_frequent_values():
    nearly_always_one = Bins.from_quantiles("x", [-1, *[1] * 31, 2])
    assert nearly_always_one.locate(np.array([-1, 0, 1, 2])).tolist() == [0, 0, 1, 2]
    nearly_always_zero = Bins.from_quantiles("x", [*[0] * 32, 1])
    assert nearly_always_zero.locate(np.array([0, 1])).tolist() == [0, 1]
    assert Bins.from_quantiles("x", [5] * 33).edges == []
    assert len(Bins.from_quantiles("x", range(33)).edges) == 31


def test_grid_aggregates_rows_with_identical_bins_and_preserves_counts(
    training, examples
):
    _, bins, response = examples
    grid = training.grid()
    assert (grid.n_rows, grid.n_hits) == (len(response), response.sum())
    assert grid.n_cells == np.unique(bins, axis=1).shape[1] < len(response)


def test_boosting_matches_reference_implementation(training, examples, monkeypatch):
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 30)
    monkeypatch.setattr(tree_passes, "ENOUGH_SHARDS", 4)
    columns, bins, response = examples
    margin = np.full(len(response), np.log(response.mean() / (1 - response.mean())))
    for _ in range(4):
        prob = sigmoid(margin)
        margin += 0.3 * newton_tree(bins, response - prob, prob * (1 - prob), depth=6)
    model = replace(LEARNERS["boosted_deep"], iterations=4).fit(training)
    assert model.predict(columns) == pytest.approx(sigmoid(margin), abs=1e-6)


def test_leafwise_trees_fit_residuals_of_all_previous_trees(
    training, examples, monkeypatch
):
    monkeypatch.setattr(boosting, "REFRESHES_PER_CHECKPOINT", 1)
    _, bins, response = examples
    model = replace(LEARNERS["boosted_leafwise"], iterations=8).fit(training)
    margin = np.full(len(response), model.base_margin)
    assert len(model.trees) == 8
    for tree in model.trees:
        prob = sigmoid(margin)
        leaf_ids = tree.leaves(bins)
        residual = response - prob
        hessian = prob - prob**2
        newton_steps = np.bincount(leaf_ids, residual) / (
            np.bincount(leaf_ids, hessian) + 1
        )
        assert len(set(leaf_ids)) <= 32
        assert tree.predict(bins) == pytest.approx(
            0.1 * newton_steps[leaf_ids], abs=1e-6
        )
        best_stump = newton_tree(bins, residual, hessian, depth=1)
        assert len(set(zip(best_stump, bins[tree.feature[0]] > tree.cut[0]))) == 2
        margin += tree.predict(bins)


def test_tree_without_depth_limit_reaches_max_leaves(spark):
    # Each flag isolates a small group of positives, so the only useful tree is a chain of splits.
    flags = [f"int(id % 20 = {n}) AS flag{n}" for n in range(9)]
    df = spark.range(2_000).selectExpr("id", "bigint(id % 20 < 9) AS response", *flags)
    training_set = TrainingSet(df, df.columns[2:])
    learners = [
        Boosting(iterations=1, max_leaves=8, max_depth=depth) for depth in (None, 4)
    ]
    models = dict(Boosting.fit_many([(learner, training_set) for learner in learners]))
    trees = [models[index].trees[0] for index in (0, 1)]
    assert [(tree.n_leaves, tree.depth) for tree in trees] == [(8, 7), (5, 4)]


@pytest.mark.parametrize("learner", [Boosting(1, max_depth=2), Forest(1, max_depth=2)])
def test_bin_count_is_configurable(training, learner):
    max_edges = max(
        len(bins.edges) for bins in replace(learner, n_bins=200).fit(training).bins
    )
    assert 32 < max_edges < 200


def test_symmetric_trees_have_one_split_per_level(training):
    for tree in Boosting(iterations=2, max_depth=6, symmetric=True).fit(training).trees:
        is_split = tree.left > np.arange(len(tree.left))
        assert (
            len(set(zip(tree.feature[is_split], tree.cut[is_split])))
            <= 6
            < is_split.sum()
        )


def test_forest_leaves_predict_positive_rate_and_gains_sum_to_gini_decrease(
    training, examples
):
    _, bins, response = examples
    model = Forest(trees=6, max_depth=9, random_cuts=True).fit(training)
    assert len({tuple(tree.feature) for tree in model.trees}) == 6
    for tree in model.trees:
        leaf_ids = np.unique(tree.leaves(bins), return_inverse=True)[1]
        positive_rate = (np.bincount(leaf_ids, response) / np.bincount(leaf_ids))[
            leaf_ids
        ]
        assert tree.predict(bins) == pytest.approx(positive_rate)
        gini_decrease = (
            len(response) * response.var() - (positive_rate * (1 - positive_rate)).sum()
        )
        assert tree.gain_by_feature.sum() == pytest.approx(gini_decrease)


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(iterations=3, max_depth=3),
        Forest(4, max_depth=4, min_leaf_rows=25, resample=True),
    ],
    ids=["boosting", "forest"],
)
def test_models_are_independent_of_partitioning_and_merge_strategy(
    training, examples, monkeypatch, learner
):
    monkeypatch.setattr(tree_passes, "CELLS_PER_PIECE", 30)
    monkeypatch.setattr(tree_passes, "ENOUGH_SHARDS", 4)
    expected = learner.fit(training).predict(examples[0])
    monkeypatch.setattr(tree_passes, "LOCAL_MERGE_BYTES", 0)
    repartitioned = TrainingSet(training.rows.repartition(5), training.features)
    assert learner.fit(repartitioned).predict(examples[0]).tolist() == expected.tolist()


def test_boosting_recovers_when_cached_margins_are_evicted(
    training, examples, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 2)
    learner = Boosting(iterations=6, max_depth=2)
    expected = learner.fit(training).predict(examples[0])

    def grow_and_unpersist(shards, *args):
        result = tree_passes.grow_one_level(shards, *args)
        shards.unpersist(blocking=True)
        return result

    monkeypatch.setattr(boosting, "grow_one_level", grow_and_unpersist)
    assert learner.fit(training).predict(examples[0]).tolist() == expected.tolist()


def test_boosting_requires_depth_or_leaf_limit():
    with pytest.raises(ValueError, match="depth or leaves"):
        Boosting()
