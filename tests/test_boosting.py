"""Tests for per-cell computation and caching in gradient boosting."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from leadrank.functions.lookups import BinEncoder, TreeLookup
from leadrank.functions.trees import GrowthParams, TreeBuilder
from leadrank.models import boosting
from leadrank.models.ensemble import sigmoid
from leadrank.models.tree_passes import Shard
from tests.test_lookups import levels, random_rows


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_derivatives_match_logistic_loss_at_any_margin():
    margin = np.array([-1e4, -40, -2.5, 0, 0.3, 40, 1e4])
    n_rows = np.full(7, 255, np.uint8)
    n_positives = np.arange(7)
    prob = sigmoid(margin)
    derivatives = (
        boosting._derivatives(margin, n_rows, n_positives) * boosting.RESOLUTION
    )
    assert derivatives.real == pytest.approx(
        n_positives - 255 * prob, abs=boosting.RESOLUTION
    )
    assert derivatives.imag == pytest.approx(
        255 * prob * (1 - prob), abs=boosting.RESOLUTION
    )
    assert np.array_equal(sigmoid(margin), prob)


def test_cells_with_cached_margins_are_not_reencoded(results_of):
    encode_calls = results_of(BinEncoder, "encode")
    ones = np.ones(50, np.uint8)
    shard = Shard(0, (0,), np.stack([ones] * 3), ones, ones)
    for _ in range(3):
        shard = boosting._apply_margin_updates(
            {0: boosting._MarginUpdate(0.0, BinEncoder([3, 3, 3]), [])}, shard
        )
    assert len(encode_calls) == 1 and shard.bins is None


def test_histogram_pass_covers_all_cells_in_few_batches(results_of):
    batches = results_of(boosting, "_derivatives")
    ones = np.ones(90_001, np.uint8)
    shard = Shard(0, (0,), np.stack([ones] * 3), ones, ones)
    builders = {0: TreeBuilder.plant(GrowthParams(1, 1, 4), [3, 3, 3])}
    updates = {0: boosting._MarginUpdate(0.0, BinEncoder([3, 3, 3]), [])}
    histogram = dict(
        boosting._compute_histograms(builders, updates, (0,), iter([shard]))
    )[0]
    assert (
        histogram[:, 0, 0, 1].tolist() == [90_001 / 2, 90_001 / 4] and len(batches) == 2
    )


def test_later_passes_reuse_cached_tree_lookups(results_of):
    encoder, (bins, _) = BinEncoder([31, 31, 7]), random_rows([31, 31, 7])
    *_, (builder, _) = levels([31, 31, 7], 4)
    trees = [builder.tree, replace(builder.tree, value=builder.tree.value + 1)]
    pickled_trees = pickle.dumps(trees)
    init_calls = results_of(TreeLookup, "__init__")
    for _ in range(3):
        margins = boosting._MarginUpdate(
            0.0, encoder, pickle.loads(pickled_trees)
        ).margins(encoder.encode(bins))
        assert np.array_equal(margins, sum(tree.predict(bins) for tree in trees))
    assert len(init_calls) == 2
