"""Compare scoring via lookup tables for each tree's top levels with full tree traversal."""

import numpy as np
import pytest

from leadrank.functions.lookups import TreeLookup
from leadrank.models.ensemble import TreeEnsemble
from leadrank.models.grid import Bins
from tests.test_lookups import TOP_BINS, levels, random_rows


@pytest.mark.parametrize("top_bins", TOP_BINS)
def test_scoring_uses_one_lookup_per_tree_at_any_depth(top_bins, results_of):
    growth_steps = levels(top_bins, 14, features_per_split=2, random_cuts=True)
    trees, (bins, _) = [builder.tree for builder, _ in growth_steps], random_rows(
        top_bins
    )
    model = TreeEnsemble(
        [Bins("x", list(range(1, max_bin + 1)), 0) for max_bin in top_bins], trees
    )
    expected = sum(tree.predict(bins) for tree in trees) / len(trees)
    assert np.array_equal(model.predict(bins), expected)

    lookup_results = results_of(TreeLookup, "__call__")
    assert np.array_equal(model.predict(bins), expected)
    assert len(lookup_results) == len(trees)
    assert (
        max(len(np.unique(leaves)) for leaves in lookup_results)
        <= 64
        < trees[-1].n_leaves
    )
