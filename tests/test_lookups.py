"""Compare leaf assignments and histograms from lookup tables with row-by-row tree traversal."""

from dataclasses import replace

import numpy as np
import pytest

from leadrank.functions import histograms, lookups
from leadrank.functions.lookups import BinEncoder, TreeLookup
from leadrank.functions.trees import GrowthParams, TreeBuilder

TOP_BINS = [[31, 29, 31, 30, 2, 30, 2], [254, 0, 199, 1], [1, 2, 31] * 7]


def random_rows(top_bins: list[int]) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    bins = np.stack(
        [rng.integers(max_bin + 1, size=6_000, dtype=np.uint8) for max_bin in top_bins]
    )
    row_counts = rng.integers(1, 4, 6_000)
    return bins, histograms.build_histogram_weights(
        rng.binomial(row_counts, 0.4), row_counts
    )


def reference_histogram(
    builder: TreeBuilder, bins: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = np.zeros(builder.histogram_shape[1:], complex)
    leaves = builder.tree.leaves(bins)
    features, thresholds = builder.trials()
    for slot, leaf in enumerate(builder.open[builder.measured]):
        rows = np.flatnonzero(leaves == leaf)
        for candidate, feature in enumerate(
            range(len(bins)) if features is None else features[slot]
        ):
            buckets = (
                bins[feature, rows]
                if thresholds is None
                else bins[feature, rows] > thresholds[slot, candidate]
            )
            np.add.at(sums[slot, candidate], buckets.astype(int), weights[rows])
    return np.stack([sums.real, sums.imag])


def levels(top_bins: list[int], depth: int, **params):
    """Yield the tree builder at each depth, with the histogram used to choose its next splits."""
    rows = random_rows(top_bins)
    builder = TreeBuilder.plant(
        GrowthParams(depth, 1, max(top_bins) + 1, **params), top_bins
    )
    while not builder.finished:
        histogram = reference_histogram(builder, *rows)
        yield builder, histogram
        builder = builder.grow(histogram)
    assert builder.tree.depth == depth


@pytest.mark.parametrize("top_bins", TOP_BINS)
def test_leaf_lookup_matches_traversal_at_any_depth(top_bins):
    encoder, (bins, _) = BinEncoder(top_bins), random_rows(top_bins)
    for builder, _ in levels(top_bins, 16, features_per_split=2, random_cuts=True):
        leaf_lookup = TreeLookup(
            builder.tree, encoder, np.arange(len(builder.tree.left))
        )
        assert np.array_equal(
            leaf_lookup(encoder.encode(bins)), builder.tree.leaves(bins)
        )


@pytest.mark.parametrize("top_bins", TOP_BINS)
def test_feature_group_aggregation_matches_per_feature_histograms(top_bins):
    encoder, (bins, weights) = BinEncoder(top_bins), random_rows(top_bins)
    for builder, expected in levels(top_bins, 8):
        aggregator = histograms.AllFeatureHistogram(builder, encoder)
        aggregator.add(*aggregator.select(encoder.encode(bins), weights))
        assert np.array_equal(aggregator.histogram(), expected)


@pytest.mark.parametrize("random_cuts", [False, True])
@pytest.mark.parametrize("top_bins, tried", list(zip(TOP_BINS, (3, 2, 5))))
def test_random_candidate_histograms_exclude_finalized_leaves(
    top_bins, tried, random_cuts
):
    encoder, (bins, weights) = BinEncoder(top_bins), random_rows(top_bins)
    histogram_cls = (
        histograms.RandomSplitHistogram
        if random_cuts
        else histograms.RandomFeatureHistogram
    )
    growth_steps = levels(
        top_bins, 12, features_per_split=tried, random_cuts=random_cuts
    )
    for builder, expected in growth_steps:
        aggregator = histogram_cls(builder, encoder)
        aggregator.add(encoder.encode(bins), histograms.to_row_major(bins), weights)
        assert np.array_equal(aggregator.histogram(), expected)
    assert expected[1, :, 0].sum() < weights.imag.sum()


def test_tree_within_one_feature_group_uses_single_lookup(results_of):
    encoder, (bins, _) = BinEncoder([31, 31]), random_rows([31, 31])
    tier_lookups = results_of(lookups._LookupTier, "boxes")
    for builder, _ in levels([31, 31], 10, features_per_split=2, random_cuts=True):
        leaf_lookup = TreeLookup(
            builder.tree, encoder, np.arange(len(builder.tree.left))
        )
        tier_lookups.clear()
        assert np.array_equal(
            leaf_lookup(encoder.encode(bins)), builder.tree.leaves(bins)
        )
        assert not tier_lookups


@pytest.mark.parametrize("top_bins", TOP_BINS)
def test_sum_table_equals_summed_tree_predictions_until_full(top_bins):
    encoder, (bins, _) = BinEncoder(top_bins), random_rows(top_bins)
    table = lookups.SumTable.constant(0.3, len(bins))
    expected = np.full(bins.shape[1], 0.3)
    for builder, _ in levels(top_bins, 12, features_per_split=2, random_cuts=True):
        assert np.array_equal(table.lookup(encoder)(encoder.encode(bins)), expected)
        expected += builder.tree.predict(bins)
        if not (table := table.plus(builder.tree)):
            break
    assert table is None and builder.tree.depth > 3


def test_symmetric_tree_reuses_histograms_of_unsplit_leaves():
    bins, weights = random_rows([31, 31])
    weights.real = weights.imag * bins[0] / 31
    builder = TreeBuilder.plant(GrowthParams(6, 1, 32, symmetric=True), [31, 31])
    n_reused = 0
    while not builder.finished:
        uncached_builder = replace(builder, n_known=0, siblings=builder.siblings[:, :0])
        expected = uncached_builder.grow(
            reference_histogram(uncached_builder, bins, weights)
        ).tree
        n_reused += (
            len(builder.open) - len(builder.measured) - builder.siblings.shape[1]
        )
        builder = builder.grow(reference_histogram(builder, bins, weights))
        assert np.array_equal(builder.tree.cut, expected.cut)
        assert np.array_equal(builder.tree.value, expected.value)
    assert n_reused == 1 + 2 + 3 + 4


def test_per_row_leaf_lookup_runs_only_for_levels_with_many_leaves(results_of):
    encoder, (bins, weights) = BinEncoder(TOP_BINS[0]), random_rows(TOP_BINS[0])
    tier_lookups = results_of(lookups._LookupTier, "boxes")
    leaf_counts = []
    for builder, expected in levels(TOP_BINS[0], 14):
        tier_lookups.clear()
        aggregator = histograms.AllFeatureHistogram(builder, encoder)
        aggregator.add(*aggregator.select(encoder.encode(bins), weights))
        assert np.array_equal(aggregator.histogram(), expected)
        leaf_counts.append(len(builder.measured))
        assert bool(tier_lookups) == (leaf_counts[-1] > 64)
    assert max(leaf_counts) > 64
