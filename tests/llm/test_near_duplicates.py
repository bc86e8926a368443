import random

import numpy as np
import pytest

from leadrank.llm import arrays, near_duplicates, shingles
from leadrank.llm.components import connected_components
from leadrank.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm import plain


def _random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_super_min_hash_early_stopping_matches_full_permutation():
    sizes, n_slots = np.array([1, 0, 3, 40, 400]), 16
    elements = _random_hashes(sizes.sum(), 0)
    expected = np.full((len(sizes), n_slots), 2**64 - 1, np.uint64)
    for row, element in zip(arrays.lengths_to_row_indices(sizes), elements):
        slots = list(range(n_slots))
        for rank in range(n_slots):
            random_bits = int(arrays.random_draw(np.array([element]), rank)[0])
            swap_index = rank + ((random_bits >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            hash_value = rank << 32 | random_bits & 0xFFFFFFFF
            expected[row, slots[rank]] = min(expected[row, slots[rank]], hash_value)
    assert np.array_equal(shingles.super_min_hash(elements, sizes, n_slots), expected)


def test_super_min_hash_is_unbiased_with_lower_variance_than_min_hash():
    hashes = _random_hashes(600 * 40, 1).reshape(600, 40)
    left, right = (
        shingles.super_min_hash(subset.ravel(), np.full(600, 30), 128)
        for subset in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_parity_sketches_give_upper_bound_on_jaccard_similarity():
    hashes = _random_hashes(700, 2)
    rng = np.random.default_rng(3)
    hash_sets = [hashes[rng.integers(0, 9) : rng.integers(10, 700)] for _ in range(80)]
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    sketches = shingles.parity_sketches(np.concatenate(hash_sets), sizes).to_pylist()
    bounds = shingles.similarity_bounds(sketches, sizes, np.arange(80), 0.8)
    overlaps = np.array(
        [[len(np.intersect1d(a, b)) for b in hash_sets] for a in hash_sets]
    )
    assert (bounds >= overlaps / (sizes[:, None] + sizes - overlaps) - 1e-12).all()


def _replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [f"new{seed}" if i in positions else word for i, word in enumerate(words)]


def _make_near_duplicate_texts() -> list[str | None]:
    base = plain.random_words(130, 1)
    prefix = plain.random_words(70, 2)
    chain = plain.random_words(400, 3)
    borderline_doc = plain.random_words(104, 4)
    long_doc = plain.random_words(20_000, 5)
    tokenized = [
        *(_replace_random_words(base, 1 + n % 3, n) for n in range(120)),
        *(prefix + plain.random_words(4 + n % 25, 1000 + n // 2) for n in range(120)),
        *(chain[start : start + 100] for start in range(0, 300, 6)),
        *(borderline_doc[:n] for n in (104, 89)),
        *(borderline_doc[::-1][:n] for n in (104, 88)),
        *[["Just", "four", "short", "words"]] * 20,
        ["JUST\tfour\nshort", "words"],
        ["É"],
        ["é"],
        long_doc,
        _replace_random_words(long_doc, 100, 6),
    ]
    texts = [
        *(" ".join(words) for words in tokenized),
        *plain.EDGE_CASE_TEXTS,
        *plain.EDGE_CASE_TEXTS,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(("threshold", "block_nodes"), [("0.85", 8), ("0.8", 512)])
def test_clusters_match_brute_force(spark, threshold, block_nodes):
    texts = _make_near_duplicate_texts()
    config = MinHashConfig(
        threshold=float(threshold), block_nodes=block_nodes, common_shingles=90
    )
    rows = sorted(
        find_near_duplicate_clusters(
            plain.make_documents(spark, texts), config
        ).collect()
    )
    assert [row.component_id for row in rows] == plain.classes(texts, threshold)
    assert [row.n_shingles for row in rows] == [
        len(plain.get_shingles(text)) for text in texts
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_merges_similar_clusters_without_verifying_all_pairs(spark, monkeypatch):
    # Documents with a short suffix match across templates; the rest match only within their own.
    templates = [
        _replace_random_words(plain.random_words(300, 7), 2, seed) for seed in range(6)
    ]
    suffixes = [
        plain.random_words(20 if n % 12 < 6 else 1, 100 + n) for n in range(900)
    ]
    texts = [" ".join(templates[n % 6] + suffix) for n, suffix in enumerate(suffixes)]
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    clusters = find_near_duplicate_clusters(
        plain.make_documents(spark, texts), MinHashConfig(threshold=0.85)
    )
    assert [row.component_id for row in clusters.collect()] == [0] * len(texts)
    assert sum(pair_counts) < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (5, "c"),
        (None, "d"),
        (7, None),
        (8, None),
    ]
    docs = plain.make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(plain.make_documents(spark, [])).count() == 0


def test_connected_components_handles_paths_stars_and_self_loops(
    spark, unmerged_partitions
):
    nodes = random.Random(1).sample(range(700), 700)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[300:600]),
    ]
    edges += [(nodes[650], nodes[651])] * 3
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    actual = connected_components(edges_df, edges_per_task=80).collect()
    expected = enumerate(plain.find_connected_components(700, edges))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]
