import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leadrank.llm import jobs, permutation_index
from leadrank.llm.hamming import find_nearest_codes, compute_sign_codes
from leadrank.llm.permutation_index import IndexConfig, build_index

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def _compute_recall(results: pd.DataFrame, vectors: pd.DataFrame, k: int) -> float:
    """Return mean recall@k, asserting that each query has ``k`` sorted hits with exact scores."""
    matrix = pd.DataFrame(np.stack(vectors.embedding).astype(float), vectors.vec_id)
    assert set(results.query_id) == {
        vec_id for vec_id in vectors.vec_id if vec_id % 20 == 0
    }
    recalls = []
    for query_id, hits in results.sort_values("rank").groupby("query_id"):
        scores = (matrix @ matrix.loc[query_id]).drop(query_id)
        assert (
            list(hits["rank"]) == list(range(1, k + 1))
            and hits.score.is_monotonic_decreasing
        )
        assert np.allclose(hits.score, scores[hits.vec_id], rtol=1e-12)
        recalls.append(hits.vec_id.isin(scores.nlargest(k).index).mean())
    return np.mean(recalls)


@pytest.mark.parametrize("length", [1, 20, 255])
def test_inverted_index_computes_footrule_distance_between_prefixes(length):
    vectors, pivots = np.random.default_rng(2).normal(size=(2, 300, 8))
    positions = np.argsort(np.argsort(-vectors @ pivots.T)).clip(max=length)
    columns = pa.array(range(300)), pa.array(vectors.tolist())
    shard = permutation_index._build_inverted_index(*columns, pivots, length)
    distances = permutation_index._footrule_distances(
        np.argsort(positions[:9])[:, :length], shard
    )
    assert np.array_equal(
        list(distances), np.abs(positions[:9, None] - positions).sum(axis=2)
    )


def test_recall_on_sample_table(spark, larger_sample_dir):
    vectors = pd.read_parquet(f"{larger_sample_dir}/embeddings.parquet")
    assert (
        _compute_recall(
            jobs.similar_vectors(spark, larger_sample_dir).toPandas(), vectors, 20
        )
        >= 0.9
    )


def test_recall_with_multiple_shards_unequal_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9_000, 48)) * rng.lognormal(0, 0.4, (9_000, 1))
    matrix[::3] = matrix[1] + rng.normal(0, 0.01, (3_000, 48))
    vectors = pd.DataFrame({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    index = build_index(
        df, IndexConfig(shard_rows=4_000, block_queries=200, rerank_step=128)
    )
    assert index.n_shards == 3
    assert (
        _compute_recall(
            index.search(df.where("vec_id % 20 = 0"), 10).toPandas(), vectors, 10
        )
        >= 0.9
    )


def _make_vector_table(spark, matrix: np.ndarray):
    vectors = pd.DataFrame({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    return vectors, spark.createDataFrame(vectors, VECTORS_SCHEMA)


@pytest.mark.parametrize(("scatter", "share_visited"), [(0.3, 0.15), (30, 0.95)])
def test_shard_pruning_preserves_recall(spark, scatter, share_visited):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))[rng.integers(0, 60, 12_000)]
    vectors, df = _make_vector_table(
        spark, centroids + rng.normal(0, scatter, centroids.shape)
    )
    index = build_index(
        df, IndexConfig(shard_rows=100, n_pivots=256, sample_rows=2_000)
    )
    queries_df = df.where("vec_id % 20 = 0")
    assert index.visits(queries_df, 10).count() < share_visited * 600 * index.n_shards
    assert _compute_recall(index.search(queries_df, 10).toPandas(), vectors, 10) >= 0.9


@pytest.mark.parametrize("degrees", [0.003, 0.05, 0.5, 3, 10, 50])
def test_cosine_bounds_meet_target_recall_at_any_angle(degrees):
    rng = np.random.default_rng(4)
    angle = np.radians(degrees)
    normalise = permutation_index._normalise
    base, other, pivots = (normalise(rng.normal(size=(1_024, 64))) for _ in range(3))
    orthogonal = normalise(other - base * (base * other).sum(axis=1, keepdims=True))
    pairs = np.stack([base, np.cos(angle) * base + np.sin(angle) * orthogonal])
    base_ranks, rotated_ranks = np.argsort(np.argsort(-pairs @ pivots.T)).clip(
        max=IndexConfig.prefix_length
    )
    upper_bounds = permutation_index._calibrate_cosine_bounds(
        base, pivots, IndexConfig()
    )
    recall = np.mean(
        upper_bounds[np.abs(rotated_ranks - base_ranks).sum(axis=1)] >= np.cos(angle)
    )
    assert recall >= IndexConfig.recall - 0.01


@pytest.mark.parametrize("noise", [1e-4, 1e-3])
def test_recall_within_cluster_of_near_duplicate_unit_vectors(spark, noise):
    rng = np.random.default_rng(3)
    normalise = permutation_index._normalise
    matrix = normalise(rng.normal(size=(15_000, 64)))
    matrix[:5_000] = normalise(matrix[0] + rng.normal(0, noise, (5_000, 64)))
    vectors, df = _make_vector_table(spark, matrix)
    results_df = build_index(df).search(
        df.where("vec_id < 5000 AND vec_id % 20 = 0"), 20
    )
    assert (
        _compute_recall(results_df.toPandas(), vectors[:5_000], 20)
        >= IndexConfig.recall
    )


def _make_clusters_and_unsampled_ids(
    spark, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(60, 32))[np.arange(12_000) // 200] + rng.normal(
        0, 0.3, (12_000, 32)
    )
    sample = permutation_index._sample_vectors(
        _make_vector_table(spark, matrix)[1], len(matrix), sample_rows
    )
    unsampled_ids = np.setdiff1d(np.arange(len(matrix)), sample.ids)
    return permutation_index._normalise(matrix), rng.permutation(unsampled_ids)


def test_finds_high_norm_outliers_while_still_pruning_shards(spark):
    config = IndexConfig(shard_rows=100, n_pivots=256, sample_rows=2_000)
    matrix, unsampled_ids = _make_clusters_and_unsampled_ids(spark, config.sample_rows)
    matrix[unsampled_ids[:30]] *= 50
    vectors, df = _make_vector_table(spark, matrix)
    index = build_index(df, config)
    queries_df = df.where("vec_id % 20 = 0")
    assert index.n_shards == 120
    assert index.visits(queries_df, 20).count() < 0.15 * 600 * index.n_shards
    assert _compute_recall(index.search(queries_df, 20).toPandas(), vectors, 20) >= 0.97


def test_finds_unsampled_local_norm_outliers(spark):
    config = IndexConfig(shard_rows=100, n_pivots=256, sample_rows=2_000)
    matrix, unsampled_ids = _make_clusters_and_unsampled_ids(spark, config.sample_rows)
    matrix[unsampled_ids[:30]] *= 50
    # The vectors with the largest norms are orthogonal to all the others.
    matrix[:, 0], matrix[:400] = 0, 0
    matrix[:400, 0] = np.linspace(100, 101, 400)
    vectors, df = _make_vector_table(spark, matrix)
    results_df = build_index(df, config).search(df.where("vec_id % 20 = 0"), 20)
    assert _compute_recall(results_df.toPandas(), vectors, 20) >= 0.97


def test_duplicate_vectors_are_split_across_shards_and_isolated_query_returns_k_hits(
    spark,
):
    _, df = _make_vector_table(spark, np.array([[-1.0, 0.0]] + [[1.0, 1.0]] * 600))
    index = build_index(df, IndexConfig(shard_rows=50))
    assert (
        index.shards.selectExpr("max(octet_length(content.ids)) / 8").first()[0] < 100
    )
    results = (
        index.search(df.where("vec_id IN (0, 2)"), 3)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [1, 2, 3, 1, 3, 4]


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [-1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS number"
    )
    results = (
        build_index(df).search(df.where("vec_id = 0 OR vec_id >= 10"), 20).collect()
    )
    assert sorted(map(tuple, results)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert dict(compute_sign_codes(df).collect()) == {
        0: b"\x80",
        1: b"\xc0",
        2: b"\xc0",
        3: b"\x00",
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert build_index(df).search(df, 5).count() == 0
    assert (
        find_nearest_codes(compute_sign_codes(df), compute_sign_codes(df), 5).count()
        == 0
    )


@pytest.mark.parametrize(("n_bytes", "cell_bits"), [(3, 4), (16, 13)])
def test_nearest_codes_match_brute_force(spark, n_bytes, cell_bits):
    rng = random.Random(n_bytes)
    codes = [rng.getrandbits(8 * n_bytes) for _ in range(500)]
    codes += [codes[0]] * 250 + [codes[1] ^ rng.getrandbits(9) for _ in range(650)]
    rows = [(vec_id, code.to_bytes(n_bytes)) for vec_id, code in enumerate(codes)]
    df = spark.createDataFrame(rows, "vec_id long, code binary")
    results = find_nearest_codes(df, df.where("vec_id % 2 = 0"), 6, cell_bits).collect()
    expected = []
    for query_id in range(0, len(codes), 2):
        candidates = [
            ((code ^ codes[query_id]).bit_count(), i) for i, code in enumerate(codes)
        ]
        nearest = sorted(candidates[:query_id] + candidates[query_id + 1 :])[:6]
        expected += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        ]
    assert sorted(map(tuple, results)) == expected


def test_nearest_codes_handle_nulls_duplicates_and_mixed_lengths(spark):
    rows = [
        (0, b"\xff"),
        (1, b"\xff\x01"),
        (1, b"\xff\x01"),
        (2, b""),
        (3, None),
        (None, b"\xff"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, code binary").selectExpr(
        "*", "1 AS place"
    )
    results = find_nearest_codes(df, df.where("vec_id IN (0, 3)"), 5).collect()
    assert sorted(map(tuple, results)) == [(0, 1, 1, 1), (0, 2, 2, 8)]
