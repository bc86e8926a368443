import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.functions.geometry import nearest_in_block
from leadrank.operators import neighbours
from leadrank.operators.neighbours import with_neighbours
from leadrank.plans import features_sql, similarity
from leadrank.sources.scratch import create_literal_table
from tests.comparing import run_sql


def brute_force_knn(queries, points, ids, k):
    """Return the IDs and distances of each query's k nearest neighbours."""
    distances = np.array(
        [np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries]
    )
    order = np.array([np.lexsort((ids, np.rint(row * 1e9)))[:k] for row in distances])
    return ids[order], np.take_along_axis(distances, order, axis=1)


def make_edge_case_points(rng, count, dimensions):
    """Generate a mix of lattice points with ties and duplicates, Gaussian points and extreme outliers."""
    points = rng.integers(0, 4, (count, dimensions)) / 3
    is_gaussian = rng.random(count) < 0.5
    points[is_gaussian] = rng.normal(size=(is_gaussian.sum(), dimensions))
    points[rng.random(count) < 0.3] = 1 / 3
    points[rng.random(count) < 0.01] *= 1e12
    return points


@settings(deadline=None, max_examples=40, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 1_500),
    dimensions=st.sampled_from([1, 2, 7, 20]),
    k=st.integers(1, 9),
)
def test_block_search_matches_brute_force(seed, count, dimensions, k):
    rng = np.random.default_rng(seed)
    points, queries = (make_edge_case_points(rng, n, dimensions) for n in (count, 60))
    ids = rng.permutation(count)
    _, point_indices, distances = nearest_in_block(
        queries, np.full(60, np.inf), points, ids, k
    )
    expected_ids, expected_distances = brute_force_knn(queries, points, ids, k)
    assert ids[point_indices].tolist() == expected_ids.ravel().tolist()
    assert distances.tolist() == expected_distances.ravel().tolist()


def run_knn_join(spark, queries, points, k, min_recall=1.0):
    dfs = [
        create_literal_table(
            spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
        )
        for vectors in (queries, points)
    ]
    rows = with_neighbours(*dfs, points.shape[1], k, min_recall).orderBy("id").collect()
    return [row.neighbours for row in rows]


def test_join_stays_exact_when_cells_and_query_batches_are_split(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_BLOCK_POINTS", 10)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 3 * 10)
    monkeypatch.setattr(neighbours, "SAMPLE_VALUES", 3 * 200)
    monkeypatch.setattr(neighbours, "QUERY_VALUES", 3 * 40)
    rng = np.random.default_rng(1)
    points = make_edge_case_points(rng, 600, 3)
    queries = make_edge_case_points(rng, 200, 3)
    expected, _ = brute_force_knn(queries, points, np.arange(600), 8)
    actual = run_knn_join(spark, queries, points, 8)
    assert [[neighbour.id for neighbour in row] for row in actual] == expected.tolist()


def test_join_prunes_most_blocks_for_clustered_high_dimensional_vectors(
    spark, monkeypatch, results_of
):
    materialized_dfs = results_of(neighbours, "materialize")
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 64 * 256)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(24, 64)).repeat(170, axis=0) + rng.normal(
        0, 0.25, (4_080, 64)
    )
    expected, _ = brute_force_knn(points[::10], points, np.arange(len(points)), 8)
    actual = run_knn_join(spark, points[::10], points, 8)
    assert [[neighbour.id for neighbour in row] for row in actual] == expected.tolist()
    blocks_df, *_, routes_df = materialized_dfs
    n_probes = routes_df.selectExpr("sum(size(_block))").first()[0]
    assert blocks_df.count() >= 16 and n_probes < 0.4 * len(actual) * blocks_df.count()


def test_approximate_join_meets_min_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4_000, 6))
    queries = rng.normal(size=(500, 6))
    _, true_distances = brute_force_knn(queries, points, np.arange(4_000), 8)
    actual = [
        [neighbour.distance for neighbour in row]
        for row in run_knn_join(spark, queries, points, 8, 0.7)
    ]
    assert 0.7 <= (actual <= true_distances[:, -1:] + 1e-9).mean() < 1


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approximate_neighbours_of_prospects(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feature_cols = features_sql.FEATURES.split(", ")
    training = (
        run_sql(features_sql.PREPARED_SURVEY, data_dir)
        .to_pandas()
        .query("not is_holdout")
    )
    prospects = (
        run_sql(features_sql.PREPARED_PROSPECTS, data_dir).to_pandas().sort_values("id")
    )
    means = training[feature_cols].mean()
    points, queries = (
        pdf.set_index("id")[feature_cols].fillna(means) for pdf in (training, prospects)
    )
    _, true_distances = brute_force_knn(
        queries.values, points.values, points.index.values, 8
    )

    actual = (
        similarity.approx_nearest_neighbours(spark, data_dir)
        .orderBy("id", "place")
        .toPandas()
    )
    assert list(actual.place) == list(range(1, 9)) * len(prospects)
    assert not actual.duplicated(["id", "neighbour_id"]).any()
    deltas = queries.loc[actual.id].values - points.loc[actual.neighbour_id].values
    assert np.allclose(actual.distance, np.linalg.norm(deltas, axis=1))
    assert list(actual.response) == list(
        training.set_index("id").response[actual.neighbour_id]
    )
    assert (actual.distance <= true_distances[:, -1].repeat(8) + 1e-9).mean() >= 0.9
    assert actual.equals(actual.sort_values(["id", "distance", "neighbour_id"]))


def test_blocks_are_compact_and_resolved_queries_drop_their_vectors(spark, results_of):
    materialized_dfs = results_of(neighbours, "materialize")
    count = 4_000 * spark.sparkContext.defaultParallelism
    points = np.random.default_rng(4).integers(0, 16, (count, 7)) / 7
    expected, _ = brute_force_knn(points[:40], points, np.arange(count), 8)
    actual = run_knn_join(spark, points[:40], points, 8)
    assert [[neighbour.id for neighbour in row] for row in actual] == expected.tolist()
    blocks_df, _, searched_df, _ = materialized_dfs
    assert blocks_df.selectExpr("sum(length(_points))").first()[0] < points.nbytes / 4
    resolved_queries = searched_df.where("_in_doubt = 0").collect()
    assert resolved_queries and all(row.vector is None for row in resolved_queries)
