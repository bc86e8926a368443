"""Nearest-neighbour search jobs for finding similar customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadrank.models.datasets import Dataset, unscaled_features
from leadrank.models.neighbours import NearestNeighbours
from leadrank.operators.neighbours import with_neighbours
from leadrank.sources.tables import read_table

N_NEIGHBOURS = 8
APPROXIMATE_RECALL = 0.9
EMBEDDING_DIMENSIONS = 64


def _explode_neighbours(neighbours_df: DataFrame, *fields: str) -> DataFrame:
    exploded_df = neighbours_df.selectExpr(
        "id", "posexplode(neighbours) AS (index, near)"
    )
    return exploded_df.selectExpr(
        "id",
        "index + 1 AS place",
        "near.id AS neighbour_id",
        *(f"near.{name}" for name in fields),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight nearest training customers for each holdout customer by exact search."""
    split = Dataset.read(spark, data_dir).holdout
    model = NearestNeighbours(N_NEIGHBOURS).fit(split.training)
    return _explode_neighbours(model.neighbours(split.validation), "distance")


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight nearest training customers for each prospect by approximate search.

    Recall against the exact neighbours is guaranteed to be at least 90%.
    """
    dataset = Dataset.read(spark, data_dir)
    model = NearestNeighbours(N_NEIGHBOURS).fit(dataset.holdout.training)
    prospects_df = unscaled_features(read_table(spark, data_dir, "prospects"))
    features_df = dataset.preparation.transform(prospects_df).select(
        "id", *model.features
    )
    neighbours_df = model.neighbours(features_df, APPROXIMATE_RECALL)
    by_unrounded_distance_df = neighbours_df.selectExpr(
        "id", "sort_array(neighbours) AS neighbours"
    )
    return _explode_neighbours(by_unrounded_distance_df, "response", "distance")


def wide_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight nearest neighbours of each embedding by exact search, excluding itself.

    Embeddings with the wrong dimension or with null or non-finite elements are dropped.
    """
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(f"size(embedding) = {EMBEDDING_DIMENSIONS}")
        .filter("forall(embedding, element -> abs(element) < double('inf'))")
        .selectExpr("vec_id AS id", "embedding AS vector")
    )
    # Request one extra neighbour, since a row may match itself.
    neighbours_df = with_neighbours(
        vectors_df, vectors_df, EMBEDDING_DIMENSIONS, N_NEIGHBOURS + 1
    )
    exclude_self_expr = f"slice(filter(neighbours, near -> near.id <> id), 1, {N_NEIGHBOURS}) AS neighbours"
    exploded_df = _explode_neighbours(
        neighbours_df.selectExpr("id", exclude_self_expr), "distance"
    )
    return exploded_df.withColumnRenamed("id", "vec_id")
