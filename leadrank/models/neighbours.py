"""k-nearest neighbours classifier that scores a customer by its neighbours' mean response."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadrank.models.base import Classifier, Learner
from leadrank.models.training_set import TrainingSet, filled
from leadrank.operators.neighbours import with_neighbours
from leadrank.sources import folders


@dataclass(frozen=True)
class NeighbourModel(Classifier):
    """Fitted k-NN model. ``points`` holds the training rows as ``(id, response, vector)``."""

    features: list[str]
    means: list[float]
    k: int
    points: DataFrame

    def neighbours(self, prepared: DataFrame, min_recall: float = 1.0) -> DataFrame:
        """Add ``neighbours``: structs of ``distance``, ``id`` and ``response``, nearest first."""
        queries = prepared.withColumn(
            "vector", expr(_feature_vector_sql(self.features, self.means))
        )
        return with_neighbours(
            queries, self.points, len(self.features), self.k, min_recall
        )

    def score(self, prepared: DataFrame) -> DataFrame:
        positive_count = "size(array_remove(neighbours.response, 0))"
        return self.neighbours(prepared).selectExpr(
            *prepared.columns,
            f"{positive_count} / greatest(size(neighbours), 1) AS score",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {"features": self.features, "means": self.means, "k": self.k}
        folders.write_json(spark, f"{folder}/classifier.json", params)
        self.points.write.parquet(f"{folder}/points")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourModel:
        params = folders.read_json(spark, f"{folder}/classifier.json")
        return cls(**params, points=spark.read.parquet(f"{folder}/points"))


def _feature_vector_sql(features: list[str], means: list[float]) -> str:
    return f"array({', '.join(filled(features, means))})"


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    k: int = 8

    def fit(self, training: TrainingSet) -> NeighbourModel:
        features = training.features
        means = training.means()
        points = training.rows.selectExpr(
            "id", "response", f"{_feature_vector_sql(features, means)} AS vector"
        )
        return NeighbourModel(features, means, self.k, points)
