"""Gaussian naive Bayes, fitted in a single aggregation and scored with a SQL expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from leadrank.functions.values import double_literal
from leadrank.models.base import Classifier, Learner
from leadrank.models.training_set import TrainingSet

# Scores below this are set to 0, so that rounding error doesn't determine their ranking.
MIN_SCORE = 1e-100


@dataclass(frozen=True)
class NaiveBayesModel(Classifier):
    """``normals`` maps each feature to its ``[mean, variance]`` for class 0, then class 1."""

    prior: float
    normals: dict[str, list[list[float]]]

    def score(self, prepared: DataFrame) -> DataFrame:
        if self.prior in (0, 1):
            return prepared.withColumn("score", lit(float(self.prior)))
        # Log-odds stay finite even when both densities would underflow. Null features contribute 0.
        terms = [double_literal(math.log(self.prior / (1 - self.prior)))] + [
            f"coalesce({_log_density(name, *positive)} - {_log_density(name, *negative)}, 0)"
            for name, (negative, positive) in self.normals.items()
        ]
        scored = prepared.withColumn(
            "score", expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        )
        return scored.withColumn("score", expr(f"if(score < {MIN_SCORE}, 0, score)"))


def _log_density(feature: str, mean: float, variance: float) -> str:
    """Return SQL for a Gaussian log density, omitting the constant shared by both classes."""
    distance = (
        f"pow(`{feature}` - {double_literal(mean)}, 2) / {double_literal(2 * variance)}"
    )
    return f"({double_literal(-math.log(variance) / 2)} - {distance})"


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Adds ``smoothing`` times the largest feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, training: TrainingSet) -> NaiveBayesModel:
        negative, positive = training.classes()
        epsilon = self.smoothing * (
            max(moments.variance for moments in training.overall()) or 1
        )
        normals = {
            name: [
                [moments.mean, moments.variance + epsilon] for moments in class_moments
            ]
            for name, *class_moments in zip(
                training.features, negative.moments, positive.moments
            )
            if all(moments.n for moments in class_moments)
        }
        return NaiveBayesModel(
            positive.n_rows / max(negative.n_rows + positive.n_rows, 1), normals
        )
