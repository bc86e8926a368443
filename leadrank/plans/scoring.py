"""Jobs that fit a single model on the training set and score the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadrank.models.catalogue import LEARNERS
from leadrank.models.datasets import Dataset


def score_holdout(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Fit the named catalogue model and return ``(id, response, score)`` for each holdout row."""
    split = Dataset.read(spark, data_dir).holdout
    classifier = LEARNERS[model_name].fit(split.training)
    return classifier.score(split.validation).select("id", "response", "score")


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a regularised logistic regression, fitted to convergence."""
    return score_holdout(spark, data_dir, "logistic")


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a Gaussian naive Bayes classifier."""
    return score_holdout(spark, data_dir, "naive_bayes")


def score_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with 100 extremely randomised trees, without bootstrapping."""
    return score_holdout(spark, data_dir, "extra_trees")


def score_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with 100 bootstrapped trees that have at least 25 rows per leaf."""
    return score_holdout(spark, data_dir, "random_forest")


def score_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout customer by the positive rate of its eight nearest training neighbours."""
    return score_holdout(spark, data_dir, "nearest_neighbours")


def score_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with 100 boosted trees of depth 6 and a high learning rate."""
    return score_holdout(spark, data_dir, "boosted_deep")


def score_boosted_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with 100 boosted trees of up to 32 leaves, as in the final model."""
    return score_holdout(spark, data_dir, "boosted_leafwise")


def score_boosted_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with 100 boosted symmetric trees of depth 6 and a low learning rate."""
    return score_holdout(spark, data_dir, "boosted_symmetric")
