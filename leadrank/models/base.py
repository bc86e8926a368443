"""Base classes for learners and classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from leadrank.models.training_set import TrainingSet
from leadrank.session import run_as_completed
from leadrank.sources import folders
from leadrank.sources.publishing import get_current_version, new_version


class Classifier(ABC):
    """A fitted model. Subclasses are dataclasses, serialized as JSON by default."""

    @abstractmethod
    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of response 1. It is non-null for any feature values."""

    def save(self, spark: SparkSession, folder: str) -> None:
        folders.write_json(spark, f"{folder}/classifier.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**folders.read_json(spark, f"{folder}/classifier.json"))


@dataclass(frozen=True)
class TrainingCheckpoint:
    """Stores a partially trained model, so a restart with the same ``stamp`` can resume it."""

    path: str
    stamp: str

    def save(self, spark: SparkSession, classifier: Classifier) -> None:
        with new_version(spark, self.path, self.stamp) as folder:
            classifier.save(spark, folder)

    def load[C: Classifier](
        self, spark: SparkSession, classifier_cls: type[C]
    ) -> C | None:
        folder = get_current_version(spark, self.path, self.stamp)
        return classifier_cls.load(spark, folder) if folder else None


class Learner(ABC):
    """Hyperparameters for fitting one type of classifier."""

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> Classifier:
        """Fit on all rows of the training set."""

    @classmethod
    def fit_many(
        cls,
        fits: Sequence[tuple[Self, TrainingSet]],
        checkpoints: Sequence[TrainingCheckpoint] = (),
    ) -> Iterator[tuple[int, Classifier]]:
        """Fit several models of this type, yielding ``(index, classifier)`` as each completes.

        Given one checkpoint per fit, long-running learners save their progress to it.
        """
        spark = fits[0][1].rows.sparkSession
        yield from run_as_completed(spark, lambda fit: fit[0].fit(fit[1]), fits)
