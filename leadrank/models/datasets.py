"""Build preprocessed train/validation splits from the raw survey without target leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadrank.models.catalogue import MODEL_FEATURES, RECIPE, VEHICLE_AGES
from leadrank.models.training_set import TrainingSet
from leadrank.operators.cleaning import filter_answered, clean
from leadrank.operators.preparation import Preparation, one_hot
from leadrank.operators.splits import FOLDS, assign_stratified_folds, add_holdout_flag
from leadrank.session import run_concurrently
from leadrank.sources.scratch import materialize
from leadrank.sources.tables import read_table, ensure_parallelism

FOLD_NUMBERS = tuple(range(1, FOLDS + 1))
# Fold number reserved for the hold-out split.
HOLDOUT_FOLD = 0


def unscaled_features(customers: DataFrame) -> DataFrame:
    """Apply the stateless transforms: cleaning and one-hot encoding of vehicle age."""
    return one_hot(clean(customers), "vehicle_age", VEHICLE_AGES)


@dataclass(frozen=True)
class Split:
    """Training and validation rows, both preprocessed with parameters fitted on training rows."""

    training: TrainingSet
    validation: DataFrame


class Dataset:
    """Labelled survey rows with a hold-out flag, and the splits derived from them.

    ``source`` names the tables that the labels come from.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        source: str = "survey",
    ) -> None:
        self.rows = rows
        self.features = list(features)
        self.source = source

    @classmethod
    def of(
        cls,
        survey: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        source: str = "survey",
    ) -> Dataset:
        rows = unscaled_features(filter_answered(survey)).select(
            "id", "response", *features
        )
        return cls(add_holdout_flag(rows), features, source)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> Dataset:
        return cls.of(
            ensure_parallelism(read_table(spark, data_dir, "survey"), "id"), features
        )

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.filter("NOT is_holdout")

    @property
    def holdout_rows(self) -> DataFrame:
        return self.rows.filter("is_holdout")

    @cached_property
    def preparation(self) -> Preparation:
        """Feature scalers and encoders, fitted on the training rows."""
        return Preparation.fit(self.training_rows, RECIPE.only(self.features))

    @cached_property
    def holdout(self) -> Split:
        return self._split(self.rows, "is_holdout", self.preparation)

    @cached_property
    def folds(self) -> dict[int, Split]:
        """Cross-validation splits of the training rows, keyed by validation fold."""
        rows = materialize(
            assign_stratified_folds(
                self.training_rows.select("id", "response", *self.features)
            )
        )
        preparations = Preparation.fit_out_of_fold(
            rows, RECIPE.only(self.features), FOLD_NUMBERS
        )

        def build_split(fold: int) -> Split:
            return self._split(rows, f"fold = {fold}", preparations[fold])

        return dict(
            zip(
                preparations,
                run_concurrently(rows.sparkSession, build_split, preparations),
            )
        )

    def split(self, fold: int) -> Split:
        return self.holdout if fold == HOLDOUT_FOLD else self.folds[fold]

    def _split(
        self, rows: DataFrame, validation_filter: str, preparation: Preparation
    ) -> Split:
        prepared = preparation.transform(rows)
        columns = ["id", "response", *self.features]
        training = TrainingSet(
            prepared.filter(f"NOT ({validation_filter})").select(columns), self.features
        )
        return Split(training, prepared.filter(validation_filter).select(columns))
