"""Fitted tree ensemble model, shared by forests and gradient boosting."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from leadrank.functions.lookups import BinEncoder, TreeLookup
from leadrank.functions.trees import Tree
from leadrank.models.base import Classifier
from leadrank.models.grid import Bins
from leadrank.session import ship_package
from leadrank.sources import folders


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """Boosted trees add to ``base_margin`` in log-odds; forests leave it None and average trees."""

    bins: list[Bins]
    trees: list[Tree]
    base_margin: float | None = None

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        bins = np.stack(
            [binning.locate(values) for binning, values in zip(self.bins, features)]
        )
        codes = self._coding.encode(bins).astype(np.intp)
        start_nodes = (lookup(codes) for lookup in self._crowns)
        total = sum(
            tree.predict(bins, nodes) for tree, nodes in zip(self.trees, start_nodes)
        )
        if self.base_margin is None:
            return total / len(self.trees)
        return sigmoid(self.base_margin + total)

    def score(self, prepared: DataFrame) -> DataFrame:
        ship_package(prepared.sparkSession)
        # Broadcast size is bounded by tree count and depth, regardless of training data size.
        broadcast_model = prepared.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_proba(*columns: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.predict([column.to_numpy() for column in columns])
            )

        return prepared.withColumn(
            "score", predict_proba(*(binning.filled() for binning in self.bins))
        )

    def importances(self) -> list[tuple[str, float, float]]:
        """Return ``(feature, mean, std)`` of normalised gain across trees. The means sum to 1."""
        gains = np.array([tree.gain_by_feature for tree in self.trees])
        totals = gains.sum(axis=1, keepdims=True)
        normalised_gains = np.divide(
            gains, totals, out=np.zeros_like(gains), where=totals > 0
        )
        mean = normalised_gains.sum(axis=0) / (normalised_gains.sum() or 1)
        names = [binning.feature for binning in self.bins]
        return list(zip(names, mean.tolist(), normalised_gains.std(axis=0).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {
            "bins": list(map(asdict, self.bins)),
            "n_trees": len(self.trees),
            "base_margin": self.base_margin,
        }
        folders.write_json(spark, f"{folder}/classifier.json", metadata)
        buffer = io.BytesIO()
        for tree in self.trees:
            for field in fields(Tree):
                np.save(buffer, getattr(tree, field.name))
        folders.write_bytes(spark, f"{folder}/trees.npy", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        metadata = folders.read_json(spark, f"{folder}/classifier.json")
        buffer = io.BytesIO(folders.read_bytes(spark, f"{folder}/trees.npy"))
        trees = [
            Tree(*(np.load(buffer)[()] for _ in fields(Tree)))
            for _ in range(metadata["n_trees"])
        ]
        return cls(
            [Bins(**params) for params in metadata["bins"]],
            trees,
            metadata["base_margin"],
        )

    @cached_property
    def _coding(self) -> BinEncoder:
        return BinEncoder([len(binning.edges) for binning in self.bins])

    @cached_property
    def _crowns(self) -> list[TreeLookup]:
        """Lookup tables for the top of each tree; full tables would far exceed the model's size."""
        truncated_trees = map(Tree.crown, self.trees)
        return [
            TreeLookup(tree, self._coding, np.arange(len(tree.left)))
            for tree in truncated_trees
        ]
