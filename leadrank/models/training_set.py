"""Preprocessed training data with cached summary statistics shared across learners."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.functions.trees import DEFAULT_BINS
from leadrank.functions.values import double_literal
from leadrank.models.grid import Grid


@dataclass(frozen=True)
class Moments:
    """Count, mean and population variance of a feature's non-null values."""

    n: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        if not (self.n and other.n):
            return self if self.n else other
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        within_var = (1 - weight) * self.variance + weight * other.variance
        between_var = weight * (1 - weight) * delta**2
        return Moments(
            self.n + other.n, self.mean + weight * delta, within_var + between_var
        )


@dataclass(frozen=True)
class ClassSummary:
    """Row count and per-feature moments for one response class."""

    n_rows: int
    moments: list[Moments]


class TrainingSet:
    """Rows with an ``id``, a binary ``response`` and nullable numeric ``features``.

    Each summary is computed once and cached, even when learners request it concurrently.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str]) -> None:
        self.rows = rows
        self.features = list(features)
        self._summarising = threading.Lock()
        self._binning = threading.Lock()
        self._grids: dict[int, Grid] = {}

    def classes(self) -> tuple[ClassSummary, ClassSummary]:
        """Return the negative and positive class summaries, in that order."""
        with self._summarising:
            return self._classes

    def overall(self) -> list[Moments]:
        negative, positive = self.classes()
        return [a + b for a, b in zip(negative.moments, positive.moments)]

    def means(self) -> list[float]:
        """Return each feature's mean for null imputation, or 0 if it has no non-null values."""
        return [moments.mean for moments in self.overall()]

    def grid(self, n_bins: int = DEFAULT_BINS) -> Grid:
        with self._binning:
            if n_bins not in self._grids:
                self._grids[n_bins] = Grid.of(self.rows, self.features, n_bins)
            return self._grids[n_bins]

    @cached_property
    def _classes(self) -> tuple[ClassSummary, ClassSummary]:
        # Use exact moments for constant features, so rounding error isn't mistaken for signal.
        moment_exprs = [
            f"""if(min({x}) < max({x}),
                   struct(count({x}) AS n, avg({x}) AS mean, var_pop({x}) AS variance),
                   struct(count({x}) AS n, coalesce(min({x}), 0) AS mean, 0D AS variance))"""
            for x in (f"double(`{name}`)" for name in self.features)
        ]
        class_stats = self.rows.groupBy("response").agg(
            expr("count(*) AS n_rows"),
            expr(f"array({', '.join(moment_exprs)}) AS moments"),
        )
        classes = [ClassSummary(0, [Moments()] * len(self.features))] * 2
        for row in class_stats.collect():
            classes[row.response] = ClassSummary(
                row.n_rows, [Moments(*m) for m in row.moments]
            )
        return classes[0], classes[1]


def filled(features: Sequence[str], means: Sequence[float]) -> list[str]:
    """Return SQL expressions that cast each feature to double and impute nulls with its mean."""
    return [
        f"coalesce(double(`{name}`), {double_literal(mean)})"
        for name, mean in zip(features, means)
    ]
