"""L2-regularised logistic regression, fitted by Newton's method with one aggregation per step."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.functions.values import double_literal
from leadrank.models.base import Classifier, Learner
from leadrank.models.training_set import TrainingSet, filled

# Convergence is quadratic: the error after a Newton step is about the square of the step size.
STEP_TOLERANCE = 1e-5
# A relative loss increase below this threshold may be floating-point error.
LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel(Classifier):
    features: list[str]
    means: list[float]
    weights: list[float]
    intercept: float

    def margin(self) -> str:
        """Return a SQL expression for the log-odds of the positive class."""
        terms = [double_literal(self.intercept)] + [
            f"{double_literal(weight)} * {value}"
            for weight, value in zip(self.weights, filled(self.features, self.means))
        ]
        return f"({' + '.join(terms)})"

    def score(self, prepared: DataFrame) -> DataFrame:
        return prepared.withColumn("score", expr(f"1 / (1 + exp(-{self.margin()}))"))


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises ``penalty / 2 * ||w||^2`` plus the total log loss; the intercept is not penalised.

    Steps that increase the objective are halved. Raises if not converged within ``max_steps``.
    """

    penalty: float = 1.0
    max_steps: int = 100

    def fit(self, training: TrainingSet) -> LogisticModel:
        negative, positive = training.classes()
        features = training.features
        means = training.means()
        if not (negative.n_rows and positive.n_rows):
            intercept = math.inf if positive.n_rows else -math.inf
            return LogisticModel(features, means, [0.0] * len(features), intercept)

        def build_model(params: np.ndarray) -> LogisticModel:
            return LogisticModel(
                features, means, params[:-1].tolist(), float(params[-1])
            )

        penalties = np.array([self.penalty] * len(features) + [0])
        best_params = np.array(
            [0] * len(features) + [math.log(positive.n_rows / negative.n_rows)]
        )
        best_loss = math.inf
        step = np.zeros_like(best_params)
        for _ in range(self.max_steps):
            candidate = best_params - step
            loss, gradient, hessian = _loss_and_derivatives(
                build_model(candidate), training.rows
            )
            loss += penalties @ candidate**2 / 2
            if loss > best_loss * (1 + LOSS_TOLERANCE):
                step /= 2
                continue
            best_params, best_loss = candidate, loss
            step = np.linalg.solve(
                hessian + np.diag(penalties), gradient + penalties * best_params
            )
            if np.abs(step).max() < STEP_TOLERANCE:
                return build_model(best_params - step)
        raise RuntimeError(
            f"the logistic fit hasn't converged in {self.max_steps} steps"
        )


def _loss_and_derivatives(
    model: LogisticModel, rows: DataFrame
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute total log loss, gradient and Hessian w.r.t. weights and intercept in one scan."""
    inputs = [*filled(model.features, model.means), "1D"]
    columns = [f"{value} AS x{index}" for index, value in enumerate(inputs)]
    upper = np.triu_indices(len(inputs))
    loss, *sums = (
        rows.selectExpr(*columns, "response", f"{model.margin()} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(
            "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - response * margin)",
            *(f"sum((chance - response) * x{index})" for index in range(len(inputs))),
            *(
                f"sum(chance * (1 - chance) * x{row} * x{column})"
                for row, column in zip(*upper)
            ),
        )
        .first()
    )
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[upper] = hessian.T[upper] = sums[len(inputs) :]
    return loss, np.array(sums[: len(inputs)]), hessian
