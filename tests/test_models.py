import numpy as np
import pytest

from leadrank.models.boosting import Boosting
from leadrank.models.catalogue import LEARNERS
from leadrank.models.datasets import Dataset
from leadrank.models.forest import Forest
from leadrank.models.logistic import Logistic
from leadrank.plans import features_sql, scoring
from leadrank.session import run_concurrently
from leadrank.sources.tables import read_table
from tests.comparing import run_sql

REPRESENTATIVE_LEARNERS = {
    **{
        name: LEARNERS[name]
        for name in ("logistic", "naive_bayes", "nearest_neighbours")
    },
    "forest": Forest(trees=3, max_depth=3, resample=True),
    "boosting": Boosting(iterations=3, max_depth=2),
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_logistic_scores_match_reference_newton_solver(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feature_cols = features_sql.FEATURES.split(", ")
    pdf = run_sql(features_sql.PREPARED_SURVEY, data_dir).to_pandas().sort_values("id")
    is_train = ~pdf.is_holdout.to_numpy()
    x = np.column_stack(
        [
            pdf[feature_cols].fillna(pdf[is_train][feature_cols].mean()),
            np.ones(len(pdf)),
        ]
    )
    weights = np.zeros(8)
    penalty = np.diag([1.0] * 7 + [0.0])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x[is_train].T @ (probs - pdf.response)[is_train] + penalty @ weights
        hessian = (
            x[is_train].T * (probs * (1 - probs))[is_train] @ x[is_train] + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    scores = scoring.score_logistic(spark, data_dir).orderBy("id").toPandas()
    assert list(scores.id) == list(pdf.id[~is_train])
    assert scores.score.to_numpy() == pytest.approx(probs[~is_train], rel=1e-9)


def test_logistic_fit_raises_if_not_converged(odd_dataset):
    with pytest.raises(RuntimeError, match="hasn't converged"):
        Logistic(max_steps=2).fit(odd_dataset.holdout.training)


@pytest.mark.parametrize("answer", [0, 1])
def test_models_trained_on_single_class_predict_that_class(
    spark, degenerate_dir, answer
):
    survey_df = read_table(spark, degenerate_dir, "survey")
    split = Dataset.of(
        survey_df.selectExpr("* EXCEPT (response)", f"{answer}L AS response")
    ).holdout

    def fit_and_score(learner) -> float:
        return learner.fit(split.training).score(split.validation).first().score

    scores = run_concurrently(spark, fit_and_score, REPRESENTATIVE_LEARNERS.values())
    assert scores == pytest.approx([answer] * len(scores), abs=1e-6)
