"""Reference ranking metrics computed with pandas, used to validate the Spark results."""

import math

import pandas as pd


def roc_auc(scored: pd.DataFrame) -> float:
    n_positives = scored.response.sum()
    u_statistic = (
        scored.score.rank()[scored.response == 1].sum()
        - n_positives * (n_positives + 1) / 2
    )
    return u_statistic / n_positives / (len(scored) - n_positives)


def hits_at_k(scored: pd.DataFrame, k: int) -> int:
    return (
        scored.sort_values(["score", "id"], ascending=[False, True]).response[:k].sum()
    )


def compute_scorecard(scored: pd.DataFrame) -> dict[str, float]:
    k = math.ceil(20 * len(scored) / 127)
    n_positives = scored.response.sum()
    hits = hits_at_k(scored, k)
    return {
        "roc_auc": roc_auc(scored),
        "precision_at_k": hits / k,
        "recall_at_k": hits / n_positives,
        "f1": 2 * hits / (k + n_positives),
    }


def assert_ranked_by_score(ranked: pd.DataFrame) -> None:
    ordered = ranked.sort_values(["score", "id"], ascending=[False, True])
    assert list(ordered.ranking) == list(range(1, len(ranked) + 1))
    assert ranked.score.between(0, 1).all() and ranked.id.is_unique
