"""Check ranking metrics against hand-computed values on a small dataset."""

from fractions import Fraction

import pytest
from leadrank.operators.metrics import RankedLists, gain_and_lift
from leadrank.sources.scratch import create_literal_table

SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]
RESPONSES = [1, 0, 1, 1, 0, 0, 1, 0]
SCORE_TRANSFORMS = {
    "plain": lambda score: score,
    "cubed": lambda score: score**3,
    "negated": lambda score: -score,
    "flat": lambda score: 1.0,
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (model, customer_id, transform(score), response)
        for model, transform in SCORE_TRANSFORMS.items()
        for customer_id, (score, response) in enumerate(zip(SCORES, RESPONSES), start=1)
    ]
    schema = "model string, id bigint, score double, response bigint"
    return create_literal_table(spark, rows, schema)


@pytest.fixture
def lists(scored, unmerged_partitions) -> RankedLists:
    return RankedLists(scored, ["model"])


def test_metrics_use_exactly_k_rows_and_break_ties_by_id(lists):
    scorecard = (
        lists.scorecards(rounded=True, share=Fraction(3, 8))
        .filter("model = 'plain'")
        .first()
    )
    assert (
        scorecard.k,
        scorecard.precision_at_k,
        scorecard.recall_at_k,
        scorecard.f1,
    ) == (3, 0.6667, 0.5, 0.571)
    hits_at_k = (
        lists.hits_at({k: k for k in ("0", "2", "4", "99")})
        .filter("model = 'plain'")
        .collect()
    )
    assert sorted((row.k, row.hits) for row in hits_at_k) == [
        (0, 0),
        (2, 1),
        (4, 3),
        (8, 4),
    ]


def test_roc_auc_gives_ties_half_credit_and_depends_only_on_rank(lists):
    auc_by_model = {
        row.model: row.roc_auc for row in lists.scorecards(rounded=False).collect()
    }
    assert auc_by_model == {
        "plain": 11.5 / 16,
        "cubed": 11.5 / 16,
        "negated": 4.5 / 16,
        "flat": 0.5,
    }


def test_gain_and_lift_by_quartile(scored):
    curve_df = gain_and_lift(scored.filter("model = 'plain'")).filter(
        "response = 1 AND pct % 25 = 0"
    )
    points = [(row.gain, row.lift) for row in curve_df.orderBy("pct").collect()]
    assert points == [(0.25, 1.0), (0.75, 1.5), (0.75, 1.0), (1.0, 1.0)]


def test_calls_needed_to_reach_target_recall(lists):
    actual = lists.calls_to_reach([75, 100]).filter("model = 'plain'").collect()
    assert {row.target_pct: row.calls for row in actual} == {75: 4, 100: 7}
