"""Check that each estimate is within its stated error bound of the exact NumPy result."""

import numpy as np
import pandas as pd
import pytest

from leadrank.operators import estimates
from leadrank.operators.calling import SCALED_BUDGETS
from leadrank.operators.cleaning import clean
from leadrank.plans import call_lists, evaluation, exploration
from leadrank.sources.scratch import materialize
from leadrank.sources.tables import read_table
from tests.measuring import roc_auc


@pytest.fixture(scope="module")
def awkward_scores(spark):
    """Edge cases: ranges unsuited to fixed bins, heavy ties, and rare positives at a percentile boundary."""
    df = spark.range(120_000, numPartitions=12).selectExpr(
        "id", "bigint(rand(1) < 0.12) AS buys", "randn(2) AS noise"
    )
    return materialize(
        df.selectExpr("""stack(4, 'narrow', 1e9 + (noise + buys) * 1e-4, buys,
                        'vast', exp(100 * (noise + buys)), buys,
                        'tied', greatest(rint(noise + buys - 1), 0), buys,
                        'bunched', double(id), bigint(id BETWEEN 59800 AND 60100)
               ) AS (model, score, response)""")
    )


def assert_auc_is_close(estimate_df, scored_df):
    scores_by_model = dict(iter(scored_df.toPandas().groupby("model")))
    actual = estimate_df.collect()
    assert {row.model for row in actual} == set(scores_by_model)
    for row in actual:
        model_scores = scores_by_model[row.model]
        n = len(model_scores)
        n_positives = model_scores.response.sum()
        assert (row.n, row.interested) == (n, n_positives)
        if n_positives in (0, n):
            assert row.roc_auc is None
        else:
            assert row.roc_auc == pytest.approx(roc_auc(model_scores), abs=0.002)


def assert_gain_is_close(estimate_df, scored_df):
    curves = dict(iter(estimate_df.toPandas().sort_values("pct").groupby("model")))
    for model, model_scores in scored_df.toPandas().groupby("model"):
        if not model_scores.response.any():
            assert model not in curves
            continue
        cumulative = (
            model_scores.groupby("score").response.agg(["size", "sum"])[::-1].cumsum()
        )
        percents = np.arange(1, 101)
        hits = np.interp(
            len(model_scores) * percents / 100,
            [0, *cumulative["size"]],
            [0, *cumulative["sum"]],
        )
        curve = curves[model]
        assert list(curve.pct) == list(percents)
        assert np.abs(curve.gain - hits / model_scores.response.sum()).max() <= 0.005
        assert curve.gain.is_monotonic_increasing and curve.gain.iloc[-1] == 1
        assert np.allclose(curve.lift, curve.gain * 100 / percents)


def assert_cutoffs_are_close(estimate_df, scores: pd.Series):
    actual = estimate_df.orderBy("calls").collect()
    assert len(actual) == 2 and actual[0].cutoff_score >= actual[1].cutoff_score
    for row in actual:
        n_above = (scores > row.cutoff_score).sum()
        n_equal = (scores == row.cutoff_score).sum()
        assert (row.n, row.n_above, row.n_equal) == (
            len(scores),
            n_above,
            n_equal,
        ) and n_equal
        tolerance = 0.001 * row.n + 1
        assert (
            n_above <= row.calls + tolerance
            and n_above + n_equal >= row.calls - tolerance
        )


def assert_profile_is_close(estimate_df, source_pdf: pd.DataFrame):
    for row in estimate_df.collect():
        values = source_pdf[row.attribute].dropna()
        assert row.n == len(values)
        assert abs(row.n_distinct - values.nunique()) <= max(1, 0.05 * values.nunique())
        for probability, quantile in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3)
        ):
            if values.empty:
                assert quantile is None
                continue
            assert (values == quantile).any()
            assert (values < quantile).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= quantile).sum() >= (probability - 0.001) * row.n - 1


def test_error_bounds_hold_for_edge_case_scores(awkward_scores):
    assert_auc_is_close(
        estimates.sketched_roc_auc(awkward_scores, ["model"]), awkward_scores
    )
    assert_gain_is_close(
        estimates.sketched_gain_curve(awkward_scores, ["model"]), awkward_scores
    )
    cutoffs_df = estimates.approx_cutoffs(awkward_scores, SCALED_BUDGETS)
    assert_cutoffs_are_close(cutoffs_df, awkward_scores.toPandas().score)


def test_profile_error_bounds_hold_for_high_cardinality(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr("id", "id % 7 AS few")
    assert_profile_is_close(estimates.approx_profile(df, ["id", "few"]), df.toPandas())


@pytest.mark.parametrize("tables", ["larger_sample_dir", "odd_dir"])
def test_approximate_jobs_stay_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = evaluation.read_labelled_scores(spark, data_dir)
    assert_auc_is_close(evaluation.approx_roc_auc(spark, data_dir), scored_df)
    assert_gain_is_close(evaluation.approx_gain_curve(spark, data_dir), scored_df)
    scores = call_lists.read_scored_prospects(spark, data_dir).toPandas().score.dropna()
    assert_cutoffs_are_close(call_lists.approx_call_cutoffs(spark, data_dir), scores)


@pytest.mark.parametrize(
    "tables", ["larger_sample_dir", "odd_dir", "degenerate_dir", "empty_dir"]
)
def test_profile_job_stays_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile_df = exploration.approx_numeric_profile(spark, data_dir)
    assert profile_df.count() == 9
    assert_profile_is_close(
        profile_df, clean(read_table(spark, data_dir, "survey")).toPandas()
    )


def test_cutoffs_are_empty_without_finite_scores(spark, degenerate_dir):
    assert call_lists.approx_call_cutoffs(spark, degenerate_dir).isEmpty()


def test_score_lower_bound_retains_top_k_with_bounded_excess(spark):
    scored_df = spark.range(300_000).selectExpr("double(xxhash64(id)) AS score")
    k_values = (1, 1_000, 100_000, 400_000)
    for k, lower_bound in zip(
        k_values, scored_df.selectExpr(*map(estimates.sure_floor, k_values)).first()
    ):
        assert (
            min(k, 300_000)
            <= scored_df.where(scored_df.score >= lower_bound).count()
            <= 2 * k + 250
        )
