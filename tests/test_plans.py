"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from leadrank.operators.calling import select_top_calls, with_ranking
from leadrank.plans import (
    call_lists,
    evaluation,
    exploration,
    features,
    scoring,
    similarity,
)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def ranked_prospects(spark, data_dir):
    return with_ranking(call_lists.read_scored_prospects(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        ranked_prospects,
        evaluation.precision_recall_curve,
        exploration.interest_by_threshold,
        features.stratified_folds,
        similarity.wide_vector_neighbours,
    ],
)
def test_row_level_jobs_avoid_unscalable_operators(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


@pytest.mark.parametrize("job", [features.prepare_survey, scoring.score_naive_bayes])
def test_preprocessing_and_scoring_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|rangepartitioning|Python", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(exploration.channel_interest(spark, sample_dir))
    assert "ReadSchema: struct<policy_sales_channel:double,response:bigint>" in plan
    assert "In(response, [0,1])" in plan


def test_top_calls_avoid_global_sort_with_many_partitions(
    spark, sample_dir, plan_of, setting
):
    setting("spark.sql.shuffle.partitions", 2_000)
    top_df = select_top_calls(call_lists.read_scored_prospects(spark, sample_dir))
    assert "rangepartitioning" not in plan_of(top_df) and "TakeOrdered" in plan_of(
        top_df
    )
    assert all("prospect" in file for file in top_df.inputFiles())


def test_scores_are_shuffled_once_when_joined_to_labels(
    spark, sample_dir, plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        plan_of(evaluation.read_labelled_scores(spark, sample_dir)).count(
            "hashpartitioning"
        )
        == 2
    )


def test_crosstabs_scan_survey_once(spark, sample_dir, plan_of):
    assert (
        plan_of(exploration.interest_crosstabs(spark, sample_dir)).count("ReadSchema")
        == 1
    )
