"""Campaign planning jobs: call budgets, retraining and model selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from leadrank.models.catalogue import FINAL_MODEL, LEARNERS
from leadrank.models.datasets import Dataset
from leadrank.models.scoring_model import ScoringModel
from leadrank.operators import budget, upserts
from leadrank.operators.metrics import RankedLists
from leadrank.plans.campaign import final_model, model_path, ranking_by
from leadrank.session import run_concurrently
from leadrank.sources.publishing import publish, read_published, require_version
from leadrank.sources.scratch import (
    create_literal_table,
    resolve_output_folder,
    scratch_scope,
)
from leadrank.sources.tables import read_table


def plan_campaign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calls: Sequence[int] = budget.DEFAULT_CALLS,
    sale_value: Sequence[int] = (budget.SALE_VALUE,),
) -> DataFrame:
    """Publish the final model's call list, expected reach and earnings for each call budget.

    The plan has one row per combination of ``calls`` and ``sale_value``. ``cutoff_score`` is the
    score of the last prospect called. The plan is empty if there are no prospects or no positive
    responses in the holdout set.
    """
    return _publish_budget_plan(
        spark, data_dir, out_dir, budget.listed_budgets(spark, calls), sale_value
    )


def plan_every_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    step: int = 1_000,
    sale_value: Sequence[int] = (budget.SALE_VALUE, 1_200),
) -> DataFrame:
    """Publish the campaign plan in increments of ``step`` calls, up to calling all prospects."""
    budgets = budget.stepped_budgets(
        spark, step, read_table(spark, data_dir, "prospects").count()
    )
    return _publish_budget_plan(spark, data_dir, out_dir, budgets, sale_value)


@scratch_scope()
def _publish_budget_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    budgets: DataFrame,
    sale_values: Sequence[int],
) -> DataFrame:
    out_dir = resolve_output_folder(spark, out_dir)
    dataset = Dataset.read(spark, data_dir)
    model = final_model(dataset, out_dir)
    prospects_df = read_table(spark, data_dir, "prospects")
    ranked_df = ranking_by(model, prospects_df)
    n_prospects = prospects_df.count()
    plan_dir = f"{out_dir}/plan"
    call_list_df = budget.with_first_budget(
        ranked_df.drop("score"), budgets, n_prospects
    )
    publish(call_list_df, f"{plan_dir}/called_prospects")

    last_called_df = budgets.join(
        ranked_df, expr(f"ranking = least(calls, {n_prospects})")
    )
    cutoffs_df = last_called_df.selectExpr("calls", "score AS cutoff_score")
    scores_df = publish(
        model.score_answered(dataset.holdout_rows), f"{plan_dir}/holdout_scores"
    )
    plan_df = budget.planned_outcomes(scores_df, cutoffs_df, n_prospects, sale_values)
    plan_df = plan_df.selectExpr("calls", "sale_value", "* EXCEPT (calls, sale_value)")
    return publish(plan_df, f"{plan_dir}/budgets")


@scratch_scope()
def retrain_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the final model with the survey feed applied, and select the old or the new model.

    Both are evaluated on the new holdout set, excluding the current model's training customers.
    The retrained model is selected unless its recall is lower or null. Both models remain saved,
    and the selection is published last; :func:`load_selected_model` loads the selected model.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    survey_df = upserts.add_null_version_columns(read_table(spark, data_dir, "survey"))
    changes_df = upserts.get_latest_records(read_table(spark, data_dir, "survey_feed"))
    old_dataset = Dataset.read(spark, data_dir)
    new_dataset = Dataset.of(
        upserts.upsert(survey_df, changes_df), source="survey and survey_feed"
    )
    model_paths = {
        "current": model_path(out_dir),
        "retrained": model_path(out_dir, "retrained"),
    }

    def retrain() -> ScoringModel:
        return ScoringModel.fit(new_dataset, LEARNERS[FINAL_MODEL]).publish(
            spark, model_paths["retrained"]
        )

    models = run_concurrently(
        spark,
        lambda get_model: get_model(),
        [lambda: final_model(old_dataset, out_dir), retrain],
    )
    eval_df = new_dataset.holdout_rows.join(
        old_dataset.training_rows, "id", "left_anti"
    )
    score_dfs = [
        model.score_answered(eval_df).select(lit(name).alias("model"), "*")
        for name, model in zip(model_paths, models)
    ]
    scores_df = publish(
        reduce(DataFrame.union, score_dfs), f"{out_dir}/retraining/scores"
    )

    train_sizes = [
        (name, dataset.training_rows.count())
        for name, dataset in zip(model_paths, (old_dataset, new_dataset))
    ]
    metrics_df = RankedLists(scores_df, ["model"]).scorecards(rounded=True).drop("hits")
    summary_df = create_literal_table(
        spark, train_sizes, "model string, n_train bigint"
    ).join(metrics_df, "model", "left")
    current_recall, retrained_recall = (
        f"max(if(model = '{name}', recall_at_k, NULL)) OVER ()" for name in model_paths
    )
    selection_expr = f"if({retrained_recall} >= coalesce({current_recall}, 0), 'retrained', 'current')"
    summary_df = summary_df.fillna(0, ["n", "interested", "k"]).selectExpr(
        "*", f"model = {selection_expr} AS chosen"
    )
    comparison_df = publish(summary_df, f"{out_dir}/retraining/comparison")

    selected_name = comparison_df.filter("chosen").first().model
    selection_rows = [
        (selected_name, require_version(spark, model_paths[selected_name]))
    ]
    publish(
        create_literal_table(spark, selection_rows, "model string, folder string"),
        _model_selection_path(out_dir),
    )
    return comparison_df


def load_selected_model(spark: SparkSession, out_dir: str) -> ScoringModel:
    """Load the exact model version selected by the last completed comparison."""
    return ScoringModel.read(
        spark, read_published(spark, _model_selection_path(out_dir)).first().folder
    )


def _model_selection_path(out_dir: str) -> str:
    return f"{out_dir}/retraining/choice"
