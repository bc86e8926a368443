"""Run one job: ``python -m leadrank JOB --data FOLDER [--out FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadrank.plans import (
    call_lists,
    campaign,
    evaluation,
    exploration,
    features,
    ingest,
    planning,
    scoring,
    selection,
    similarity,
    study,
)
from leadrank.session import build_session
from leadrank.sources.publishing import publish
from leadrank.sources.tables import ONE_LINE_RECORDS_SETTING
from leadrank.streaming import answers, landing, prospects
from leadrank.streaming.running import Pace

JOBS: tuple[Callable[..., DataFrame], ...] = (
    ingest.load_survey_files,
    ingest.load_prospect_files,
    ingest.rejected_lines,
    ingest.survey_csv_round_trip,
    ingest.validate_tables,
    ingest.describe_tables,
    ingest.clean_survey,
    ingest.merge_survey_feed,
    exploration.explore_survey,
    exploration.numeric_profile,
    exploration.approx_numeric_profile,
    exploration.categorical_profile,
    exploration.category_combos,
    exploration.response_overview,
    exploration.response_shares,
    exploration.interest_crosstabs,
    exploration.channel_interest,
    exploration.region_response_counts,
    exploration.numeric_histograms,
    exploration.histograms_by_response,
    exploration.box_by_response,
    exploration.correlation_matrix,
    exploration.hypothesis_board,
    exploration.key_insights,
    exploration.interest_by_threshold,
    features.holdout_split,
    features.stratified_folds,
    features.scale_numeric,
    features.encode_categories,
    features.fit_preparation,
    features.prepare_survey,
    features.prepare_prospects,
    features.out_of_fold_features,
    features.unseen_categories,
    features.prepare_prospects_refitted,
    features.preparation_drift,
    similarity.nearest_neighbours,
    similarity.approx_nearest_neighbours,
    similarity.wide_vector_neighbours,
    scoring.score_logistic,
    scoring.score_naive_bayes,
    scoring.score_extra_trees,
    scoring.score_random_forest,
    scoring.score_nearest_neighbours,
    scoring.score_boosted_deep,
    scoring.score_boosted_leafwise,
    scoring.score_boosted_symmetric,
    selection.feature_importance,
    selection.compare_models_holdout,
    selection.compare_models_cv,
    selection.compare_models_legacy,
    selection.tune_boosted_trees,
    selection.cross_validate_logistic,
    evaluation.score_coverage,
    evaluation.precision_recall_curve,
    evaluation.precision_recall_at_k,
    evaluation.roc_auc,
    evaluation.approx_roc_auc,
    evaluation.model_scorecard,
    evaluation.legacy_scorecard,
    evaluation.fold_scorecard,
    evaluation.region_scorecards,
    evaluation.gain_lift_curves,
    evaluation.approx_gain_curve,
    evaluation.decile_table,
    evaluation.budget_report,
    evaluation.calls_for_share,
    evaluation.segment_recall,
    evaluation.model_overlap,
    call_lists.rank_scored_prospects,
    call_lists.top_call_list,
    call_lists.call_waves,
    call_lists.region_call_lists,
    call_lists.call_list_profile,
    call_lists.approx_call_cutoffs,
    campaign.train_final_model,
    campaign.rank_prospects,
    campaign.rank_prospects_naive_bayes,
    campaign.rank_prospects_refitted,
    campaign.campaign_report,
    campaign.call_list_from_files,
    campaign.refresh_call_list,
    planning.plan_campaign,
    planning.plan_every_budget,
    planning.retrain_from_feed,
    study.run_whole_study,
    prospects.stream_score_prospects,
    prospects.stream_call_list,
    answers.stream_fit_preparation,
    answers.stream_daily_interest,
    landing.stream_load_files,
)


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    **job_kwargs: object,
) -> DataFrame:
    """Run a job. If it does not write its own output, publish it to ``<out_dir>/<job name>``."""
    job_params = inspect.signature(job).parameters
    options = {"out_dir": out_dir, "pace": pace}
    job_kwargs |= {name: options[name] for name in options if name in job_params}
    result_df = job(spark, data_dir, **job_kwargs)
    if out_dir and "out_dir" not in job_params:
        return publish(result_df, f"{out_dir}/{job.__name__}")
    return result_df


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {job.__name__:<28}{inspect.getdoc(job).splitlines()[0]}" for job in JOBS
    )
    parser = argparse.ArgumentParser(
        prog="leadrank",
        description="Rank customers by their chance of buying.",
        epilog="\n".join(["jobs:", *summaries]).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=[job.__name__ for job in JOBS], metavar="JOB")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", help="folder for results; without it they are only shown"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=5, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running: '1 minute'"
    )
    parser.add_argument(
        "--calls", type=int, nargs="+", metavar="N", help="call budgets"
    )
    parser.add_argument(
        "--sale-value", type=int, nargs="+", metavar="EUR", help="a sale's worth"
    )
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV value holds a line break, so many tasks can read one file",
    )
    return parser


def _parse_budget_options(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict:
    """Return the supplied budget options as scalars or lists, matching the job's signature."""
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    for name in ("calls", "sale_value"):
        if values := getattr(args, name):
            if name not in job_params:
                raise ValueError(f"{job.__name__} has no setting {name}")
            is_scalar = isinstance(job_params[name].default, int)
            if is_scalar and len(values) > 1:
                raise ValueError(f"{job.__name__} takes one value for {name}")
            job_kwargs[name] = values[0] if is_scalar else values
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = next(job for job in JOBS if job.__name__ == args.job)
    try:
        job_kwargs = _parse_budget_options(job, args)
    except ValueError as error:
        parser.error(str(error))
    spark_conf = {ONE_LINE_RECORDS_SETTING: "true"} if args.one_line_records else {}
    spark = build_session(args.master, spark_conf)
    trigger = Pace(interval=args.every)
    result_df = run_job(spark, job, args.data, args.out, trigger, **job_kwargs)
    if args.show:
        preview_df = (
            result_df.orderBy("ranking")
            if "ranking" in result_df.columns
            else result_df
        )
        preview_df.show(args.show)
