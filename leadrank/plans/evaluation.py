"""Evaluate delivered scores against the survey labels, for any number of models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr

from leadrank.functions.values import is_finite
from leadrank.operators import estimates
from leadrank.operators.budget import DEFAULT_CALLS, SALE_VALUE, budget_outcomes
from leadrank.operators.calling import BASE_SHARE, with_wave
from leadrank.operators.cleaning import filter_answered, clean
from leadrank.operators.metrics import (
    MEASURES,
    RankedLists,
    gain_and_lift,
    metric_sql,
    exact_roc_auc,
    with_leaderboard_rank,
)
from leadrank.operators.splits import assign_stratified_folds
from leadrank.operators.tallies import unpivot_categories
from leadrank.sources.scratch import broadcast_or_materialize, materialize
from leadrank.sources.tables import read_table

REPORTED_CALL_BUDGETS = (2_000, 12_000, 20_000, 24_000)
RECALL_TARGETS_PCT = (50, 75, 90, 100)
RECALL_SEGMENTS = (
    "gender",
    "vehicle_age",
    "vehicle_damage",
    "previously_insured",
    "policy_sales_channel",
)


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Read each model's deduplicated finite scores, joined to labels and cleaned attributes."""
    labels = filter_answered(clean(read_table(spark, data_dir, "survey")))
    finite_scores = read_table(spark, data_dir, "survey_scores").filter(
        is_finite("score")
    )
    # Grouping by id alone deduplicates the scores and leaves them partitioned by the join key.
    scores = finite_scores.groupBy("id").agg(
        expr("collect_set(struct(model, score)) AS scores")
    )
    labelled = scores.join(labels.select("id", "response", *attributes), "id")
    return labelled.selectExpr("id", "inline(scores)", "response", *attributes)


def _rank_by_model(spark: SparkSession, data_dir: str) -> RankedLists:
    return RankedLists(read_labelled_scores(spark, data_dir), ["model"])


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's duplicate, unmatched, missing and usable scores against the survey."""
    survey = read_table(spark, data_dir, "survey")
    score_counts = (
        read_table(spark, data_dir, "survey_scores")
        .groupBy("id", "model")
        .agg(expr("count(*) AS copies"), bool_or(is_finite("score")).alias("scored"))
    )
    label_status = survey.selectExpr(
        "id", "coalesce(response IN (0, 1), false) AS is_answered"
    )
    return (
        score_counts.join(label_status, "id", "left")
        .groupBy("model")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("sum(copies - 1) AS n_repeats"),
            expr("count_if(is_answered IS NULL) AS n_unknown"),
            expr("count_if(NOT is_answered) AS n_unanswered"),
            expr("count_if(is_answered AND scored IS NOT TRUE) AS n_unscored"),
            expr("count_if(is_answered AND scored) AS n_usable"),
            expr(
                f"{filter_answered(survey).count()} - count_if(is_answered) AS n_uncovered"
            ),
        )
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative hits, precision and recall at every rank."""
    return _rank_by_model(spark, data_dir).curve()


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at fixed budgets, sorting only the top scores."""
    scored = materialize(read_labelled_scores(spark, data_dir))
    score_lower_bound = expr(
        f"{estimates.sure_floor(max(REPORTED_CALL_BUDGETS))} AS floor"
    )
    model_stats = broadcast_or_materialize(
        scored.groupBy("model").agg(
            score_lower_bound, expr("sum(response) AS interested")
        )
    )
    top_scores = (
        scored.join(model_stats, "model")
        .filter("score >= floor")
        .select(scored.columns)
    )
    hits_at_k = RankedLists(top_scores, ["model"]).hits_at(
        {f"{k}L": str(k) for k in REPORTED_CALL_BUDGETS}
    )
    hits_at_k = hits_at_k.drop("interested").join(model_stats, "model")
    return hits_at_k.selectExpr(
        "model",
        "label AS k",
        "k AS called",
        "hits",
        metric_sql("precision_at_k"),
        metric_sql("recall_at_k"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, counting tied pairs as 0.5."""
    return exact_roc_auc(read_labelled_scores(spark, data_dir), ["model"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, using sketches to avoid a sort."""
    return estimates.sketched_roc_auc(read_labelled_scores(spark, data_dir), ["model"])


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model leaderboard: ROC AUC, plus precision, recall and F1 at the call budget."""
    return with_leaderboard_rank(
        _rank_by_model(spark, data_dir).scorecards(rounded=True).drop("hits"), "model"
    )


def legacy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard with the legacy cut-offs, for comparison with earlier reports."""
    return _rank_by_model(spark, data_dir).legacy_scorecards().drop("n", "interested")


def fold_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's metrics over 5 stratified folds."""
    fold_scores = assign_stratified_folds(
        read_labelled_scores(spark, data_dir), ["model", "response"]
    )
    scorecards = RankedLists(fold_scores, ["model", "fold"]).scorecards(rounded=False)
    return (
        scorecards.unpivot("model", list(MEASURES), "metric", "value")
        .groupBy("model", "metric")
        .agg(
            expr("int(count(value)) AS n_folds"),
            expr("avg(value) AS mean"),
            expr("stddev_samp(value) AS std"),
        )
    )


def region_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and region, with a proportional call budget for each region."""
    scored = read_labelled_scores(spark, data_dir, "region_code").filter(
        "region_code IS NOT NULL"
    )
    scorecards = RankedLists(scored, ["model", "region_code"]).scorecards(rounded=False)
    return scorecards.selectExpr(
        "model",
        "region_code",
        "n AS n_rows",
        "interested",
        "k",
        "hits",
        "precision_at_k",
        "recall_at_k",
        "roc_auc",
    )


def gain_lift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gain and lift for both classes at every percentile."""
    return gain_and_lift(read_labelled_scores(spark, data_dir), ["model"])


def approx_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's gain (to within 0.005) and lift at every percentile, without a sort."""
    scored = materialize(read_labelled_scores(spark, data_dir).drop("id"))
    return estimates.sketched_gain_curve(scored, ["model"])


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's decile table, comparing its gain with ideal and random baselines."""
    return _rank_by_model(spark, data_dir).deciles()


def budget_report(
    spark: SparkSession,
    data_dir: str,
    calls: Sequence[int] = DEFAULT_CALLS,
    sale_value: int = SALE_VALUE,
) -> DataFrame:
    """Report customers reached and revenue gain over a random baseline, per model and budget."""
    n_prospects = read_table(spark, data_dir, "prospects").count()
    return budget_outcomes(
        _rank_by_model(spark, data_dir), n_prospects, calls, sale_value
    )


def calls_for_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calls each model needs to reach each recall target, and the cost saving."""
    return _rank_by_model(spark, data_dir).calls_to_reach(RECALL_TARGETS_PCT)


def segment_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall at the call budget, broken down by customer segment."""
    scored = read_labelled_scores(spark, data_dir, *RECALL_SEGMENTS)
    scored_with_wave = with_wave(scored, [BASE_SHARE], ["model"])
    return (
        unpivot_categories(
            scored_with_wave, RECALL_SEGMENTS, ["model", "response", "wave"]
        )
        .groupBy("model", "attribute", "category")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(wave) AS called"),
            expr("sum(response) AS interested"),
            expr("count_if(wave = 1 AND response = 1) AS hits"),
        )
        .selectExpr("*", metric_sql("recall_at_k"))
    )


def model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping calls and hits for each model pair, over the customers both scored."""
    scored = materialize(read_labelled_scores(spark, data_dir))
    scores_a = scored.selectExpr(
        "id", "response", "model AS model_a", "score AS score_a"
    )
    scores_b = scored.selectExpr("id", "model AS model_b", "score AS score_b")
    # Scores are deduplicated, so the self-join sees at most one row per customer and model.
    paired = scores_a.join(scores_b, "id").filter("model_a < model_b")
    pair_keys = ["model_a", "model_b"]
    for side in "ab":
        paired = with_wave(paired, [BASE_SHARE], pair_keys, f"score_{side}")
        paired = paired.selectExpr("* EXCEPT (wave)", f"wave IS NOT NULL AS by_{side}")
    return paired.groupBy(pair_keys).agg(
        expr("count(*) AS n_common"),
        expr("count_if(by_a) AS k"),
        expr("count_if(by_a AND by_b) AS called_both"),
        expr("count_if(by_a AND response = 1) AS hits_a"),
        expr("count_if(by_b AND response = 1) AS hits_b"),
        expr("count_if(by_a AND by_b AND response = 1) AS hits_both"),
    )
