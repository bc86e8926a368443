"""Survey splits and feature preprocessing for training and scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadrank.models.catalogue import (
    ALL_FEATURES,
    MODEL_FEATURES,
    RECIPE,
    VEHICLE_AGE_FEATURES,
)
from leadrank.models.datasets import Dataset, unscaled_features
from leadrank.operators.cleaning import filter_answered, clean
from leadrank.operators.joins import fill_missing_keys
from leadrank.operators.preparation import Preparation
from leadrank.operators.splits import assign_stratified_folds, add_holdout_flag
from leadrank.operators.tallies import unpivot, count_values
from leadrank.session import run_concurrently
from leadrank.sources.publishing import get_current_version, new_version, publish
from leadrank.sources.scratch import resolve_output_folder, scratch_scope
from leadrank.sources.tables import read_table, ensure_parallelism

# Features whose parameters are fitted without labels, so they can be refitted on the prospects.
UNSUPERVISED_FEATURES = (*RECIPE.scaled, *RECIPE.frequency_encoded)


def _read_clean_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "prospects"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of the labelled rows to the holdout set."""
    survey = ensure_parallelism(read_table(spark, data_dir, "survey"), "id")
    return add_holdout_flag(filter_answered(survey).select("id", "response"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign the training rows to five folds, stratified by response."""
    return assign_stratified_folds(
        holdout_split(spark, data_dir).filter("NOT is_holdout").drop("is_holdout")
    )


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the premium and rescale age and tenure, with scalers fitted on the full survey."""
    survey = clean(read_table(spark, data_dir, "survey"))
    scalers = Preparation.fit(survey, RECIPE.only(RECIPE.scaled))
    return scalers.transform(survey).select("id", *RECIPE.scaled)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply target, frequency and one-hot encoding, with encoders fitted on the full survey."""
    survey = unscaled_features(read_table(spark, data_dir, "survey"))
    encoders = Preparation.fit(survey, RECIPE.only(RECIPE.encoded))
    return encoders.transform(survey).select(
        "id", *RECIPE.encoded, *VEHICLE_AGE_FEATURES
    )


@scratch_scope()
def _publish_preparation(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    with new_version(spark, f"{out_dir}/preparation") as folder:
        Dataset.read(spark, data_dir, ALL_FEATURES).preparation.save(folder)
    return folder


def fit_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scalers and encoders on the training rows, save them, and return their parameters."""
    folder = _publish_preparation(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    return Preparation.load(spark, folder).parameters.drop("support")


def prepare_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve features for the labelled rows, fitting on the training rows only."""
    dataset = Dataset.read(spark, data_dir, ALL_FEATURES)
    prepared = dataset.preparation.transform(dataset.rows)
    return prepared.select("id", "is_holdout", "response", *ALL_FEATURES)


def prepare_prospects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the prospects' model features using the saved parameters, fitting them if absent."""
    out_dir = resolve_output_folder(spark, out_dir)
    saved_path = get_current_version(spark, f"{out_dir}/preparation")
    preparation = Preparation.load(
        spark, saved_path or _publish_preparation(spark, data_dir, out_dir)
    )
    prepared = preparation.only(MODEL_FEATURES).transform(
        _read_clean_prospects(spark, data_dir)
    )
    return publish(
        prepared.select("id", *MODEL_FEATURES), f"{out_dir}/prepared_prospects"
    )


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's features, fitting on the other folds to avoid target leakage."""
    fold_dfs = [
        split.validation.selectExpr(
            "id", f"{fold} AS fold", "response", *MODEL_FEATURES
        )
        for fold, split in Dataset.read(spark, data_dir).folds.items()
    ]
    return reduce(DataFrame.union, fold_dfs)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prospects in each category that is absent from the training rows."""
    prospects = _read_clean_prospects(spark, data_dir)
    prospect_counts = count_values(prospects, RECIPE.encoded, as_type="string")
    training = Dataset.read(spark, data_dir, RECIPE.encoded).training_rows
    training_counts = count_values(training, RECIPE.encoded, as_type="string")
    # Both sides are pre-aggregated to one row per category, so frequent ones cannot skew the join.
    return (
        prospect_counts.join(
            training_counts.withColumnRenamed("n", "n_known"),
            ["attribute", "value"],
            "left",
        )
        .filter("n_known IS NULL")
        .selectExpr(
            "attribute AS feature",
            "value AS category",
            "n",
            f"n / {prospects.count()} AS share",
        )
    )


def refit_preparation(clean_prospects: DataFrame) -> Preparation:
    """Fit the scalers and the sales channel frequency encoder on the prospects."""
    return Preparation.fit(clean_prospects, RECIPE.only(UNSUPERVISED_FEATURES))


def _fit_saved_and_refitted_preparations(
    spark: SparkSession, data_dir: str, prospects: DataFrame
) -> list[Preparation]:
    fit_fns = [
        lambda: Dataset.read(spark, data_dir).preparation,
        lambda: refit_preparation(prospects),
    ]
    return run_concurrently(spark, lambda fit_fn: fit_fn(), fit_fns)


def prepare_prospects_refitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prospects' model features, refitting the scalers and frequency encoder on them.

    Only the region target encoding comes from training. This reproduces call lists that were
    built that way; ``prepare_prospects`` returns features consistent with the model's training.
    """
    prospects = _read_clean_prospects(spark, data_dir)
    saved, refitted = _fit_saved_and_refitted_preparations(spark, data_dir, prospects)
    prepared = refitted.transform(
        saved.only(RECIPE.target_encoded).transform(prospects)
    )
    return prepared.select("id", *MODEL_FEATURES)


def preparation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each feature shifts when its parameters are refitted on the prospects."""
    features = UNSUPERVISED_FEATURES
    prospects = _read_clean_prospects(spark, data_dir).select(*features)
    saved, refitted = _fit_saved_and_refitted_preparations(spark, data_dir, prospects)
    # Compute both versions on the same row to avoid a self-join of the prospects.
    with_saved = saved.only(features).transform(
        prospects.selectExpr("*", "struct(*) AS raw")
    )
    with_refitted = refitted.transform(
        with_saved.selectExpr("raw.*", f"struct({', '.join(features)}) AS saved")
    )
    shifts = with_refitted.selectExpr(
        *(f"{name} - saved.{name} AS {name}" for name in features)
    )
    summary = (
        unpivot(shifts, features, as_type="double")
        .groupBy("attribute")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean_shift"),
            expr("avg(abs(value)) AS mean_abs_shift"),
            expr("max(abs(value)) AS max_abs_shift"),
        )
    )
    full_summary = fill_missing_keys(summary, "attribute", features).fillna(0, ["n"])
    return full_summary.withColumnRenamed("attribute", "feature")
