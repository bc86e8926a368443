"""Call lists built from precomputed scores. Prospects without a finite score rank last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leadrank.functions.exact import ceil_share
from leadrank.functions.values import is_finite
from leadrank.operators import calling, estimates
from leadrank.operators.cleaning import cast_integer_columns, recode
from leadrank.operators.tallies import unpivot_categories
from leadrank.sources.publishing import publish
from leadrank.sources.scratch import materialize, resolve_output_folder, scratch_scope
from leadrank.sources.tables import read_table

PROFILE_ATTRIBUTES = (
    "gender",
    "vehicle_age",
    "vehicle_damage",
    "previously_insured",
    "region_code",
    "policy_sales_channel",
)


def read_scored_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all prospects with their precomputed ``score``, which is null if none is finite."""
    finite_scores_df = read_table(spark, data_dir, "prospect_scores").filter(
        is_finite("score")
    )
    # Rows sharing an id are duplicates. Grouping by id alone partitions them by the join key.
    scores_df = finite_scores_df.groupBy("id").agg(F.max("score").alias("score"))
    return cast_integer_columns(read_table(spark, data_dir, "prospects")).join(
        scores_df, "id", "left"
    )


@scratch_scope()
def rank_scored_prospects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all prospects, ranked in call order, without their scores."""
    ranked_df = calling.with_ranking(read_scored_prospects(spark, data_dir)).drop(
        "score"
    )
    return publish(
        ranked_df, f"{resolve_output_folder(spark, out_dir)}/ranked_prospects"
    )


def top_call_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calls: int = calling.BASE_CALLS,
) -> DataFrame:
    """Write the top ``calls`` prospects (20,000 by default) in call order."""
    top_df = calling.select_top_calls(
        read_scored_prospects(spark, data_dir).select("id", "score"), calls
    )
    return publish(top_df, f"{resolve_output_folder(spark, out_dir)}/top_call_list")


@scratch_scope()
def call_waves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the prospects in the base budget (wave 1) and those added by doubling it (wave 2)."""
    scored_df = read_scored_prospects(spark, data_dir).select("id", "score")
    waves_df = calling.with_wave(scored_df, [calling.BASE_SHARE, calling.RAISED_SHARE])
    path = f"{resolve_output_folder(spark, out_dir)}/call_waves"
    return publish(waves_df.filter("wave IS NOT NULL"), path, partition_by=["wave"])


@scratch_scope()
def region_call_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one ranked list per region, allocating the budget in proportion to region size."""
    scored_df = read_scored_prospects(spark, data_dir).select(
        "id", "region_code", "score"
    )
    ranked_df = calling.with_ranking(scored_df, ["region_code"], calling.BASE_SHARE)
    path = f"{resolve_output_folder(spark, out_dir)}/region_call_lists"
    return publish(ranked_df, path, partition_by=["region_code"])


def call_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's share of the call budget with its share of all prospects."""
    prospects_df = recode(read_scored_prospects(spark, data_dir)).select(
        "id", "score", *PROFILE_ATTRIBUTES
    )
    n_prospects = f"{read_table(spark, data_dir, 'prospects').count()}L"
    waves_df = calling.with_wave(prospects_df, [calling.BASE_SHARE])
    return (
        unpivot_categories(waves_df, PROFILE_ATTRIBUTES, ["wave"])
        .groupBy("attribute", "category")
        .agg(expr("count(*) AS n"), expr("count(wave) AS called"))
        .selectExpr(
            "*",
            f"called / {ceil_share(n_prospects, calling.BASE_SHARE)} AS call_share",
            f"call_share / (n / {n_prospects}) AS over_representation",
        )
    )


def approx_call_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold for each budget, for selecting calls without a ranking."""
    scores_df = (
        read_scored_prospects(spark, data_dir)
        .select("score")
        .filter("score IS NOT NULL")
    )
    return estimates.approx_cutoffs(materialize(scores_df), calling.SCALED_BUDGETS)
