"""Maintain statistics over streaming survey responses, including late data and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadrank.models.catalogue import RECIPE
from leadrank.operators.cleaning import filter_answered, cast_integer_columns
from leadrank.operators.preparation import Preparation, Recipe, value_counts
from leadrank.operators.upserts import (
    VERSION_COLUMNS,
    deduplicate_events,
    build_changelog,
)
from leadrank.sources.publishing import (
    get_current_version,
    new_version,
    publish,
    read_published,
    require_version,
)
from leadrank.sources.scratch import materialize, resolve_output_folder, scratch_scope
from leadrank.sources.tables import stream_table
from leadrank.streaming.running import Pace, cached, run_streams

DAILY_KEYS = ["answer_date", "region_code"]


def maintain_preparation(
    events: DataFrame, folder: str, pace: Pace = Pace(), recipe: Recipe = RECIPE
) -> Preparation:
    """Refit ``folder/preparation`` on each customer's latest record after every micro-batch.

    A correction can retract a minimum or an entire category, so the state holds per-value counts
    instead of running sums. Each batch's cost scales with its events plus the distinct values.
    """
    spark = events.sparkSession
    path = f"{folder}/preparation"
    columns = ["id", *VERSION_COLUMNS, *recipe.scaled, *recipe.encoded, "response"]
    changelog = filter_answered(
        build_changelog(cast_integer_columns(events).select(columns))
    )

    def refit(counts: DataFrame, _batch_id: int) -> None:
        with scratch_scope(), new_version(spark, path) as version_path:
            Preparation.fit_counts(materialize(counts), recipe).save(version_path)

    writer = (
        value_counts(changelog, recipe)
        .writeStream.outputMode("complete")
        .foreachBatch(refit)
    )
    run_streams(spark, {f"{folder}/checkpoint": writer}, pace)
    return Preparation.load(spark, require_version(spark, path))


def maintain_daily_interest(
    events: DataFrame, folder: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each micro-batch's updated totals by day and region into ``folder/daily_interest``.

    Batches contain full totals rather than increments, so replaying a batch is idempotent.
    """
    spark = events.sparkSession
    path = f"{folder}/daily_interest"
    responses = filter_answered(cast_integer_columns(events)).selectExpr(
        "event_id", "date(changed_at) AS answer_date", "region_code", "response"
    )
    daily_totals = (
        deduplicate_events(responses.dropna(subset=DAILY_KEYS))
        .groupBy(DAILY_KEYS)
        .agg(expr("count(*) AS n"), expr("sum(response) AS interested"))
        .selectExpr("*", "interested / n AS interest_share")
    )

    def upsert_daily_totals(updates: DataFrame, _batch_id: int) -> None:
        if not get_current_version(spark, path):
            publish(updates, path)
            return
        existing_df = read_published(updates.sparkSession, path, daily_totals.schema)
        with cached(updates):
            publish(
                existing_df.join(updates, DAILY_KEYS, "left_anti").unionByName(updates),
                path,
            )

    writer = daily_totals.writeStream.outputMode("update").foreachBatch(
        upsert_daily_totals
    )
    run_streams(spark, {f"{folder}/checkpoint": writer}, pace)
    return read_published(spark, path, daily_totals.schema)


def stream_fit_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Keep scalers and encoders fitted on each customer's latest response in the survey feed."""
    events = stream_table(spark, data_dir, "survey_feed", pace.files_per_batch)
    folder = f"{resolve_output_folder(spark, out_dir)}/live_preparation"
    return maintain_preparation(events, folder, pace).parameters.drop("support")


def stream_daily_interest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track the positive response rate per day and region over deduplicated survey events."""
    events = stream_table(spark, data_dir, "survey_feed", pace.files_per_batch)
    return maintain_daily_interest(
        events, f"{resolve_output_folder(spark, out_dir)}/live_interest", pace
    )
