"""Score and rank streaming prospect records with a previously saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadrank.models.catalogue import BASELINE_MODEL, FINAL_MODEL
from leadrank.models.scoring_model import ScoringModel
from leadrank.operators.calling import BASE_CALLS
from leadrank.operators.upserts import (
    VERSION_COLUMNS,
    deduplicate_events,
    get_latest_records,
)
from leadrank.plans.campaign import saved_model
from leadrank.sources.publishing import read_published
from leadrank.sources.scratch import resolve_output_folder
from leadrank.sources.tables import stream_table
from leadrank.streaming.running import Pace, run_streams
from leadrank.streaming.shortlist import Shortlist


def score_events(
    events: DataFrame, model: ScoringModel, folder: str, pace: Pace = Pace()
) -> DataFrame:
    """Score and deduplicate events, append them to ``folder/scores``, and return that table."""
    spark = events.sparkSession
    scores = deduplicate_events(model.score(events).select("event_id", "id", "score"))
    writer = scores.writeStream.format("parquet").option("path", f"{folder}/scores")
    run_streams(spark, {f"{folder}/checkpoint": writer}, pace)
    return spark.read.schema(scores.schema).parquet(f"{folder}/scores")


def maintain_call_list(
    events: DataFrame,
    model: ScoringModel,
    folder: str,
    pace: Pace = Pace(),
    calls: int = BASE_CALLS,
) -> DataFrame:
    """Publish the top customers by latest score to ``folder/call_list`` after each micro-batch.

    The state store holds every customer's latest score, but only rows updated in a batch are
    emitted.
    """
    latest_scores = get_latest_records(
        model.score(events).select("id", *VERSION_COLUMNS, "score")
    )
    shortlist = Shortlist(folder, calls)
    writer = latest_scores.writeStream.outputMode("update").foreachBatch(
        shortlist.take_in
    )
    run_streams(events.sparkSession, {f"{folder}/checkpoint": writer}, pace)
    return read_published(events.sparkSession, f"{folder}/call_list")


def stream_score_prospects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score each incoming prospect record once with the final model, including late records."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = saved_model(spark, data_dir, out_dir, FINAL_MODEL)
    events = stream_table(spark, data_dir, "prospect_feed", pace.files_per_batch)
    return score_events(events, model, f"{out_dir}/live_scores", pace)


def stream_call_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    calls: int = BASE_CALLS,
) -> DataFrame:
    """Maintain a list of the feed's top prospects (20,000 by default) using the baseline model."""
    out_dir = resolve_output_folder(spark, out_dir)
    model = saved_model(spark, data_dir, out_dir, BASELINE_MODEL)
    events = stream_table(spark, data_dir, "prospect_feed", pace.files_per_batch)
    return maintain_call_list(events, model, f"{out_dir}/live_call_list", pace, calls)
