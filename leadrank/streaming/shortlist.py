"""Maintain a stream's top-N customers incrementally, without a full scan in every micro-batch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadrank.functions.values import double_literal
from leadrank.operators.calling import select_top_calls
from leadrank.operators.upserts import get_latest_records
from leadrank.sources import folders
from leadrank.sources.publishing import get_current_version, new_version, publish


@dataclass(frozen=True)
class Shortlist:
    """A top-N buffer of the customers ranked at or above a cutoff, up to ``2 * calls`` rows.

    Each micro-batch checks only its own customers against the cutoff. If fewer than ``calls``
    candidates remain, the shortlist is rebuilt from the full score history. The history is stored
    as parts, compacted so that each is less than half the size of the previous one, which averages
    fewer than two records per customer. Replaying a batch is idempotent.
    """

    folder: str
    calls: int

    def take_in(self, batch: DataFrame, _batch_id: int) -> None:
        """Upsert customers' latest scores into the shortlist and republish ``call_list``."""
        spark = batch.sparkSession
        path = f"{self.folder}/shortlist"

        def read_parts(*parts: str) -> DataFrame:
            return spark.read.schema(batch.schema).parquet(*map(self._part_path, parts))

        def append_part(df: DataFrame) -> str:
            folders.claim_path(spark, self._part_path(name := uuid.uuid4().hex))
            df.write.parquet(self._part_path(name))
            part_sizes[name] = read_parts(name).count()
            return name

        prev_version, cutoff, part_sizes = get_current_version(spark, path), None, {}
        if prev_version:
            cutoff, part_sizes = folders.read_json(spark, f"{prev_version}/_state.json")
        candidates = updates = read_parts(append_part(batch))
        if prev_version:
            unchanged_df = (
                spark.read.schema(batch.schema)
                .parquet(prev_version)
                .join(updates, "id", "left_anti")
            )
            candidates = unchanged_df.unionByName(_filter_by_cutoff(updates, cutoff))

        obsolete_parts = []
        while (
            len(sizes := list(part_sizes.values())) > 1 and sizes[-2] <= 2 * sizes[-1]
        ):
            obsolete_parts += [part_sizes.popitem()[0], part_sizes.popitem()[0]]
            append_part(get_latest_records(read_parts(*obsolete_parts[-2:])))
        if cutoff and candidates.count() < self.calls:
            candidates = get_latest_records(read_parts(*part_sizes))
            cutoff = None

        with new_version(spark, path) as version_path:
            top_df = select_top_calls(candidates, 2 * self.calls)
            top_df.write.parquet(version_path)
            top_df = spark.read.schema(top_df.schema).parquet(version_path)
            last_row = (
                top_df.filter(f"ranking = {2 * self.calls}")
                .select("score", "id")
                .first()
            )
            folders.write_json(
                spark, f"{version_path}/_state.json", [last_row or cutoff, part_sizes]
            )
        call_list = top_df.filter(f"ranking <= {self.calls}").select(
            "id", "event_id", "score", "ranking"
        )
        publish(call_list, f"{self.folder}/call_list")
        for name in obsolete_parts:
            folders.delete_claimed_folder(spark, self._part_path(name))

    def _part_path(self, name: str) -> str:
        return f"{self.folder}/history/{name}"


def _filter_by_cutoff(scored_df: DataFrame, cutoff: list | None) -> DataFrame:
    """Return rows ranked at or above the ``[score, id]`` cutoff, or all rows if there is none."""
    if not cutoff:
        return scored_df
    score = double_literal(cutoff[0])
    last_id = cutoff[1]
    return scored_df.filter(f"score > {score} OR (score = {score} AND id <= {last_id})")
