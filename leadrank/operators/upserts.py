"""Change feed operators: get each customer's latest record and upsert it into a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.streaming.state import GroupState

from leadrank.sources.scratch import materialize

# Version order of records. Nulls sort first, so any event supersedes a row that predates the feed.
VERSION_COLUMNS = ("changed_at", "event_id")
# Number of hash buckets for streaming state. It must not change for an existing checkpoint.
STATE_BUCKETS = 1 << 16


def add_null_version_columns(customers_df: DataFrame) -> DataFrame:
    """Add null version columns so that an unversioned table can be an upsert target."""
    return customers_df.selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS event_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``.

    Streaming ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated
    map-side first. This keeps a repeatedly redelivered event from skewing one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        ["event_id"]
    )


def get_latest_records(events_df: DataFrame) -> DataFrame:
    """Return the latest full record for each ``id``. Supports streaming.

    This is an aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    fields_sql = ", ".join(f"`{name}`" for name in events_df.columns if name != "id")
    latest_sql = (
        f"max_by(struct({fields_sql}), struct({', '.join(VERSION_COLUMNS)})) AS newest"
    )
    return events_df.groupBy("id").agg(expr(latest_sql)).select("id", "newest.*")


def build_changelog(events_df: DataFrame, n_buckets: int = STATE_BUCKETS) -> DataFrame:
    """Build a changelog stream: new latest records have ``weight`` 1, retracted ones -1.

    Weighted sums over the changelog equal sums over each customer's latest record. Each Arrow batch
    is first reduced to the latest event per customer. Customers are hashed into ``n_buckets`` state
    buckets, and a micro-batch rewrites only the buckets it touches, with one Python call per bucket
    regardless of how many records change.
    """
    record_schema = events_df.drop("id", *VERSION_COLUMNS).schema
    serialized_df = events_df.selectExpr(
        "id",
        f"coalesce(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970', changed_at), {-(2**63)}) AS at",
        "event_id",
        f"to_json(struct({', '.join(record_schema.names)})) AS record",
        f"pmod(xxhash64(id), {n_buckets}) AS bucket",
    )

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("at", "descending"), ("event_id", "descending")])
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_id = {row[0]: row for row in zip(*(state.getOption or ()))}
        previous_records = {}
        for pdf in pdfs:
            for (
                customer_id,
                changed_at,
                event_id,
                record_json,
                _,
            ) in pdf.to_numpy().tolist():
                old = latest_by_id.get(customer_id)
                if old is None or (changed_at, event_id) > old[1:3]:
                    previous_records.setdefault(customer_id, old and old[3])
                    latest_by_id[customer_id] = (
                        customer_id,
                        changed_at,
                        event_id,
                        record_json,
                    )
        if previous_records:
            state.update(tuple(map(list, zip(*latest_by_id.values()))))
            changes = [
                (latest_by_id[customer_id][3], old)
                for customer_id, old in previous_records.items()
            ]
            yield pd.DataFrame(changes, columns=["new", "old"], dtype=object)

    state_schema = "id array<bigint>, at array<bigint>, event_id array<bigint>, record array<string>"
    changes_df = (
        serialized_df.mapInArrow(keep_latest, serialized_df.schema)
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state, "new string, old string", state_schema, "append", "NoTimeout"
        )
    )
    weighted_df = changes_df.selectExpr(
        "stack(2, new, 1, old, -1) AS (record, weight)"
    ).dropna()
    return weighted_df.withColumn("record", from_json("record", record_schema)).select(
        "record.*", "weight"
    )


def upsert(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert changes into the target, keeping the newer record in full for each ``id``.

    Both inputs must have one record per ``id``. The result keeps the version columns, so upserts
    are idempotent and can be applied incrementally in any order. Columns that only the target has
    keep their values, and are null for a new ``id``.
    """
    # Materializing gives Spark the size of the changes. If they are small, it broadcasts them
    # and avoids shuffling the target, which a full outer join would never allow.
    changes_df = materialize(changes_df)
    inserted_df = changes_df.join(target_df.select("id"), "id", "left_anti")
    joined_df = target_df.join(
        changes_df.selectExpr("id", "struct(*) AS _new"), "id", "left"
    )
    old_version, new_version = (
        ", ".join(prefix + name for name in VERSION_COLUMNS) for prefix in ("", "_new.")
    )
    flagged_df = joined_df.selectExpr(
        "*",
        f"_new IS NOT NULL AND struct({new_version}) > struct({old_version}) _newer",
    )
    updated_df = flagged_df.selectExpr(
        *(
            (
                f"if(_newer, _new.`{name}`, `{name}`) AS `{name}`"
                if name in changes_df.columns
                else name
            )
            for name in target_df.columns
        )
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)
