"""Start streaming queries and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late records are never dropped, so state never expires. Unless the session overrides these
# settings, use RocksDB to keep state on disk and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings.

    By default, a job processes all available data and stops. With ``interval``, it runs
    indefinitely on a processing-time trigger.
    """

    files_per_batch: int | None = 1_000
    interval: str | None = None


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def run_streams(
    spark: SparkSession, writers: dict[str, DataStreamWriter], pace: Pace
) -> None:
    """Run the writers, keyed by checkpoint location, until all queries terminate or one fails."""
    queries: list[StreamingQuery] = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(
                _start_query(
                    spark, writer.option("checkpointLocation", checkpoint), pace
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, pace: Pace
) -> StreamingQuery:
    """Start a query, temporarily applying defaults for any unset state store settings.

    A query copies the session config on startup, so the config can be restored right away.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
