"""Staging of intermediate results in shared storage, so long jobs survive executor loss."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct, xxhash64

from leadrank.sources.scratch import materialize, materialize_with_metrics

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Stack of previous config values, one per active write. The first is the user's own setting.
_found: defaultdict[SparkSession, list[str]] = defaultdict(list)
_conf_lock = threading.Lock()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since a staged result's shuffles are never reread."""
    with _conf_lock:
        _found[spark].append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _found[spark].pop())


def stage(df: DataFrame) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def stage_with_metric(
    df: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return a SQL aggregate of the written rows (0 if null)."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        staged, metrics = materialize_with_metrics(df, n=metric_expr)
    return staged, metrics["n"] or 0


def document_key(docs: DataFrame) -> Column:
    """Build a ``key`` column that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last. Its fields are declared nullable to match the written schema;
    otherwise a join would cast the key and reshuffle rows that are already partitioned by it.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return key.cast(
        f"struct<nameless: boolean, doc_id: {id_type}, version: bigint>"
    ).alias("key")
