"""SparkSession setup, plus helpers for concurrent actions and shipping code to executors."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextvars import copy_context
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from leadrank.sources import folders
from leadrank.sources.scratch import new_scratch_path

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column costs more than query planning in many jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("leadrank")
    if master:
        builder = builder.master(master)
    if master and master.partition("[")[0] == "local" and os.name == "posix":
        # Unix domain sockets halve the fixed overhead of each pass over the data. They are only
        # used in local mode because socket paths may be too long on a cluster.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _submit_all[T, R](
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[[T], R],
    items: Iterable[T],
) -> list[Future[R]]:
    """Submit ``action`` to the thread pool once per item.

    Each call inherits the caller's scratch scope, job group and other local properties.
    """
    with_local_properties = inheritable_thread_target(spark)
    return [
        pool.submit(copy_context().run, with_local_properties(action), item)
        for item in items
    ]


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that small stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return [future.result() for future in _submit_all(spark, pool, action, items)]


def run_as_completed[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> Iterator[tuple[int, R]]:
    """Run actions concurrently, yielding ``(index, result)`` as each one completes.

    If an action fails, its exception is raised only after all successful results are yielded.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = _submit_all(spark, pool, action, items)
        for future in as_completed(futures):
            if not future.exception():
                yield futures.index(future), future.result()
    for future in futures:
        future.result()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, so tasks can import it even if it isn't installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        zip_path = f"{new_scratch_path(spark, 'package')}.zip"
        folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
