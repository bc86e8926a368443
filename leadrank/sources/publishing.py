"""Publish versioned outputs atomically, so readers never see a partial write.

An output at ``path`` is a series of directories ``path/v000001``, ``path/v000002``, ... A committed
version contains a marker file, and the pointer file ``path/_CURRENT`` names the one that readers
should use. A rerun therefore replaces the output atomically, an interrupted run leaves the previous
version in place, and a job can safely read the table it is replacing.

A run retains the latest ``spark.leadrank.versionsKept`` of the versions it wrote, which bounds
storage use for streaming jobs. It never deletes versions written by an earlier run.

A version may carry a fingerprint (``stamp``) of the inputs and settings it was built from.
Restartable runs skip every stage whose current version already has the expected fingerprint.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadrank.sources import folders

MARKER, POINTER = "_PUBLISHED", "_CURRENT"
RETENTION_SETTING = "spark.leadrank.versionsKept"
VERSIONS_KEPT = 3
_VERSION_NAME = re.compile(r"v(?P<number>\d+)(?:-(?P<stamp>\w+))?")

_published_by_this_run: defaultdict[str, deque[str]] = defaultdict(deque)


def _iter_candidate_versions(
    spark: SparkSession, path: str
) -> Iterator[re.Match | None]:
    """Yield the version named by the pointer file, then all versions, newest first.

    The directory listing is a fallback, since the pointer file may be partially written.
    """
    if folders.exists(spark, pointer_path := f"{path}/{POINTER}"):
        with suppress(Py4JJavaError):
            yield _VERSION_NAME.fullmatch(
                folders.read_bytes(spark, pointer_path).decode()
            )
    matches = filter(
        None, map(_VERSION_NAME.fullmatch, folders.list_child_names(spark, path))
    )
    yield from sorted(matches, key=lambda version: int(version["number"]), reverse=True)


def _find_current_version(spark: SparkSession, path: str) -> re.Match | None:
    for version in filter(None, _iter_candidate_versions(spark, path)):
        if folders.exists(spark, f"{path}/{version.string}/{MARKER}"):
            return version
    return None


def get_current_version(
    spark: SparkSession, path: str, stamp: str | None = None
) -> str | None:
    """Return the directory of the current version.

    Return None if nothing is published, or if ``stamp`` is given and the fingerprint differs.
    """
    version = _find_current_version(spark, path)
    return (
        f"{path}/{version.string}"
        if version and stamp in (None, version["stamp"])
        else None
    )


def get_current_fingerprint(spark: SparkSession, path: str) -> str | None:
    version = _find_current_version(spark, path)
    return version and version["stamp"]


def require_version(spark: SparkSession, path: str) -> str:
    version_dir = get_current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return version_dir


@contextmanager
def new_version(
    spark: SparkSession, path: str, stamp: str | None = None
) -> Iterator[str]:
    """Yield an unused version directory, and publish it if the block exits without an error."""
    previous_version = _find_current_version(spark, path)
    for version_number in itertools.count(
        int(previous_version["number"]) + 1 if previous_version else 1
    ):
        version_name = f"v{version_number:06d}" + (f"-{stamp}" if stamp else "")
        if folders.claim_path(spark, version_dir := f"{path}/{version_name}"):
            break
    yield version_dir
    folders.write_bytes(spark, f"{version_dir}/{MARKER}", b"")
    folders.write_bytes(
        spark, f"{path}/{POINTER}", version_name.encode(), overwrite=True
    )
    retained_dirs = _published_by_this_run[path]
    retained_dirs.append(version_dir)
    while len(retained_dirs) > max(
        1, int(spark.conf.get(RETENTION_SETTING, str(VERSIONS_KEPT)))
    ):
        if (oldest_dir := retained_dirs.popleft()) not in retained_dirs:
            folders.delete_claimed_folder(spark, oldest_dir)


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), stamp: str | None = None
) -> DataFrame:
    """Publish a new version of the table at ``path``, and return it as read back from storage."""
    spark = df.sparkSession
    with new_version(spark, path, stamp) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    published_df = spark.read.schema(df.schema).parquet(version_dir)
    return published_df.select(df.columns) if partition_by else published_df


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the table most recently published at ``path``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(require_version(spark, path))


def publish_once(
    spark: SparkSession, path: str, stamp: str | None, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build and publish a table, or reuse the current version if its fingerprint is ``stamp``."""
    existing_dir = stamp and get_current_version(spark, path, stamp)
    return (
        spark.read.parquet(existing_dir)
        if existing_dir
        else publish(build(), path, stamp=stamp)
    )


def compute_fingerprint(
    spark: SparkSession, input_paths: Sequence[str], *settings: object
) -> str:
    """Compute a fingerprint of the input files' metadata and the settings. No content is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(input_paths))
    )
    metadata_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return derive_fingerprint(metadata_hash, *settings)


def derive_fingerprint(*parts: object) -> str:
    """Derive a stage's fingerprint from an upstream fingerprint and the stage's own settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
