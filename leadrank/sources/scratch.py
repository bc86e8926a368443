"""Intermediate results: materialized to shared storage, or inlined as local relations when small.

Both approaches truncate lineage, so losing an executor never forces a join or a model to be
recomputed, and a DataFrame that is read several times is computed only once.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadrank.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A table may be broadcast only if it is within both limits.
SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 32 << 20

_application_folders: dict[tuple[str, str | None], str] = {}
_folder_creation_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The tables materialized in each active scope, innermost scope first.
_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    key = (sc.applicationId, shared_dir)
    with _folder_creation_lock:
        if key not in _application_folders:
            parent_dir = shared_dir or tempfile.gettempdir()
            _application_folders[key] = folders.create_temp_folder(
                spark, parent_dir, "leadrank"
            )
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new temporary output path."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(table: DataFrame, codec: str | None = None) -> DataFrame:
    """Write the table to scratch storage as Parquet and return a DataFrame that reads it back."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "table")
    folders.claim_path(spark, path)
    table.write.parquet(path, compression=codec)
    materialized_df = spark.read.schema(table.schema).parquet(path)
    _table_folders[materialized_df] = path
    if scopes := _scopes.get():
        scopes[0].append(materialized_df)
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. Ignore other tables."""
    for table in tables:
        if path := _table_folders.pop(table, None):
            folders.delete_claimed_folder(table.sparkSession, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, drop every table materialized inside the block or decorated function."""
    tables: list[DataFrame] = []
    token = _scopes.set((tables, *_scopes.get()))
    try:
        yield
    finally:
        _scopes.reset(token)
        drop_materialized(*tables)


def keep(table: DataFrame) -> DataFrame:
    """Exclude a table from cleanup by the innermost :func:`scratch_scope`.

    Ownership passes to the enclosing scope, if there is one.
    """
    current_scope, *outer_scopes = _scopes.get()
    current_scope.remove(table)
    if outer_scopes:
        outer_scopes[0].append(table)
    return table


def materialize_with_metrics(
    table: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return SQL aggregate metrics observed during the write."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS `{name}`") for name, sql in metrics.items()]
    return materialize(table.observe(observation, *aggregates)), observation.get


def fits_broadcast_sql(condition: str, text: str) -> str:
    """Build a SQL aggregate that checks whether matching rows fit the broadcast limits.

    Only the ``text`` column counts toward the byte limit.
    """
    n_bytes = f"coalesce(sum(if({condition}, octet_length({text}), 0)), 0)"
    return f"count_if({condition}) <= {SMALL_TABLE_ROWS} AND {n_bytes} <= {SMALL_TABLE_BYTES}"


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a local relation."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrow_table = pa.table(
        [list(column) for column in columns], schema=to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def broadcast_or_materialize(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame if it fits the limits, otherwise materialize it for a shuffle join.

    The size is checked on an executor before any rows are collected. If a limit is exceeded,
    only nulls are sent to the driver.
    """
    head_df = df.limit(SMALL_TABLE_ROWS + 1).selectExpr("struct(*) AS content")
    n_bytes = "sum(octet_length(string(content))) OVER ()"
    within_limits = (
        f"count(*) OVER () <= {SMALL_TABLE_ROWS} AND {n_bytes} <= {SMALL_TABLE_BYTES}"
    )
    rows = [
        row
        for (row,) in head_df.selectExpr(
            f"if({within_limits}, content, NULL)"
        ).collect()
    ]
    if None in rows:
        return materialize(df)
    return broadcast(create_literal_table(df.sparkSession, rows, df.schema))
