"""Read input tables from a data folder, where each ``NAME.parquet`` is a file or a folder.

If there is no Parquet data, customer tables fall back to well-formed CSV in ``NAME.csv``, and
export line tables fall back to the raw export files in a folder ``NAME``. A CSV file is split
across tasks only if ``spark.leadrank.csv.oneLineRecords`` declares that it has no multiline values.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from leadrank.sources import folders
from leadrank.sources.csv_files import read_csv
from leadrank.sources.export_lines import read_lines
from leadrank.sources.schemas import TABLE_SCHEMAS, require_columns

CUSTOMER_TABLES = ("survey", "prospects")
ONE_LINE_RECORDS_SETTING = "spark.leadrank.csv.oneLineRecords"
_FALLBACK_SUFFIXES = {
    "survey": ".csv",
    "prospects": ".csv",
    "survey_lines": "",
    "prospect_lines": "",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for suffix in (".parquet", _FALLBACK_SUFFIXES.get(name, ".parquet")):
        if folders.exists(spark, path := f"{data_dir}/{name}{suffix}"):
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without validating its schema."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        is_single_line = (
            spark.conf.get(ONE_LINE_RECORDS_SETTING, "false").lower() == "true"
        )
        return read_csv(
            spark, path, TABLE_SCHEMAS[name], line_breaks_in_values=not is_single_line
        )
    return read_lines(spark, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, failing fast on missing columns or type mismatches."""
    raw_df = read_raw_table(spark, data_dir, name)
    expected_schema = TABLE_SCHEMAS[name]
    require_columns(name, raw_df.schema, expected_schema)
    if raw_df.schema.simpleString() == expected_schema.simpleString():
        return raw_df
    return spark.read.schema(expected_schema).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan would use at most half of the available cores.

    Call this before expensive per-row operations.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = resolve_table_path(spark, data_dir, name)
    if folders.is_folder(spark, path):
        return reader.parquet(path)
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    return reader.parquet(re.sub(r"(.)$", r"[\1]", path))
