"""Ingest survey CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leadrank.sources.export_lines import parse_lines, stream_lines
from leadrank.sources.schemas import SURVEY_SCHEMA
from leadrank.sources.scratch import resolve_output_folder
from leadrank.streaming.running import Pace, run_streams

TABLE_COLUMNS = {
    "landing": ["file_name", *SURVEY_SCHEMA.names],
    "quarantine": ["file_name", "reason", "raw_line"],
}


def ingest_lines(lines: DataFrame, folder: str, pace: Pace = Pace()) -> DataFrame:
    """Append a stream's valid lines to the ``landing`` table and invalid lines to ``quarantine``.

    Both tables are partitions of one file sink, so each file is read once and a single commit
    log guarantees exactly-once output across restarts. Duplicate ids are handled downstream.
    Returns the current counts of loaded, interested and rejected rows per source file.
    """
    spark = lines.sparkSession
    routed_df = parse_lines(lines, SURVEY_SCHEMA).selectExpr(
        "* EXCEPT (raw_line)",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
        "if(reason IS NULL, 'landing', 'quarantine') AS outcome",
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("outcome")
    run_streams(
        spark, {f"{folder}/checkpoint": writer.option("path", f"{folder}/lines")}, pace
    )

    valid_df, rejected_df = (
        read_ingested_table(spark, folder, name) for name in TABLE_COLUMNS
    )
    return (
        valid_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("count_if(reason IS NULL) AS n_loaded"),
            expr("count_if(response = 1) AS interested"),
            expr("count(reason) AS n_rejected"),
        )
    )


def read_ingested_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the committed rows of the ``landing`` or ``quarantine`` table."""
    schema = f"file_name string, {SURVEY_SCHEMA.toDDL()}, reason string, raw_line string, outcome string"
    ingested_df = spark.read.schema(schema).parquet(f"{folder}/lines")
    return ingested_df.filter(col("outcome") == table_name).select(
        TABLE_COLUMNS[table_name]
    )


def stream_load_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load each survey CSV file that arrives in the data folder exactly once."""
    lines = stream_lines(spark, data_dir, pace.files_per_batch)
    return ingest_lines(
        lines, f"{resolve_output_folder(spark, out_dir)}/arrivals", pace
    )
