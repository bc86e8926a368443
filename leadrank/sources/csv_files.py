"""Read and write customer tables as well-formed CSV. For malformed exports see ``export_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from leadrank.sources.publishing import new_version
from leadrank.sources.schemas import EXPORT_HEADERS

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_csv(customers_df: DataFrame, path: str) -> str:
    """Publish a new version of the CSV export at ``path`` and return its directory."""
    export_df = customers_df.toDF(*EXPORT_HEADERS[: len(customers_df.columns)])
    with new_version(customers_df.sparkSession, path) as version_dir:
        export_df.write.options(**DIALECT).csv(
            version_dir, header=True, encoding="UTF-8"
        )
    return version_dir


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read customer CSV files with an explicit schema, using its lower-case column names.

    A mismatched header, wrong field count or malformed number fails the job. Files are only
    splittable when ``line_breaks_in_values`` is false, so disable it for a few very large files.
    """
    export_schema = StructType(
        [
            StructField(header, field.dataType)
            for header, field in zip(EXPORT_HEADERS, schema)
        ]
    )
    export_df = spark.read.options(**DIALECT, columnPruning=False).csv(
        path,
        schema=export_schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=line_breaks_in_values,
    )
    return export_df.toDF(*schema.names)
