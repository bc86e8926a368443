"""Parse possibly malformed CSV exports line by line, so that every line is accounted for.

A line is *skipped* (empty, or a header), *rejected* with a reason, or *accepted*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from leadrank.operators.ordering import Ordering
from leadrank.sources.csv_files import DIALECT
from leadrank.sources.scratch import materialize

HEADER_START = "id,"

# Valid numeric formats. A cast alone would also accept "12d", "0x1p3" or "NaN".
NUMBER_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]+\z",
    DoubleType(): r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def _percent_decode_sql(expr: str) -> str:
    """Build a SQL expression that percent-decodes ``expr``, preserving plus signs."""
    return f"url_decode(replace({expr}, '+', '%2B'))"


# A file too large for one writer may arrive as part files in a ``file_name=<name>`` partition.
_PATH = _percent_decode_sql("_metadata.file_path")
_FOLDER_NAME = _percent_decode_sql(
    f"regexp_extract({_PATH}, '/file_name=([^/]+)/[^/]+$')"
)
# Spark uses this placeholder in the directory name when the partition value is empty.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Split lines on LF only; a single trailing CR is stripped as part of the line ending.
_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_LINE_COLUMNS = (
    f"""CASE {_FOLDER_NAME} WHEN '' THEN substring_index({_PATH}, '/', -1)
        WHEN '{_HIVE_DEFAULT_PARTITION}' THEN '' ELSE {_FOLDER_NAME} END AS file_name""",
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line",
)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop empty and header lines, then add the schema's columns and a rejection ``reason``.

    ``reason`` is null for a valid line, otherwise the first that applies of ``field_count``,
    ``bad_number`` and ``no_id``. Parsing is stateless, so it also works on streaming DataFrames.
    """
    string_schema = ", ".join(f"{name} string" for name in [*schema.names, "_misfit"])
    # The CSV parser fails on lines with thousands of fields, so pass it null for those.
    without_quoted_fields = f"regexp_replace(raw_line, '{_QUOTED_FIELD}', '')"
    has_too_many_fields = f"octet_length(raw_line) > 1000 AND regexp_count({without_quoted_fields}, ',') > 1000"
    raw_fields = from_csv(
        F.expr(f"if({has_too_many_fields}, NULL, raw_line)"),
        string_schema,
        {**DIALECT, "columnNameOfCorruptRecord": "_misfit"},
    )
    data_lines_df = lines_df.filter(
        f"raw_line <> '' AND NOT startswith(raw_line, '{HEADER_START}')"
    )
    typed_df = data_lines_df.withColumn("_text", raw_fields).selectExpr(
        "*", *map(_cast_field_sql, schema)
    )
    has_bad_number = " OR ".join(
        f"({name} IS NULL AND _text.{name} IS NOT NULL)" for name in schema.names
    )
    reason_expr = f"""CASE WHEN _text IS NULL OR _text._misfit IS NOT NULL THEN 'field_count'
                      WHEN {has_bad_number} THEN 'bad_number'
                      WHEN id IS NULL THEN 'no_id' END"""
    # Use a generator to block predicate pushdown. A filter pushed through the projections would
    # repeat the parse for every field it references.
    inline_expr = (
        f"inline(array(struct({', '.join(schema.names)}, {reason_expr} AS reason)))"
    )
    return typed_df.selectExpr(*lines_df.columns, inline_expr)


def _cast_field_sql(field: StructField) -> str:
    raw_value = f"_text.{field.name}"
    if field.dataType == StringType():
        return f"{raw_value} AS {field.name}"
    cast_expr = f"try_cast({raw_value} AS {field.dataType.simpleString()})"
    return f"if({raw_value} RLIKE r'{NUMBER_PATTERNS[field.dataType]}', {cast_expr}, NULL) AS {field.name}"


@dataclass(frozen=True)
class Export:
    """An export's ``(line_id, file_name, raw_line)`` rows, split into accepted and rejected."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def parse(cls, lines_df: DataFrame, schema: StructType) -> Export:
        """Parse the lines and deduplicate them by id, keeping the first valid line.

        Later valid lines with the same id are rejected as ``repeated_id``. The first lines are
        found by aggregation and joined on the unique ``line_id``, so a heavily duplicated id
        does not cause skew.
        """
        parsed_df = materialize(parse_lines(lines_df, schema))
        first_line_ids_df = (
            parsed_df.filter("reason IS NULL")
            .groupBy("id")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        return cls(
            accepted=parsed_df.join(first_line_ids_df, "line_id", "left_semi").select(
                schema.names
            ),
            rejected=parsed_df.join(
                first_line_ids_df, "line_id", "left_anti"
            ).selectExpr(
                "line_id",
                "file_name",
                "coalesce(reason, 'repeated_id') AS reason",
                "raw_line",
            ),
        )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, raw_line)``, numbering lines in file path order."""
    lines_df = spark.read.text(input_dir, **_TEXT_OPTIONS).selectExpr(
        *_LINE_COLUMNS,
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS sequence",
    )
    numbered_df = Ordering(
        lines_df, ("file_path", "file_block_start", "sequence")
    ).numbered()
    return numbered_df.selectExpr("position AS line_id", "file_name", "raw_line")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` rows from text files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir, **_TEXT_OPTIONS).selectExpr(*_LINE_COLUMNS)
