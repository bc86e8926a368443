"""DuckDB SQL equivalents of the ingest jobs."""

from pyspark.sql.types import StructType

from leadrank.plans.common_sql import ATTRIBUTES, select_cleaned, select_latest
from leadrank.sources.schemas import PROSPECTS_SCHEMA, SURVEY_SCHEMA

_NUMBER_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}


def select_parsed_lines(lines_table: str, schema: StructType) -> str:
    """Build a query that parses each line into typed fields, with any error in ``fault``.

    Empty lines and headers are skipped.
    """
    cast_exprs, bad_number_conditions = [], []
    for ordinal, field in enumerate(schema, start=1):
        data_type = field.dataType.simpleString()
        raw_value = f"fields[{ordinal}]"
        cast_exprs.append(f"TRY_CAST({raw_value} AS {data_type}) AS {field.name}")
        if data_type in _NUMBER_PATTERNS:
            is_parsable = f"regexp_full_match({raw_value}, '{_NUMBER_PATTERNS[data_type]}') AND {field.name} IS NOT NULL"
            bad_number_conditions.append(
                f"({raw_value} IS NOT NULL AND NOT ({is_parsable}))"
            )
    return f"""
    SELECT * EXCLUDE (fields),
           CASE WHEN len(fields) <> {len(schema)} THEN 'field_count'
                WHEN {" OR ".join(bad_number_conditions)} THEN 'bad_number'
                WHEN id IS NULL THEN 'no_id' END AS fault
    FROM (
        SELECT *, {", ".join(cast_exprs)} FROM (
            SELECT *, list_transform(
                regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
            FROM {lines_table} WHERE raw_line <> '' AND NOT starts_with(raw_line, 'id,')))"""


def _select_validated_lines(lines_table: str, schema: StructType) -> str:
    return f"""
    SELECT *, coalesce(fault, CASE WHEN line_id > min(line_id) OVER (PARTITION BY id, fault)
                                   THEN 'repeated_id' END) AS reason
    FROM ({select_parsed_lines(lines_table, schema)})"""


LOADED_SURVEY = f"""
SELECT id, {ATTRIBUTES}, response FROM ({_select_validated_lines("survey_lines", SURVEY_SCHEMA)}) WHERE reason IS NULL"""

LOADED_PROSPECTS = f"""
SELECT id, {ATTRIBUTES} FROM ({_select_validated_lines("prospect_lines", PROSPECTS_SCHEMA)}) WHERE reason IS NULL"""

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT '{lines_table}' AS table_name, line_id, file_name, reason, raw_line
        FROM ({_select_validated_lines(lines_table, schema)}) WHERE reason IS NOT NULL"""
    for lines_table, schema in {
        "survey_lines": SURVEY_SCHEMA,
        "prospect_lines": PROSPECTS_SCHEMA,
    }.items()
)

SURVEY_AFTER_CSV = """
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(vehicle_age, '') AS vehicle_age,
                  nullif(vehicle_damage, '') AS vehicle_damage)
FROM survey"""

_COLUMNS = [
    (table, ordinal, field.name, field.dataType.simpleString(), len(schema))
    for table, schema in {
        "survey": SURVEY_SCHEMA,
        "prospects": PROSPECTS_SCHEMA,
    }.items()
    for ordinal, field in enumerate(schema, start=1)
]


def _is_valid_sql(table: str, column: str) -> str:
    match column:
        case "id":
            return f"id NOT IN (SELECT id FROM {'prospects' if table == 'survey' else 'survey'})"
        case "gender":
            return "gender IN ('Male', 'Female')"
        case "age":
            return "age >= 20 AND age <= 85"
        case "vehicle_age":
            return "vehicle_age IN ('< 1 Year', '1-2 Year', '> 2 Years')"
        case "vehicle_damage":
            return "vehicle_damage IN ('Yes', 'No')"
        case "region_code" | "policy_sales_channel":
            return (
                f"isfinite({column}) AND {column} >= 0 AND {column} = floor({column})"
            )
        case "annual_premium" | "vintage":
            return f"isfinite({column}) AND {column} >= 0"
    return f"{column} IN (0, 1)"


def _is_present_sql(column: str, data_type: str) -> str:
    return f"{column} IS NOT NULL" + (
        f" AND NOT isnan({column})" if data_type == "double" else ""
    )


VALIDATION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS attribute, count(*) AS n_checked,
               count(*) FILTER (NOT valid) AS n_invalid,
               min(id) FILTER (NOT valid) AS first_invalid_id
        FROM (SELECT id, {_is_valid_sql(table, column)} AS valid
              FROM {table} WHERE {_is_present_sql(column, data_type)})"""
    for table, _, column, data_type, _ in _COLUMNS
)

DESCRIPTION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS attribute, {ordinal} AS ordinal,
               '{data_type}' AS data_type, if('{data_type}' = 'string', 'categorical', 'numeric') AS kind,
               count(*) AS n_rows, {n_columns} AS n_columns,
               count(*) FILTER (NOT ({_is_present_sql(column, data_type)})) AS n_missing
        FROM {table}""" for table, ordinal, column, data_type, n_columns in _COLUMNS
)

CLEAN_SURVEY = select_cleaned("survey")

MERGED_SURVEY = f"""
SELECT id, {ATTRIBUTES}, response, event_id FROM ({select_latest("survey_feed")})
UNION ALL
SELECT *, NULL FROM survey WHERE id NOT IN (SELECT id FROM survey_feed)"""
