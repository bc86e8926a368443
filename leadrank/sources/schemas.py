"""Input table schemas, column groups and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


PROSPECTS_SCHEMA = StructType(
    _fields(
        id=LongType(),
        gender=StringType(),
        age=LongType(),
        driving_license=LongType(),
        region_code=DoubleType(),
        previously_insured=LongType(),
        vehicle_age=StringType(),
        vehicle_damage=StringType(),
        annual_premium=DoubleType(),
        policy_sales_channel=DoubleType(),
        vintage=LongType(),
    )
)
SURVEY_SCHEMA = StructType(PROSPECTS_SCHEMA.fields + _fields(response=LongType()))
LINES_SCHEMA = StructType(
    _fields(line_id=LongType(), file_name=StringType(), raw_line=StringType())
)
_EVENT_FIELDS = _fields(event_id=LongType(), changed_at=TimestampNTZType())

TABLE_SCHEMAS = {
    "survey": SURVEY_SCHEMA,
    "prospects": PROSPECTS_SCHEMA,
    "survey_lines": LINES_SCHEMA,
    "prospect_lines": LINES_SCHEMA,
    "survey_scores": StructType(
        _fields(id=LongType(), model=StringType(), score=DoubleType())
    ),
    "prospect_scores": StructType(_fields(id=LongType(), score=DoubleType())),
    "survey_feed": StructType(_EVENT_FIELDS + SURVEY_SCHEMA.fields),
    "prospect_feed": StructType(_EVENT_FIELDS + PROSPECTS_SCHEMA.fields),
    "embeddings": StructType(
        _fields(vec_id=LongType(), embedding=ArrayType(DoubleType()))
    ),
}

# Column headers of the CSV exports, in file order. Prospect files omit the last column.
EXPORT_HEADERS = (
    "id",
    "Gender",
    "Age",
    "Driving_License",
    "Region_Code",
    "Previously_Insured",
    "Vehicle_Age",
    "Vehicle_Damage",
    "Annual_Premium",
    "Policy_Sales_Channel",
    "Vintage",
    "Response",
)

TEXT_ATTRIBUTES = ("gender", "vehicle_age", "vehicle_damage")
# Attributes that are integers after cleaning. The id is a key, not an attribute.
NUMERIC_ATTRIBUTES = (
    "age",
    "driving_license",
    "region_code",
    "previously_insured",
    "vehicle_damage",
    "annual_premium",
    "policy_sales_channel",
    "vintage",
    "response",
)

# Stored types that convert losslessly to a declared type. Timestamps are interpreted as UTC.
_TYPE_COERCIONS = {"timestamp": "timestamp_ntz", "array<float>": "array<double>"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def require_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing or mistyped expected columns."""
    type_names = (field.dataType.simpleString() for field in actual_schema)
    actual_types = {
        column: _TYPE_COERCIONS.get(data_type, data_type)
        for column, data_type in zip(actual_schema.names, type_names)
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
