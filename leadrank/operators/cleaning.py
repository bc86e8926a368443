"""Cast and recode raw customer records for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnotnull

from leadrank.functions.values import truncate_to_long

# Logically integers, but exported as floating point.
INTEGER_COLUMNS = ("region_code", "annual_premium", "policy_sales_channel")

# Maps raw vehicle age values to category levels; any other value defaults to the youngest level.
VEHICLE_AGE_LEVELS = {"1-2 Year": "between_1_2_years", "> 2 Years": "over_2_years"}
YOUNGEST_VEHICLE_AGE = "under_1_year"


def vehicle_age_level() -> Column:
    when_clauses = " ".join(
        f"WHEN '{raw_value}' THEN '{level}'"
        for raw_value, level in VEHICLE_AGE_LEVELS.items()
    )
    return expr(f"CASE vehicle_age {when_clauses} ELSE '{YOUNGEST_VEHICLE_AGE}' END")


def cast_integer_columns(customers: DataFrame) -> DataFrame:
    """Truncate the code and premium columns to integers, leaving string columns unchanged."""
    return customers.withColumns(
        {name: truncate_to_long(name) for name in INTEGER_COLUMNS}
    )


def recode(customers: DataFrame) -> DataFrame:
    """Recode ``vehicle_age`` to three levels and ``vehicle_damage`` to a 0/1 flag, both non-null."""
    is_damaged = expr("bigint(vehicle_damage <=> 'Yes')")
    return customers.withColumns(
        {"vehicle_age": vehicle_age_level(), "vehicle_damage": is_damaged}
    )


def clean(customers: DataFrame) -> DataFrame:
    """Cast and recode columns. No rows are dropped, and other columns pass through."""
    return recode(cast_integer_columns(customers))


def filter_answered(customers: DataFrame) -> DataFrame:
    """Keep only rows with a valid ``response`` (0 or 1)."""
    return customers.filter("response IN (0, 1)")


def cast_loss_counters() -> list[Column]:
    """Return aggregates that count, per integer column, the non-null raw values that cast to null."""
    return [
        count_if(isnotnull(name) & truncate_to_long(name).isNull()).alias(name)
        for name in INTEGER_COLUMNS
    ]
