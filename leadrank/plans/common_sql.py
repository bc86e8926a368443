"""DuckDB SQL fragments shared by the reference queries of several jobs."""

from leadrank.sources.schemas import PROSPECTS_SCHEMA

ATTRIBUTES = ", ".join(PROSPECTS_SCHEMA.names[1:])


def truncate_to_bigint(value: str) -> str:
    return f"TRY_CAST(trunc({value}) AS BIGINT)"


def round_half_even(numerator: str, denominator: str, decimals: int = 0) -> str:
    """Return SQL that rounds a fraction half to even.

    Rounding is exact because it compares twice the remainder with the divisor.
    """
    dividend = f"(abs(({numerator})::HUGEINT) * {10**decimals})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    round_up = (
        f"(2 * ({dividend} % {divisor}) + {dividend} // {divisor} % 2 > {divisor})::INT"
    )
    unscaled = f"(sign({numerator}) * ({dividend} // {divisor} + {round_up}))::BIGINT"
    return f"({unscaled} / {10**decimals})" if decimals else unscaled


def calls(n_rows: str, calls_per_127: int = 20) -> str:
    """Return SQL for the call budget of a list of ``n_rows`` prospects, rounded up."""
    return f"(({calls_per_127} * {n_rows} + 126) // 127)::BIGINT"


def select_truncated(table: str) -> str:
    columns = ("region_code", "annual_premium", "policy_sales_channel")
    return f"SELECT * REPLACE ({', '.join(f'{truncate_to_bigint(name)} AS {name}' for name in columns)}) FROM {table}"


def select_cleaned(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        CASE vehicle_age WHEN '> 2 Years' THEN 'over_2_years'
                         WHEN '1-2 Year' THEN 'between_1_2_years'
                         ELSE 'under_1_year' END AS vehicle_age,
        (CASE vehicle_damage WHEN 'Yes' THEN 1 ELSE 0 END)::BIGINT AS vehicle_damage)
    FROM ({select_truncated(table)})"""


def select_unpivoted(
    table: str, attributes: str, id_cols: str = "response", as_text: bool = False
) -> str:
    """Return SQL that unpivots the space-separated attributes to one row per non-null value."""
    value_suffix = "::VARCHAR AS category" if as_text else " AS value"
    return " UNION ALL ".join(
        f"SELECT '{name}' AS attribute, {name}{value_suffix}, {id_cols} FROM {table} WHERE {name} IS NOT NULL"
        for name in attributes.split()
    )


def select_latest(feed: str) -> str:
    return f"""
    SELECT * FROM {feed}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY changed_at DESC NULLS LAST, event_id DESC) = 1"""


CLEAN_CTE = f"clean AS ({select_cleaned('survey')})"
ANSWERED_CTE = (
    f"{CLEAN_CTE}, answered AS (SELECT * FROM clean WHERE response IN (0, 1))"
)
