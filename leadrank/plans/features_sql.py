"""DuckDB SQL for the dataset splits and feature preprocessing."""

from leadrank.plans.common_sql import (
    ANSWERED_CTE,
    CLEAN_CTE,
    select_cleaned,
    select_unpivoted,
)

FEATURES = (
    "vintage, annual_premium, age, region_code, vehicle_damage, policy_sales_channel, "
    "driving_license"
)
_VEHICLE_AGE_COLUMNS = (
    "vehicle_age_between_1_2_years, vehicle_age_over_2_years, vehicle_age_under_1_year"
)

SPLIT_CTE = f"""{ANSWERED_CTE},
flagged AS (
    SELECT *, row_number() OVER (ORDER BY md5(id || ':42'), id) <= ceil(count(*) OVER () / 5)
              AS is_holdout
    FROM answered),
training AS (FROM flagged WHERE NOT is_holdout)"""

_FOLDS_CTE = f"""{SPLIT_CTE},
folded AS (
    SELECT *, (1 + (row_number() OVER (PARTITION BY response ORDER BY md5(id || ':28'), id) - 1)
                   % 5)::INT AS fold
    FROM training)"""

_PROSPECTS_CTE = f"clean_prospects AS ({select_cleaned('prospects')})"


def select_prepared(table: str, fit_table: str, target_table: str | None = None) -> str:
    """Build a query that scales and encodes ``table`` using statistics from ``fit_table``.

    Target encoding uses the mean response in ``target_table``, which defaults to ``fit_table``.
    """

    def min_max_scale(column: str) -> str:
        value_range = f"max({column})::DOUBLE - min({column})"
        return f"""(one.{column} - (SELECT min({column})::DOUBLE FROM {fit_table}))
                   / (SELECT if({value_range} = 0, 1, {value_range}) FROM {fit_table}) AS {column}"""

    def target_encode(column: str) -> str:
        return f"""(SELECT avg(known.response) FROM {target_table or fit_table} AS known
                    WHERE known.{column} = one.{column} AND known.response IN (0, 1)) AS {column}"""

    return f"""
    SELECT * REPLACE (
        (one.annual_premium - (SELECT avg(annual_premium) FROM {fit_table}))
            / (SELECT coalesce(nullif(stddev_pop(annual_premium), 0), 1) FROM {fit_table})
            AS annual_premium,
        {min_max_scale("age")}, {min_max_scale("vintage")},
        {target_encode("gender")}, {target_encode("region_code")},
        (SELECT nullif(count(*), 0) FROM {fit_table} AS known
         WHERE known.policy_sales_channel = one.policy_sales_channel)
            / (SELECT count(*) FROM {fit_table}) AS policy_sales_channel),
        (vehicle_age = 'between_1_2_years')::BIGINT AS vehicle_age_between_1_2_years,
        (vehicle_age = 'over_2_years')::BIGINT AS vehicle_age_over_2_years,
        (vehicle_age = 'under_1_year')::BIGINT AS vehicle_age_under_1_year
    FROM {table} AS one"""


def parameters(table: str) -> str:
    return f"""
    SELECT 'annual_premium' AS feature, 'mean' AS item, avg(annual_premium) AS fitted FROM {table}
    UNION ALL SELECT 'annual_premium', 'std', stddev_pop(annual_premium) FROM {table}
    UNION ALL SELECT 'age', 'min', min(age) FROM {table}
    UNION ALL SELECT 'age', 'max', max(age) FROM {table}
    UNION ALL SELECT 'vintage', 'min', min(vintage) FROM {table}
    UNION ALL SELECT 'vintage', 'max', max(vintage) FROM {table}
    UNION ALL SELECT attribute, category, avg(response)
        FROM ({select_unpivoted(table, "gender region_code", as_text=True)}) GROUP BY 1, 2
    UNION ALL SELECT attribute, category, count(*) / (SELECT count(*) FROM {table})
        FROM ({select_unpivoted(table, "policy_sales_channel", as_text=True)}) GROUP BY 1, 2"""


HOLDOUT_SPLIT = f"WITH {SPLIT_CTE} SELECT id, response, is_holdout FROM flagged"

STRATIFIED_FOLDS = f"WITH {_FOLDS_CTE} SELECT id, response, fold FROM folded"

SCALED_NUMBERS = f"""
WITH {CLEAN_CTE} SELECT id, annual_premium, age, vintage FROM ({select_prepared("clean", "clean")})"""

ENCODED_CATEGORIES = f"""
WITH {CLEAN_CTE}
SELECT id, gender, region_code, policy_sales_channel, {_VEHICLE_AGE_COLUMNS}
FROM ({select_prepared("clean", "clean")})"""

FITTED_PARAMETERS = f"WITH {SPLIT_CTE} {parameters('training')}"

PREPARED_SURVEY = f"""
WITH {SPLIT_CTE}
SELECT id, is_holdout, response, gender, age, driving_license, region_code, previously_insured,
       vehicle_damage, annual_premium, policy_sales_channel, vintage, {_VEHICLE_AGE_COLUMNS}
FROM ({select_prepared("flagged", "training")})"""

PREPARED_PROSPECTS = f"""
WITH {SPLIT_CTE}, {_PROSPECTS_CTE}
SELECT id, {FEATURES} FROM ({select_prepared("clean_prospects", "training")})"""

REFITTED_PROSPECTS = f"""
WITH {SPLIT_CTE}, {_PROSPECTS_CTE}
SELECT id, {FEATURES} FROM ({select_prepared("clean_prospects", "clean_prospects", "training")})"""

OUT_OF_FOLD_FEATURES = f"WITH {_FOLDS_CTE} " + " UNION ALL ".join(
    f"""(WITH own AS (FROM folded WHERE fold = {fold}), rest AS (FROM folded WHERE fold <> {fold})
         SELECT id, fold, response, {FEATURES} FROM ({select_prepared("own", "rest")}))"""
    for fold in range(1, 6)
)

_ENCODED_ATTRIBUTES = "gender region_code policy_sales_channel"

UNSEEN_CATEGORIES = f"""
WITH {SPLIT_CTE}, {_PROSPECTS_CTE}
SELECT attribute AS feature, category, count(*) AS n,
       count(*) / (SELECT count(*) FROM prospects) AS share
FROM ({select_unpivoted("clean_prospects", _ENCODED_ATTRIBUTES, "id", as_text=True)})
ANTI JOIN ({select_unpivoted("training", _ENCODED_ATTRIBUTES, as_text=True)}) USING (attribute, category)
GROUP BY 1, 2"""

PREPARATION_DRIFT = f"""
WITH saved AS ({PREPARED_PROSPECTS}), refitted AS ({REFITTED_PROSPECTS})
""" + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(shift) AS n, avg(shift) AS mean_shift,
               avg(abs(shift)) AS mean_abs_shift, max(abs(shift)) AS max_abs_shift
        FROM (SELECT refitted.{feature} - saved.{feature} AS shift FROM saved JOIN refitted USING (id))"""
    for feature in ("annual_premium", "age", "vintage", "policy_sales_channel")
)
