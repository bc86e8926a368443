"""The exploratory reports in DuckDB SQL."""

from leadrank.plans.common_sql import (
    ANSWERED_CTE,
    CLEAN_CTE,
    round_half_even,
    select_unpivoted,
)
from leadrank.sources.schemas import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

_NUMERIC_VALUES_CTE = f"{CLEAN_CTE}, numbers AS ({select_unpivoted('clean', ' '.join(NUMERIC_ATTRIBUTES))})"

NUMERIC_PROFILE = f"""
WITH {_NUMERIC_VALUES_CTE},
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY attribute) AS d FROM numbers),
moments AS (
    SELECT attribute, count(value) AS n, min(value) AS low, max(value) AS high, avg(value) AS mean,
           median(value::DOUBLE) AS median, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM (SELECT unnest({list(NUMERIC_ATTRIBUTES)}) AS attribute)
    LEFT JOIN centred USING (attribute) GROUP BY attribute)
SELECT attribute, n, low::DOUBLE AS min_value, high::DOUBLE AS max_value,
       (high::HUGEINT - low)::DOUBLE AS value_range, mean, median, sqrt(m2) AS std,
       CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0
            ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0
            ELSE (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / m2 ** 2 - 3) + 6) END AS kurtosis
FROM moments"""

CATEGORICAL_PROFILE = f"""
WITH counts AS (
    SELECT attribute, category, count(*) AS size
    FROM ({select_unpivoted("survey", " ".join(TEXT_ATTRIBUTES), as_text=True)}) GROUP BY ALL)
SELECT attribute, coalesce(sum(size), 0)::BIGINT AS n, count(category) AS n_distinct,
       first(category ORDER BY size DESC, category) AS top_value, max(size) AS top_count,
       max(size) / sum(size) AS top_share
FROM (SELECT unnest({list(TEXT_ATTRIBUTES)}) AS attribute) LEFT JOIN counts USING (attribute)
GROUP BY attribute"""

CATEGORY_COMBOS = f"""
WITH counts AS (
    SELECT gender, vehicle_age, vehicle_damage, count(*) AS n, sum(count(*)) OVER () AS total
    FROM survey WHERE gender || vehicle_age || vehicle_damage IS NOT NULL GROUP BY 1, 2, 3)
SELECT * EXCLUDE (total), {round_half_even("100 * n", "total")} AS pct,
       row_number() OVER (ORDER BY n DESC, gender, vehicle_age, vehicle_damage) AS place
FROM counts"""

RESPONSE_OVERVIEW = f"""
WITH {ANSWERED_CTE}
SELECT response, count(*) AS n, count(*) / (SELECT count(*) FROM answered) AS share,
       coalesce(sum(driving_license), 0)::BIGINT AS license_sum, avg(age) AS mean_age,
       avg(annual_premium) AS mean_premium, avg(vintage) AS mean_vintage
FROM answered GROUP BY response"""

_RESPONSE_SHARE_ATTRIBUTES = (
    "driving_license previously_insured vehicle_age vehicle_damage"
)

RESPONSE_SHARES = f"""
WITH {ANSWERED_CTE},
counts AS (
    SELECT attribute, category, response, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY attribute) AS total
    FROM ({select_unpivoted("answered", _RESPONSE_SHARE_ATTRIBUTES, as_text=True)}) GROUP BY 1, 2, 3)
SELECT * EXCLUDE (total), {round_half_even("100 * n", "total")} AS pct FROM counts"""

INTEREST_CROSSTABS = f"""
WITH {ANSWERED_CTE}
SELECT attribute, category, count(*) FILTER (response = 0) AS not_interested,
       count(*) FILTER (response = 1) AS interested, avg(response) AS interest_share
FROM ({select_unpivoted("answered", f"gender {_RESPONSE_SHARE_ATTRIBUTES}", as_text=True)}) GROUP BY ALL"""

CHANNEL_INTEREST = f"""
WITH {ANSWERED_CTE}
SELECT policy_sales_channel, count(*) AS n, sum(response)::BIGINT AS interested
FROM answered WHERE policy_sales_channel IS NOT NULL GROUP BY ALL"""

REGION_RESPONSE_COUNTS = f"""
WITH {ANSWERED_CTE}
SELECT region_code, response, count(*) AS n, count(*) BETWEEN 1001 AND 19999 AS charted
FROM answered WHERE region_code IS NOT NULL GROUP BY ALL"""

_BINS_CTE = """
spans AS (
    SELECT attribute, min(value)::HUGEINT AS a, max(value)::HUGEINT AS b FROM numbers GROUP BY ALL),
bins AS (
    SELECT attribute, bin::INT AS bin,
           if(a = b, a - 0.5::DOUBLE + bin / 25, a + bin * (b - a) / 25) AS lower_edge,
           if(a = b, a - 0.5::DOUBLE + (bin + 1) / 25, a + (bin + 1) * (b - a) / 25) AS upper_edge
    FROM (SELECT *, unnest(range(25)) AS bin FROM spans)),
binned AS (
    SELECT attribute, response, value,
           CASE WHEN a = b THEN 12 WHEN value = b THEN 24
                ELSE 25 * (value - a) // (b - a) END AS bin
    FROM numbers JOIN spans USING (attribute))"""

NUMERIC_HISTOGRAMS = f"""
WITH {_NUMERIC_VALUES_CTE}, {_BINS_CTE}
SELECT attribute, bins.bin, lower_edge, upper_edge, count(value) AS n
FROM bins LEFT JOIN binned USING (attribute, bin) GROUP BY ALL"""

HISTOGRAMS_BY_RESPONSE = f"""
WITH {ANSWERED_CTE}, numbers AS ({select_unpivoted("answered", "age vintage")}), {_BINS_CTE}
SELECT attribute, series.response, series.bin, lower_edge, upper_edge, count(value) AS n
FROM (SELECT *, unnest(range(2)) AS response FROM bins) AS series
LEFT JOIN binned USING (attribute, response, bin) GROUP BY ALL"""

BOX_BY_RESPONSE = f"""
WITH {ANSWERED_CTE},
shown AS (
    FROM ({select_unpivoted("answered", "age vintage annual_premium")})
    WHERE attribute <> 'annual_premium' OR value < 100000),
quartiles AS (
    SELECT attribute, response, quantile_cont(value::DOUBLE, 0.25) AS q1,
           quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM shown GROUP BY ALL),
fenced AS (
    SELECT *, value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1) AS inside
    FROM shown JOIN quartiles USING (attribute, response))
SELECT attribute, response, count(*) AS n, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL"""

CORRELATION_MATRIX = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, count(*) AS n,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1
                    THEN corr({a}, {b}) END AS correlation
        FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for index, a in enumerate(NUMERIC_ATTRIBUTES)
    for b in NUMERIC_ATTRIBUTES[:index]
)

_SEGMENTS = (
    (1, 1, "age", "over_45", "> 45"),
    (1, 2, "age", "up_to_45", "<= 45"),
    (2, 1, "gender", "female", "= 'Female'"),
    (2, 2, "gender", "male", "= 'Male'"),
    (3, 1, "driving_license", "licensed", "= 1"),
    (3, 2, "driving_license", "unlicensed", "= 0"),
    (4, 1, "vintage", "over_150", "> 150"),
    (4, 2, "vintage", "up_to_150", "<= 150"),
    (5, 1, "vehicle_age", "under_1_year", "= 'under_1_year'"),
    (5, 2, "vehicle_age", "between_1_2_years", "= 'between_1_2_years'"),
    (5, 3, "vehicle_age", "over_2_years", "= 'over_2_years'"),
    (6, 1, "vehicle_damage", "damaged", "= 1"),
    (6, 2, "vehicle_damage", "not_damaged", "= 0"),
    (7, 1, "previously_insured", "insured", "= 1"),
    (7, 2, "previously_insured", "not_insured", "= 0"),
    (8, 1, "annual_premium", "over_30000", "> 30000"),
    (8, 2, "annual_premium", "up_to_30000", "<= 30000"),
)
_SEGMENT_COUNTS = " UNION ALL ".join(
    f"""SELECT {hypothesis} AS hypothesis, {segment} AS segment, '{attribute}' AS attribute,
               '{label}' AS label, count(*) AS n, count(*) FILTER (response = 1) AS interested
        FROM answered WHERE {attribute} {predicate}"""
    for hypothesis, segment, attribute, label, predicate in _SEGMENTS
)

HYPOTHESIS_BOARD = f"""
WITH {ANSWERED_CTE},
rates AS (SELECT * EXCLUDE (label), 100 * interested / nullif(n, 0) AS pct FROM ({_SEGMENT_COUNTS}))
SELECT *, first_value(pct) OVER (PARTITION BY hypothesis ORDER BY segment)
          > first_value(pct) OVER (PARTITION BY hypothesis ORDER BY segment DESC) AS verdict
FROM rates"""

KEY_INSIGHTS = f"""
WITH {ANSWERED_CTE}
SELECT attribute, label AS segment, n - interested AS not_interested, interested,
       {round_half_even("100 * interested", "n", 2)} AS pct
FROM ({_SEGMENT_COUNTS}) WHERE hypothesis IN (1, 5, 6, 8)"""

INTEREST_BY_THRESHOLD = f"""
WITH {ANSWERED_CTE},
sides AS (
    SELECT DISTINCT attribute, value AS threshold,
           count(*) OVER low AS n_low, (sum(response) OVER low)::BIGINT AS interested_low,
           count(*) OVER everyone - n_low AS n_high,
           (sum(response) OVER everyone)::BIGINT - interested_low AS interested_high
    FROM ({select_unpivoted("answered", "age vintage annual_premium")})
    WINDOW everyone AS (PARTITION BY attribute), low AS (PARTITION BY attribute ORDER BY value))
SELECT attribute, threshold, n_low, interested_low, 100 * interested_low / n_low AS pct_low,
       n_high, interested_high, 100 * interested_high / nullif(n_high, 0) AS pct_high
FROM sides"""

_CHART_TABLES = {
    "numeric_profile": (NUMERIC_PROFILE, 10),
    "categorical_profile": (CATEGORICAL_PROFILE, 6),
    "category_combos": (CATEGORY_COMBOS, 6),
    "response_overview": (RESPONSE_OVERVIEW, 7),
    "response_shares": (RESPONSE_SHARES, 5),
    "interest_crosstabs": (INTEREST_CROSSTABS, 5),
    "channel_interest": (CHANNEL_INTEREST, 3),
    "region_response_counts": (REGION_RESPONSE_COUNTS, 4),
    "numeric_histograms": (NUMERIC_HISTOGRAMS, 5),
    "histograms_by_response": (HISTOGRAMS_BY_RESPONSE, 6),
    "box_by_response": (BOX_BY_RESPONSE, 9),
    "correlation_matrix": (CORRELATION_MATRIX, 4),
}

EXPLORATION_INDEX = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS n_rows, {n_columns} AS n_columns FROM ({sql})"
    for report, (sql, n_columns) in _CHART_TABLES.items()
)
