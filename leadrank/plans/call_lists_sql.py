"""DuckDB reference queries for the call lists built from precomputed scores."""

from leadrank.plans.common_sql import (
    ATTRIBUTES,
    calls,
    select_cleaned,
    select_unpivoted,
    select_truncated,
)

_RANKED_CTE = f"""
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS ranking,
           count(*) OVER () AS total
    FROM ({select_truncated("prospects")})
    LEFT JOIN (SELECT DISTINCT * FROM prospect_scores WHERE isfinite(score)) USING (id))"""

RANKED_PROSPECTS = f"WITH {_RANKED_CTE} SELECT id, {ATTRIBUTES}, ranking FROM ranked"

TOP_CALL_LIST = (
    f"WITH {_RANKED_CTE} SELECT id, score, ranking FROM ranked WHERE ranking <= 20000"
)

CALL_WAVES = f"""
WITH {_RANKED_CTE}
SELECT id, score, if(ranking <= {calls("total")}, 1, 2) AS wave
FROM ranked WHERE ranking <= {calls("total", 40)}"""

REGION_CALL_LISTS = f"""
WITH {_RANKED_CTE},
regional AS (
    SELECT id, region_code, score, count(*) OVER (PARTITION BY region_code) AS size,
           row_number() OVER (PARTITION BY region_code ORDER BY ranking) AS place
    FROM ranked)
SELECT id, region_code, score, place AS ranking FROM regional WHERE place <= {calls("size")}"""

_PROFILE_ATTRIBUTES = "gender vehicle_age vehicle_damage previously_insured region_code policy_sales_channel"

CALL_LIST_PROFILE = f"""
WITH {_RANKED_CTE},
customers AS (
    FROM ({select_cleaned("prospects")}) JOIN (SELECT id, ranking, total FROM ranked) USING (id))
SELECT attribute, category, count(*) AS n, count(*) FILTER (ranking <= {calls("total")}) AS called,
       called / {calls("total")} AS call_share, call_share / (n / total) AS over_representation
FROM ({select_unpivoted("customers", _PROFILE_ATTRIBUTES, "ranking, total", as_text=True)})
GROUP BY attribute, category, total"""
