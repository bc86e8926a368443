"""DuckDB SQL for the model scores that have a closed form."""

from leadrank.plans.common_sql import select_unpivoted
from leadrank.plans.features_sql import FEATURES, SPLIT_CTE, select_prepared
from leadrank.plans.similarity_sql import NEAREST_NEIGHBOURS

_FEATURE_NAMES = FEATURES.replace(",", "")

NAIVE_BAYES_CTE = f"""{SPLIT_CTE},
examples AS ({select_prepared("training", "training")}),
observed AS ({select_unpivoted("examples", _FEATURE_NAMES)}),
smoothing AS (
    SELECT 1e-9 * coalesce(nullif(max(variance), 0), 1) AS extra
    FROM (SELECT var_pop(value) AS variance FROM observed GROUP BY attribute)),
normals AS (
    SELECT attribute,
           avg(value) FILTER (response = 0) AS mean0, avg(value) FILTER (response = 1) AS mean1,
           var_pop(value) FILTER (response = 0) + (FROM smoothing) AS variance0,
           var_pop(value) FILTER (response = 1) + (FROM smoothing) AS variance1
    FROM observed GROUP BY attribute)"""


def select_naive_bayes_scores(cleaned_table: str) -> str:
    """Build a query for ``(id, score)`` of each cleaned row. Requires ``NAIVE_BAYES_CTE``."""
    return f"""
    WITH asked AS ({select_prepared(cleaned_table, "training")}),
    evidence AS (
        SELECT id, sum(ln(variance0 / variance1) / 2 + ((value - mean0) ** 2 / (2 * variance0)
                       - (value - mean1) ** 2 / (2 * variance1)) ORDER BY attribute) AS weight
        FROM ({select_unpivoted("asked", _FEATURE_NAMES, "id")}) JOIN normals USING (attribute) GROUP BY id),
    chances AS (
        SELECT id, if(prior IN (0, 1), prior,
                      1 / (1 + (1 - prior) / prior * exp(least(-coalesce(weight, 0), 600)))) AS p
        FROM (SELECT id, (SELECT coalesce(avg(response), 0) FROM training) AS prior FROM asked)
        LEFT JOIN evidence USING (id))
    SELECT id, if(p < 1e-100, 0, p) AS score FROM chances"""


NAIVE_BAYES_SCORES = f"""
WITH {NAIVE_BAYES_CTE}, holdout AS (FROM flagged WHERE is_holdout)
SELECT id, response, score FROM holdout JOIN ({select_naive_bayes_scores("holdout")}) USING (id)"""

NEIGHBOUR_SCORES = f"""
WITH {SPLIT_CTE}
SELECT one.id, one.response, coalesce(avg(other.response), 0) AS score
FROM flagged AS one
LEFT JOIN ({NEAREST_NEIGHBOURS}) AS found ON found.id = one.id
LEFT JOIN survey AS other ON other.id = found.neighbour_id
WHERE one.is_holdout GROUP BY ALL"""
