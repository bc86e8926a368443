"""DuckDB reference queries for the baseline call lists."""

from leadrank.plans.common_sql import (
    ATTRIBUTES,
    select_cleaned,
    select_latest,
    select_truncated,
)
from leadrank.plans.scoring_sql import NAIVE_BAYES_CTE, select_naive_bayes_scores

BASELINE_CALL_LIST = f"""
WITH {NAIVE_BAYES_CTE}, candidates AS ({select_cleaned("prospects")})
SELECT *, row_number() OVER (ORDER BY score DESC, id) AS ranking
FROM ({select_truncated("prospects")}) JOIN ({select_naive_bayes_scores("candidates")}) USING (id)"""

REFRESHED_CALL_LIST = f"""
WITH {NAIVE_BAYES_CTE},
merged AS (
    SELECT id, {ATTRIBUTES}, event_id FROM ({select_latest("prospect_feed")})
    UNION ALL SELECT *, NULL FROM prospects WHERE id NOT IN (SELECT id FROM prospect_feed)),
refreshed AS ({select_cleaned("merged")})
SELECT id, event_id, score, row_number() OVER (ORDER BY score DESC, id) AS ranking, previous_ranking
FROM merged JOIN ({select_naive_bayes_scores("refreshed")}) USING (id)
LEFT JOIN (SELECT id, ranking AS previous_ranking FROM ({BASELINE_CALL_LIST})) USING (id)"""
