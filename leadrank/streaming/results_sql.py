"""DuckDB reference queries for the streaming jobs' results after a feed is fully processed."""

from leadrank.plans.common_sql import select_cleaned, select_latest
from leadrank.plans.features_sql import parameters
from leadrank.plans.scoring_sql import NAIVE_BAYES_CTE, select_naive_bayes_scores

LIVE_CALL_LIST = f"""
WITH {NAIVE_BAYES_CTE}, newest AS ({select_latest("prospect_feed")}), candidates AS ({select_cleaned("newest")})
SELECT id, event_id, score, row_number() OVER (ORDER BY score DESC, id) AS ranking
FROM newest JOIN ({select_naive_bayes_scores("candidates")}) USING (id) QUALIFY ranking <= 20000"""

LIVE_PARAMETERS = f"""
WITH newest AS ({select_latest("survey_feed")}),
usable AS (FROM ({select_cleaned("newest")}) WHERE response IN (0, 1))
{parameters("usable")}"""

DAILY_INTEREST = f"""
SELECT changed_at::DATE AS answer_date, region_code, count(DISTINCT event_id) AS n,
       count(DISTINCT event_id) FILTER (response = 1) AS interested,
       interested / n AS interest_share
FROM ({select_cleaned("survey_feed")})
WHERE changed_at IS NOT NULL AND region_code IS NOT NULL AND response IN (0, 1) GROUP BY 1, 2"""
