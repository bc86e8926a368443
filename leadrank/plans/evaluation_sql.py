"""Evaluation metrics for delivered scores, in DuckDB SQL."""

from leadrank.plans.common_sql import (
    ANSWERED_CTE,
    calls,
    round_half_even,
    select_unpivoted,
)

_SCORED_CTE = f"""{ANSWERED_CTE},
scored AS (
    FROM (SELECT DISTINCT * FROM survey_scores WHERE isfinite(score)) JOIN answered USING (id))"""


def _select_ranked(table: str, group_keys: str) -> str:
    return f"""
    SELECT *, row_number() OVER running AS ranking, (sum(response) OVER running)::BIGINT AS found,
           count(*) OVER whole AS n, (sum(response) OVER whole)::BIGINT AS interested,
           rank() OVER rising + count(*) OVER rising AS twice_mid_rank
    FROM {table}
    WINDOW whole AS (PARTITION BY {group_keys}), rising AS (PARTITION BY {group_keys} ORDER BY score),
           running AS (PARTITION BY {group_keys} ORDER BY score DESC, id)"""


def _select_metric_counts(table: str, group_keys: str) -> str:
    """Build SQL for each group's counts at the call budget.

    Concordant pairs are derived from the rank sum of the positives (Mann-Whitney U).
    """
    return f"""
    SELECT {group_keys}, n, interested, {calls("n")} AS k,
           count(*) FILTER (response = 1 AND ranking <= {calls("n")}) AS hits,
           sum(response * twice_mid_rank) - interested * (interested + 1) AS twice_won,
           2 * interested * (n - interested) AS twice_pairs
    FROM ({_select_ranked(table, group_keys)}) GROUP BY {group_keys}, n, interested"""


_RANKED_LISTS_CTE = f"{_SCORED_CTE}, lists AS ({_select_ranked('scored', 'model')})"
_METRICS_AT_K = (
    "hits / k AS precision_at_k, hits / nullif(interested, 0) AS recall_at_k"
)
_AUC = "twice_won / nullif(twice_pairs, 0) AS roc_auc"

SCORE_COVERAGE = """
SELECT model, count(*) AS n_rows, count(*) - count(DISTINCT sent.id) AS n_repeats,
       count(DISTINCT sent.id) FILTER (survey.id IS NULL) AS n_unknown,
       count(DISTINCT survey.id) FILTER (coalesce(response, -1) NOT IN (0, 1)) AS n_unanswered,
       count(DISTINCT survey.id) FILTER (response IN (0, 1) AND isfinite(score) IS NOT TRUE)
           AS n_unscored,
       count(DISTINCT survey.id) FILTER (response IN (0, 1) AND isfinite(score)) AS n_usable,
       (SELECT count(*) FROM survey WHERE response IN (0, 1)) - n_unscored - n_usable AS n_uncovered
FROM survey_scores AS sent LEFT JOIN survey ON survey.id = sent.id GROUP BY model"""

PRECISION_RECALL_CURVE = f"""
WITH {_RANKED_LISTS_CTE}
SELECT model, id, score, response, ranking, found AS hits, found / ranking AS precision_at_k,
       found / nullif(interested, 0) AS recall_at_k
FROM lists"""

PRECISION_RECALL_AT_K = f"""
WITH {_RANKED_LISTS_CTE}
SELECT model, k, ranking AS called, found AS hits, found / ranking AS precision_at_k,
       found / nullif(interested, 0) AS recall_at_k
FROM (SELECT *, unnest([2000, 12000, 20000, 24000])::BIGINT AS k FROM lists)
WHERE ranking = least(k, n)"""

ROC_AUC = f"WITH {_SCORED_CTE} SELECT model, n, interested, {_AUC} FROM ({_select_metric_counts('scored', 'model')})"

MODEL_SCORECARD = f"""
WITH {_SCORED_CTE},
cards AS (
    SELECT model, n, interested, k, {round_half_even("twice_won", "twice_pairs", 4)} AS roc_auc,
           {round_half_even("hits", "k", 4)} AS precision_at_k,
           {round_half_even("hits", "interested", 4)} AS recall_at_k,
           {round_half_even("2 * hits", "k + interested", 3)} AS f1
    FROM ({_select_metric_counts("scored", "model")}))
SELECT *, (row_number() OVER (ORDER BY recall_at_k DESC NULLS LAST, model))::INT AS place
FROM cards"""

LEGACY_SCORECARD = f"""
WITH {_RANKED_LISTS_CTE},
cuts AS (
    SELECT model, count(*) FILTER (ranking <= 2001) AS k_precision,
           count(*) FILTER (ranking <= 20001) AS k_recall,
           sum(response) FILTER (ranking <= 2001) AS early,
           sum(response) FILTER (ranking <= 20001) AS late
    FROM lists GROUP BY model)
SELECT model, k_precision, k_recall, {round_half_even("twice_won", "twice_pairs", 4)} AS roc_auc,
       {round_half_even("early", "k_precision", 4)} AS precision_at_k,
       {round_half_even("late", "interested", 4)} AS recall_at_k,
       {round_half_even("2 * early * late", "early * interested + late * k_precision", 3)} AS f1
FROM cuts JOIN ({_select_metric_counts("scored", "model")}) USING (model)"""

FOLD_SCORECARD = f"""
WITH {_SCORED_CTE},
folded AS (
    SELECT *, (row_number() OVER (PARTITION BY model, response ORDER BY md5(id || ':28'), id) - 1)
              % 5 AS fold
    FROM scored),
cards AS (
    SELECT model, {_AUC}, {_METRICS_AT_K}, 2 * hits / (k + interested) AS f1
    FROM ({_select_metric_counts("folded", "model, fold")}))
SELECT model, metric, count(value)::INT AS n_folds, avg(value) AS mean, stddev_samp(value) AS std
FROM cards UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, precision_at_k, recall_at_k, f1))
GROUP BY model, metric"""

REGION_SCORECARDS = f"""
WITH {_SCORED_CTE}
SELECT model, region_code, n AS n_rows, interested, k, hits, {_METRICS_AT_K}, {_AUC}
FROM ({_select_metric_counts("scored", "model, region_code")}) WHERE region_code IS NOT NULL"""

GAIN_LIFT_CURVES = f"""
WITH {_SCORED_CTE},
classes AS (
    SELECT model, id, 1::BIGINT AS sought, score, response FROM scored
    UNION ALL SELECT model, id, 0, -score, 1 - response FROM scored),
lists AS ({_select_ranked("classes", "model, sought")}),
cuts AS (
    SELECT *, n * pct // 100 AS k
    FROM (SELECT *, unnest(range(1, 101))::INT AS pct
          FROM (SELECT DISTINCT model, sought, n, interested FROM lists)))
SELECT model, sought AS response, pct, k, coalesce(found, 0) AS hits,
       hits / nullif(interested, 0) AS gain, gain / nullif(k / n, 0) AS lift
FROM cuts
LEFT JOIN (SELECT model, sought, ranking AS k, found FROM lists) USING (model, sought, k)"""

DECILE_TABLE = f"""
WITH {_RANKED_LISTS_CTE}
SELECT model, ((10 * ranking + n - 1) // n)::INT AS decile, count(*) AS n_rows,
       sum(response)::BIGINT AS interested, min(score) AS min_score, max(score) AS max_score,
       max(found) / nullif(max(lists.interested), 0) AS gain,
       if(gain IS NULL, NULL, least(1, max(ranking) / max(lists.interested))) AS ideal_gain,
       max(ranking) / max(n) AS random_gain, gain / random_gain AS lift
FROM lists GROUP BY 1, 2"""

BUDGET_REPORT = f"""
WITH {_RANKED_LISTS_CTE},
budgets AS (
    SELECT *, unnest(['calls_20000', 'calls_40000', 'scaled_20000', 'scaled_40000']) AS budget,
           unnest([20000, 40000, {calls("total")}, {calls("total", 40)}]) AS calls
    FROM (SELECT DISTINCT model, n, interested, (SELECT count(*) FROM prospects) AS total
          FROM lists)
    WHERE total > 0 AND interested > 0),
cuts AS (SELECT *, least(n, {round_half_even("calls * n", "total")}) AS k FROM budgets),
shares AS (
    SELECT *, {round_half_even("10000 * k", "n")} AS called,
           {round_half_even("10000 * coalesce(found, 0)", "interested")} AS recalled
    FROM cuts LEFT JOIN (SELECT model, ranking AS k, found FROM lists) USING (model, k)),
outcomes AS (
    SELECT *, {round_half_even("interested * called", "10000")} AS found_random,
           {round_half_even("interested * recalled", "10000")} AS found_model,
           900 * (found_model - found_random) AS revenue_gain
    FROM shares)
SELECT model, budget, calls, k, interested, called / 100 AS called_pct,
       recalled / 100 AS recall_pct, found_random, found_model, revenue_gain,
       {round_half_even("revenue_gain * total", "n")} AS scaled_revenue_gain
FROM outcomes"""

CALLS_FOR_SHARE = f"""
WITH {_RANKED_LISTS_CTE}
SELECT model, target_pct, min(ranking) AS calls, min_by(score, ranking) AS cutoff_score,
       calls / n AS list_share, 1 - 100 * calls / (n * target_pct) AS saving
FROM (SELECT *, unnest([50, 75, 90, 100]) AS target_pct FROM lists)
WHERE interested > 0 AND 100 * found >= interested * target_pct GROUP BY model, target_pct, n"""

_SEGMENT_ATTRIBUTES = (
    "gender vehicle_age vehicle_damage previously_insured policy_sales_channel"
)

SEGMENT_RECALL = f"""
WITH {_RANKED_LISTS_CTE}, flagged AS (SELECT *, ranking <= {calls("n")} AS reached FROM lists)
SELECT model, attribute, category, count(*) AS n_rows, count(*) FILTER (reached) AS called,
       count(*) FILTER (response = 1) AS interested,
       count(*) FILTER (reached AND response = 1) AS hits,
       hits / nullif(interested, 0) AS recall_at_k
FROM ({select_unpivoted("flagged", _SEGMENT_ATTRIBUTES, "model, response, reached", as_text=True)})
GROUP BY 1, 2, 3"""

MODEL_OVERLAP = f"""
WITH {_SCORED_CTE},
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, a.response = 1 AS buyer,
           {calls("count(*) OVER (PARTITION BY a.model, b.model)")} AS k,
           row_number() OVER (PARTITION BY a.model, b.model ORDER BY a.score DESC, id) <= k AS by_a,
           row_number() OVER (PARTITION BY a.model, b.model ORDER BY b.score DESC, id) <= k AS by_b
    FROM scored AS a JOIN scored AS b USING (id) WHERE a.model < b.model)
SELECT model_a, model_b, count(*) AS n_common, k, count(*) FILTER (by_a AND by_b) AS called_both,
       count(*) FILTER (by_a AND buyer) AS hits_a, count(*) FILTER (by_b AND buyer) AS hits_b,
       count(*) FILTER (by_a AND by_b AND buyer) AS hits_both
FROM shared GROUP BY ALL"""
