"""Exact ranking metrics: precision, recall, ROC AUC, gain and lift.

Any number of ranked lists (models, folds, regions) are evaluated together, each distributed over
as many tasks as its size requires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadrank.functions.exact import ceil_share, rounded_ratio, widen_integer
from leadrank.operators.calling import BASE_SHARE, calling_order
from leadrank.operators.ordering import Ordering, partition_by

# Metric name -> (numerator SQL, denominator SQL, reported decimal places).
MEASURES = {
    "roc_auc": (
        "twice_won_pairs",
        f"2 * {widen_integer('interested')} * (n - interested)",
        4,
    ),
    "precision_at_k": ("hits", "k", 4),
    "recall_at_k": ("hits", "interested", 4),
    "f1": ("2 * hits", "k + interested", 3),
}
# Legacy reports computed precision at 2,000 calls and recall at 20,000, each with one extra row.
LEGACY_PRECISION_CALLS = 2_001
LEGACY_RECALL_CALLS = 20_001


def metric_sql(name: str, rounded: bool = False) -> str:
    """Return SQL for a metric over :class:`RankedLists` counts; division by zero yields null."""
    numerator, denominator, decimals = MEASURES[name]
    if rounded:
        return f"{rounded_ratio(numerator, denominator, decimals)} AS {name}"
    return f"try_divide(double({numerator}), double({denominator})) AS {name}"


def with_leaderboard_rank(
    scorecards_df: DataFrame, name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's candidates (one row each) by descending recall, then by ``name_col``."""
    window_spec = f"{partition_by(by)} ORDER BY recall_at_k DESC NULLS LAST, {name_col}"
    return scorecards_df.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")


def exact_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC per list. Ties are not broken, so only distinct scores are sorted."""
    score_counts_df = scored_df.groupBy(*by, "score").agg(
        expr("sum(response) AS positives"), expr("sum(1 - response) AS negatives")
    )
    cumulative_df = Ordering(
        score_counts_df, ["score"], by, {"not_above": "negatives"}
    ).running()
    counts_df = cumulative_df.groupBy(*by).agg(
        expr("sum(positives + negatives) AS n"),
        expr("sum(positives) AS interested"),
        expr(
            f"sum({widen_integer('positives')} * (2 * not_above - negatives)) AS twice_won_pairs"
        ),
    )
    return counts_df.selectExpr(*by, "n", "interested", metric_sql("roc_auc"))


class RankedLists:
    """Ranked lists of ``(*by, id, score, response)`` rows, one list per group.

    Rows are sorted by descending score, with ties broken by id. Scores must be finite and
    responses 0 or 1. In results, ``n`` is a list's length, ``interested`` its number of
    positives, and ``hits`` the number of positives in its top ``k``.
    """

    def __init__(self, scored_df: DataFrame, by: Sequence[str] = ()) -> None:
        self.by = list(by)
        self._order = Ordering(scored_df, calling_order(), by, {"hits": "response"})

    def curve(self) -> DataFrame:
        """Return cumulative hits, precision and recall at every rank."""
        return self._order.running().selectExpr(
            *self.by,
            "id",
            "score",
            "response",
            "position AS ranking",
            "hits",
            "hits / position AS precision_at_k",
            "try_divide(hits, total_hits) AS recall_at_k",
        )

    def every_cut(self) -> DataFrame:
        """Return the counts for every cutoff ``k`` from 1 to the length of each list."""
        return self._order.running().selectExpr(
            *self.by,
            "total_rows AS n",
            "total_hits AS interested",
            "position AS k",
            "hits",
        )

    def hits_at(self, cutoffs: Mapping[str, str]) -> DataFrame:
        """Return the counts at the given cutoffs, one row per list and cutoff.

        ``cutoffs`` maps a SQL expression for ``label`` to one for ``k``, which may reference the
        list's ``total_rows``. Each ``k`` is capped at the length of the list.
        """
        capped_cutoffs = {
            f"k{index}": f"least({k}, total_rows)"
            for index, k in enumerate(cutoffs.values())
        }
        counts_sql = ", ".join(
            f"struct({label} AS label, max({k}) AS k, {_hits_at_k(k)} AS hits)"
            for label, k in zip(cutoffs, capped_cutoffs)
        )
        return (
            self._order.numbered(**capped_cutoffs)
            .groupBy(*self.by, "total_rows", "total_hits")
            .agg(expr(f"array({counts_sql}) AS counts"))
            .selectExpr(
                *self.by,
                "total_rows AS n",
                "total_hits AS interested",
                "inline(counts)",
            )
        )

    def counts(self, k: str) -> DataFrame:
        """Return one row per list with the counts needed for all metrics at cutoff ``k``.

        ``k`` is a SQL expression that may reference ``total_rows``. ``twice_won_pairs`` counts 2
        for a positive scored above a negative and 1 for a tie (twice the Mann-Whitney U). It is
        derived from the rank sum of the positives, with tied rows assigned their average rank.
        """
        group_cols = [*self.by, "total_rows", "total_hits", "k"]
        ranked_df = self._order.numbered(k=k)
        score_stats_df = ranked_df.groupBy(*group_cols, "score").agg(
            expr(
                f"{widen_integer('sum(response)')} * (min(position) + max(position)) AS twice_positions"
            ),
            expr(f"{_hits_at_k('k')} AS hits"),
        )
        twice_max_rank_sum_sql = (
            f"{widen_integer('total_hits')} * (2 * total_rows - total_hits + 1)"
        )
        return (
            score_stats_df.groupBy(group_cols)
            .agg(
                expr("sum(hits) AS hits"),
                expr(
                    f"{twice_max_rank_sum_sql} - sum(twice_positions) AS twice_won_pairs"
                ),
            )
            .withColumnsRenamed({"total_rows": "n", "total_hits": "interested"})
        )

    def scorecards(self, rounded: bool, share: Fraction = BASE_SHARE) -> DataFrame:
        """Compute all metrics for each list, with the cutoff at the top ``share`` of its rows."""
        return self.counts(ceil_share("total_rows", share)).selectExpr(
            *self.by,
            "n",
            "interested",
            "k",
            "hits",
            *(metric_sql(name, rounded) for name in MEASURES),
        )

    def legacy_scorecards(self) -> DataFrame:
        """Reproduce the legacy metrics, which use different cutoffs for precision and recall."""
        precision_counts_df = self.hits_at(
            {"0": str(LEGACY_PRECISION_CALLS)}
        ).selectExpr(*self.by, "k AS k_precision", "hits AS early_hits")
        counts_df = self.counts(f"least({LEGACY_RECALL_CALLS}, total_rows)").join(
            precision_counts_df, self.by
        )
        f1_denominator = "early_hits * interested + hits * k_precision"
        return counts_df.selectExpr(
            *self.by,
            "n",
            "interested",
            "k_precision",
            "k AS k_recall",
            metric_sql("roc_auc", rounded=True),
            f"{rounded_ratio('early_hits', 'k_precision', 4)} AS precision_at_k",
            metric_sql("recall_at_k", rounded=True),
            f"{rounded_ratio('2 * early_hits * hits', f1_denominator, 3)} AS f1",
        )

    def parts(self, n_buckets: int) -> DataFrame:
        """Split each list into ``n_buckets`` equal-sized rank buckets, including empty ones.

        Each bucket has a 1-based ``part`` number, its ``part_rows``, ``part_hits`` and score range,
        and the cumulative row count ``k`` and ``hits`` through the end of the bucket.
        """
        group_cols = [*self.by, "total_rows", "total_hits"]
        bucket_stats_sql = "count(*) rows, sum(response) hits, min(score) min_score, max(score) max_score"
        bucket_stats_df = (
            self._order.numbered()
            .groupBy(
                *group_cols,
                expr(f"1 + ({n_buckets} * position - 1) div total_rows AS part"),
            )
            .agg(expr(f"struct({bucket_stats_sql}) AS own"))
            .groupBy(group_cols)
            .agg(expr("map_from_entries(collect_list(struct(part, own))) AS parts"))
        )
        cumulative_window = f"OVER ({partition_by(group_cols)} ORDER BY part)"
        return bucket_stats_df.selectExpr(
            "*", f"explode(sequence(1, {n_buckets})) AS part"
        ).selectExpr(
            *self.by,
            "total_rows AS n",
            "total_hits AS interested",
            "part",
            "coalesce(parts[part].rows, 0) AS part_rows",
            "coalesce(parts[part].hits, 0) AS part_hits",
            "parts[part].min_score AS min_score",
            "parts[part].max_score AS max_score",
            f"total_rows * part div {n_buckets} AS k",
            f"sum(coalesce(parts[part].hits, 0)) {cumulative_window} AS hits",
        )

    def deciles(self) -> DataFrame:
        """Return gain and lift for each non-empty decile, with ideal and random baselines."""
        return (
            self.parts(10)
            .filter("part_rows > 0")
            .selectExpr(
                *self.by,
                "part AS decile",
                "part_rows AS n_rows",
                "part_hits",
                "min_score",
                "max_score",
                "try_divide(hits, interested) AS gain",
                "try_divide(least(k, interested), interested) AS ideal_gain",
                "k / n AS random_gain",
                "gain / random_gain AS lift",
            )
            .withColumnRenamed("part_hits", "interested")
        )

    def calls_to_reach(self, recall_pcts: Sequence[int]) -> DataFrame:
        """Return the minimum number of calls per list to reach each target recall percentage."""
        targets_sql = f"""transform(array({", ".join(map(str, recall_pcts))}), pct ->
            named_struct('target_pct', pct, 'target', (total_hits * pct + 99) div 100))"""
        return self._order.reaching("hits", targets_sql).selectExpr(
            *self.by,
            "target_pct",
            "position AS calls",
            "score AS cutoff_score",
            "position / total_rows AS list_share",
            "1 - (100 * position) / (total_rows * target_pct) AS saving",
        )


def _hits_at_k(k: str) -> str:
    return f"count_if(response = 1 AND position <= {k})"


def gain_and_lift(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative gain and lift per class and percentile; class 0 ranks low scores first."""
    per_class_df = scored_df.selectExpr("*", "explode(array(0L, 1L)) AS sought")
    ranked_lists = RankedLists(
        per_class_df.selectExpr(
            *by,
            "sought",
            "id",
            "if(sought = 1, score, -score) AS score",
            "bigint(response = sought) AS response",
        ),
        [*by, "sought"],
    )
    return ranked_lists.parts(100).selectExpr(
        *by,
        "sought AS response",
        "part AS pct",
        "k",
        "hits",
        "try_divide(hits, interested) AS gain",
        "try_divide(gain, k / n) AS lift",
    )
