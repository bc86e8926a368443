import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest

from leadrank.operators import splits
from leadrank.operators.splits import assign_stratified_folds, add_holdout_flag


def sort_by_hash(ids, seed):
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"{row_id}:{seed}".encode()).hexdigest()
    )


def held_out(flagged_df) -> set[int]:
    return {row.id for row in flagged_df.filter("is_holdout").collect()}


@pytest.mark.parametrize(
    "n, share", [(1, Fraction(1, 5)), (5, Fraction(1)), (901, Fraction(1, 3))]
)
def test_holdout_takes_exact_fraction_in_hash_order(spark, n, share):
    flagged_df = add_holdout_flag(
        spark.range(-2, n - 2, numPartitions=3), share, seed=7
    )
    assert held_out(flagged_df) == set(
        sort_by_hash(range(-2, n - 2), 7)[: math.ceil(share * n)]
    )


def test_holdout_cutoff_search_handles_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_ROWS_TO_SORT", 1)
    monkeypatch.setattr(splits, "TICKET_BITS", 8)
    monkeypatch.setattr(splits, "BITS_PER_PASS", 3)
    flagged_df = add_holdout_flag(spark.range(5_000))
    assert held_out(flagged_df) == set(sort_by_hash(range(5_000), 42)[:1_000])


def test_folds_are_stratified_and_independent_of_partitioning(spark):
    df = spark.range(1_003).selectExpr("id", "bigint(id % 8 = 0) AS response")
    assignments = sorted(assign_stratified_folds(df).collect())
    assert assignments == sorted(assign_stratified_folds(df.repartition(13)).collect())
    assert [row.id for row in assignments] == list(range(1_003))
    for response in (0, 1):
        fold_sizes = Counter(
            row.fold for row in assignments if row.response == response
        )
        assert set(fold_sizes) == {1, 2, 3, 4, 5}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_only_short_hash_prefix_is_materialized(spark, results_of):
    materialized = results_of(splits, "materialize")
    flagged_df = add_holdout_flag(spark.range(20_000))
    assert held_out(flagged_df) == set(sort_by_hash(range(20_000), 42)[:4_000])
    assert materialized[0].drop("id").distinct().count() <= 16**3
