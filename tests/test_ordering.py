import random
from itertools import accumulate

import pytest

from leadrank.operators import calling
from leadrank.operators.calling import calling_order
from leadrank.operators.ordering import Ordering
from leadrank.sources import scratch
from leadrank.sources.scratch import create_literal_table

_rng = random.Random(3)
# Skewed data: one group contains most rows, and most of those have tied scores.
ROWS = [
    (
        _rng.choice(["big", "big", "big", "it's ${small}", None]),
        row_id,
        _rng.choice([0.0, -0.0, 0.0, None, _rng.random()]),
        _rng.choice([0, 0, 1, 3]),
    )
    for row_id in _rng.sample(range(-3_000, 3_000), 4_000)
]


def reference_ordering() -> dict:
    """Map each ID to its expected (position, cumulative weight, group size)."""
    expected = {}
    for group in {row[0] for row in ROWS}:
        group_rows = [row for row in ROWS if row[0] == group]
        group_rows.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
        running_sums = accumulate(row[3] for row in group_rows)
        for position, (row, running_sum) in enumerate(
            zip(group_rows, running_sums), start=1
        ):
            expected[row[1]] = position, running_sum, len(group_rows)
    return expected


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def ordered(spark, request, monkeypatch, unmerged_partitions) -> Ordering:
    if not request.param:
        monkeypatch.setattr(scratch, "SMALL_TABLE_ROWS", 2)
    df = create_literal_table(
        spark, ROWS, "team string, id bigint, score double, weight bigint"
    )
    return Ordering(df, calling_order(), ["team"], {"load": "weight"})


def test_positions_and_running_sums_match_reference_sort(ordered):
    actual = ordered.running().collect()
    assert {
        row.id: (row.position, row.load, row.total_rows) for row in actual
    } == reference_ordering()
    numbered = (
        ordered.numbered(half="total_rows div 2")
        .select("id", "position", "half")
        .collect()
    )
    assert sorted(numbered) == sorted(
        (row.id, row.position, row.total_rows // 2) for row in actual
    )
    assert len(actual) == len(ROWS)


def test_reaching_returns_first_row_meeting_each_target(ordered):
    targets = "transform(array(0, 1, 2, 300, total_load, total_load + 1), t -> struct(t AS target))"
    actual = ordered.reaching("load", targets).collect()
    expected = reference_ordering()
    assert len(actual) == 3 * 4
    for row in actual:
        group_rows = [expected[other[1]] for other in ROWS if other[0] == row.team]
        assert row.position == min(
            position
            for position, running_sum, _ in group_rows
            if running_sum >= row.target
        )


def test_skewed_group_with_tied_scores_is_spread_across_partitions(
    spark, unmerged_partitions
):
    df = spark.range(80_000).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS team", "1D AS score"
    )
    partition_sizes = (
        Ordering(df, calling_order(), ["team"]).rows.groupBy("_slice").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 80_000 / 6


def test_top_calls_match_prefix_of_full_ranking(spark):
    df = create_literal_table(
        spark, ROWS, "team string, id bigint, score double, weight bigint"
    )
    ranked = calling.with_ranking(df).orderBy("ranking").collect()
    for n_calls in (30, 1_000):
        assert (
            calling.select_top_calls(df.repartition(7), n_calls).collect()
            == ranked[:n_calls]
        )
