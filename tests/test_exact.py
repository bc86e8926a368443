import math
import random
from fractions import Fraction

import pytest

from leadrank.functions.exact import ceil_share, rounded_ratio
from leadrank.functions.values import double_literal, truncate_to_long
from leadrank.sources.scratch import create_literal_table


@pytest.mark.parametrize("places", [0, 2, 4])
def test_ratios_are_rounded_half_to_even_as_exact_fractions(spark, places):
    rng = random.Random(places)
    ties = [(odd, 2 * 10**places) for odd in range(-9, 10, 2)]
    random_pairs = [
        (rng.randrange(-(10**11), 10**11), rng.randrange(1, 10**7)) for _ in range(300)
    ]
    large_pairs = [(2**63 - 1, 2**62), (12345 * 10**14 + 1, 10**18)]
    df = create_literal_table(
        spark, ties + random_pairs + large_pairs, "a bigint, b bigint"
    )
    for a, b, rounded in df.selectExpr(
        "a", "b", rounded_ratio("a", "b", places)
    ).collect():
        assert rounded == float(round(Fraction(a, b), places))


def test_division_by_zero_returns_null(spark):
    assert spark.range(1).selectExpr(rounded_ratio("5", "id", 2)).first()[0] is None


def test_ceil_share_rounds_up(spark):
    actual = spark.range(300).selectExpr(ceil_share("id", Fraction(20, 127))).collect()
    assert [row[0] for row in actual] == [
        math.ceil(Fraction(20 * n, 127)) for n in range(300)
    ]


def test_truncate_to_long_truncates_and_returns_null_for_overflow_or_nan(spark):
    cases = {
        2.9: 2,
        -2.9: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
    }
    df = create_literal_table(spark, [(value,) for value in cases], "x double")
    assert [row[0] for row in df.select(truncate_to_long("x")).collect()] == list(
        cases.values()
    )


def test_double_literals_round_trip_exactly(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, values)).first()) == values
    )
