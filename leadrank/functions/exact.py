"""Exact rounding of integer ratios, without floating-point intermediates.

A double cannot represent a value like 0.12345 exactly, so rounding a floating-point ratio would
break ties arbitrarily. These helpers use 38-digit integers, wide enough for counts of row pairs.
Arguments and results are SQL expressions.
"""

from __future__ import annotations

from fractions import Fraction


def widen_integer(value: str) -> str:
    """Return SQL that widens an integer so that sums and products of counts do not overflow."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def ceil_share(count: str, share: Fraction) -> str:
    """Return SQL for ``ceil(count * share)`` using integer arithmetic."""
    return f"((({count}) * {share.numerator} + {share.denominator - 1}) div {share.denominator})"


def rounded_ratio(numerator: str, denominator: str, scale: int = 0) -> str:
    """Return SQL for the ratio rounded half to even: a bigint if ``scale`` is 0, else a double.

    The denominator must be non-negative; a zero denominator yields null.
    """
    divisor = widen_integer(f"nullif({denominator}, 0)")
    dividend = f"(abs({widen_integer(numerator)}) * {2 * 10**scale} + {divisor})"
    half_up = f"{dividend} div (2 * {divisor})"
    tie_correction = f"int({dividend} % (4 * {divisor}) = 2 * {divisor})"
    unscaled_value = f"if(({numerator}) < 0, -1, 1) * ({half_up} - {tie_correction})"
    return f"({unscaled_value} / {10**scale})" if scale else f"({unscaled_value})"
