"""Column expressions for ratios, percentages and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero, returning null when the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or 0 when the denominator is 0."""
    return F.zeroifnull(F.try_divide(_column(numerator) * 100.0, denominator))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio of two counts rounded half up, or 0 when the denominator is 0.

    Rounding uses integer arithmetic because a double can fall just below an exact half.
    """
    factor = 10**decimals
    denominator = _column(denominator)
    return F.zeroifnull(
        integer_divide(_column(numerator) * (2 * factor) + denominator, denominator * 2)
        / factor
    )


def rounded_percent(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    return rounded_ratio(_column(numerator) * 100, denominator, decimals)


def sum_money(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, or 0 when there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def total(count: Column | str) -> Column:
    """Aggregate counts into a sum, or 0 when there are none."""
    return F.zeroifnull(F.sum(count))
