"""Order-independent aggregation of dollar amounts.

Floating-point sums vary slightly with partitioning, which reorders ties and changes how half cents round.
Each amount is therefore split into whole hundredths of a cent, which doubles sum exactly up to 900 billion dollars,
and a remainder, which is zero for typical amounts. Unlike a decimal sum, this neither overflows nor truncates.
All functions treat NaN and infinite amounts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from claimloom.functions.values import finite_or_null

HALF_CENT = 0.005
_UNITS_PER_DOLLAR = 10_000
_MAX_SPLIT_AMOUNT = 1e11


def _split_amount(amount: Column | str) -> tuple[Column, Column]:
    amount = finite_or_null(amount)
    units = F.when(
        F.abs(amount) < _MAX_SPLIT_AMOUNT, F.rint(amount * _UNITS_PER_DOLLAR)
    ).otherwise(0.0)
    return units, amount - units / _UNITS_PER_DOLLAR


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the amounts in a group or window, returning null if there are none."""
    units, remainder = (F.sum(part) for part in _split_amount(amount))
    if over is not None:
        units = units.over(over)
        remainder = remainder.over(over)
    return units / _UNITS_PER_DOLLAR + remainder


def money_total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum like ``money_sum``, but return 0 if there are no amounts."""
    return F.coalesce(money_sum(amount, over), F.lit(0.0))


def money_mean(amount: Column | str) -> Column:
    """Average the amounts in a group, returning null if there are none."""
    units, remainder = _split_amount(amount)
    return F.try_divide(F.sum(units), F.count(remainder)) / _UNITS_PER_DOLLAR + F.avg(
        remainder
    )


def money_difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, which is exact for typical amounts."""
    left_units, left_remainder = _split_amount(left)
    right_units, right_remainder = _split_amount(right)
    return (left_units - right_units) / _UNITS_PER_DOLLAR + (
        left_remainder - right_remainder
    )


def money_text(amount: Column | str) -> Column:
    """Format an amount with two decimal places and no exponent or thousands separators.

    Rounds half away from zero. Null becomes an empty string.
    """
    rounded = F.round(finite_or_null(amount), 2)
    return F.when(rounded.isNull(), "").otherwise(F.format_string("%.2f", rounded))
