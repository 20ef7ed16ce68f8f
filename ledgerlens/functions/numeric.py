"""Exact decimal arithmetic and the report formats for money and shares.

Spark's ``avg`` of a two-place decimal keeps only six places, and decimal
division narrows its scale when precision runs out, so averages and ratios are
computed here as a quotient at eighteen places and then rounded half up (away
from zero) to the scale a report asks for.  Eighteen places make that rounding
exact whenever the divisor, in its smallest unit, is below 10**10 (ten billion
rows, or a hundred million in money units): the true quotient then cannot lie
within 10**-10 of a rounding boundary without landing on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_half_up(num: Column, den: Column, scale: int, den_scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``scale`` places, as ``decimal(38, scale)``.

    ``den`` is an integer, or a decimal with ``den_scale`` places.  A zero or NULL
    divisor gives NULL instead of an error.
    """
    factor = F.lit(10**den_scale)
    n = (num * factor).cast("decimal(38,18)") if den_scale else num.cast("decimal(38,18)")
    d = (den * factor).cast("decimal(20,0)") if den_scale else den.cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal(38,{scale})")


def mean_half_up(total: Column, count: Column, scale: int) -> Column:
    """The mean ``total / count`` rounded half up; NULL when ``count`` is 0."""
    return divide_half_up(total, count, scale)


def percent_half_up(part: Column, whole: Column, scale: int) -> Column:
    """``part / whole * 100`` rounded half up to ``scale`` places; NULL when ``whole`` is 0."""
    return divide_half_up(part.cast("decimal(38,0)") * F.lit(100), whole, scale)


def percent_text(part: Column, whole: Column, scale: int = 1) -> Column:
    """A share as text with one decimal and a percent sign: 1 of 16 gives ``6.3%``."""
    return F.concat(percent_half_up(part, whole, scale).cast("string"), F.lit("%"))


def money_text(amount: Column) -> Column:
    """``$`` then the amount with two decimals and no grouping; a minus sign follows ``$``."""
    return F.concat(F.lit("$"), F.round(amount.cast("decimal(38,2)"), 2).cast("decimal(38,2)").cast("string"))


def money_grouped_text(amount: Column) -> Column:
    """``$1,234.50``: comma thousands and two decimals; a minus sign follows ``$``."""
    rounded = F.round(amount.cast("decimal(38,2)"), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))


def sum_or_zero(col: Column) -> Column:
    """Sum in which NULL values count as zero; 0 for an empty group."""
    return F.coalesce(F.sum(col), F.lit(0))
