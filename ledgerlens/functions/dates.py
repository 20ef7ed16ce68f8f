"""Date keys and calendar attributes.

Facts carry ``YYYYMMDD`` integer date keys.  Conversions here are plain Column
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month names, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Three-letter English day names, Sunday first (day 0).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def key_to_date(key: Column) -> Column:
    """The date a ``YYYYMMDD`` key encodes; NULL when it is not a real calendar date.

    Pure integer arithmetic (a validity test, then the days-from-civil formula),
    so it stays in generated code and is far cheaper than formatting and parsing
    text for every row.
    """
    y = _div(key, 10000)
    m = _div(key, 100) % 100
    d = key % 100
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    valid = (key >= 10000101) & (key <= 99991231) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= month_days)
    yy = y - F.when(m <= 2, 1).otherwise(0)
    era = _div(yy, 400)
    yoe = yy - era * 400
    shifted_month = F.when(m > 2, m - 3).otherwise(m + 9)
    doy = _div(153 * shifted_month + 2, 5) + d - 1
    doe = yoe * 365 + _div(yoe, 4) - _div(yoe, 100) + doy
    days = era * 146097 + doe - 719468
    return F.when(valid, F.date_from_unix_date(days.cast("int")))


def date_to_key(date: Column) -> Column:
    """The ``YYYYMMDD`` key of a date, as bigint."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")


def month_name(month: Column) -> Column:
    """Three-letter English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def day_name(dow0: Column) -> Column:
    """Three-letter English name of a weekday numbered 0 (Sunday) to 6."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow0.cast("int") + 1)


def weekday0(date: Column) -> Column:
    """Weekday number with Sunday 0 and Saturday 6."""
    return F.dayofweek(date) - 1


def fiscal_year(date: Column, start_month: int = 4) -> Column:
    """Fiscal year named for the calendar year in which it starts."""
    return F.when(F.month(date) >= start_month, F.year(date)).otherwise(F.year(date) - 1).cast("int")


def fiscal_quarter(date: Column, start_month: int = 4) -> Column:
    """Fiscal quarter 1-4, counted from the fiscal year's start month."""
    return (F.floor(F.pmod(F.month(date) - start_month, F.lit(12)) / 3) + 1).cast("int")
