"""The warehouse calendar: one row per day with its reporting attributes.

Calendar attributes follow the warehouse conventions: weekdays numbered from
Sunday (0) to Saturday (6), three-letter day and month names, ISO weeks, a fiscal
year named for the calendar year in which it starts, and holidays supplied by the
caller (specific dates, or month-and-day pairs that recur every year).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    date_to_key,
    day_name,
    fiscal_quarter,
    fiscal_year,
    key_to_date,
    month_name,
    weekday0,
)
from ledgerlens.warehouse import Warehouse

# Fixed-date holidays the bank closes for every year, as (month, day):
# New Year's Day, Independence Day, Christmas Day.
FIXED_HOLIDAYS: tuple[tuple[int, int], ...] = ((1, 1), (7, 4), (12, 25))

CALENDAR_COLUMNS = (
    "date_key", "date_value", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name",
    "week_of_year", "is_weekend", "is_holiday", "fiscal_year", "fiscal_quarter",
)


def _holiday(date: Column, holidays: Iterable[dt.date], annual_holidays: Iterable[tuple[int, int]]) -> Column:
    month_days = [m * 100 + d for m, d in annual_holidays]
    dates = list(holidays)
    test = F.lit(False)
    if month_days:
        test = test | (F.month(date) * 100 + F.dayofmonth(date)).isin(month_days)
    if dates:
        test = test | date.isin(dates)
    return test


def calendar_attributes(
    dates: DataFrame,
    date_col: str = "date_value",
    fiscal_start_month: int = 4,
    holidays: Iterable[dt.date] = (),
    annual_holidays: Iterable[tuple[int, int]] = (),
) -> DataFrame:
    """The calendar row of every date in ``dates[date_col]`` (a date column)."""
    d = F.col(date_col)
    dow = weekday0(d)
    return dates.select(
        date_to_key(d).alias("date_key"),
        d.alias("date_value"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        month_name(F.month(d)).alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dow.cast("bigint").alias("day_of_week"),
        day_name(dow).alias("day_name"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        _holiday(d, holidays, annual_holidays).alias("is_holiday"),
        fiscal_year(d, fiscal_start_month).cast("bigint").alias("fiscal_year"),
        fiscal_quarter(d, fiscal_start_month).cast("bigint").alias("fiscal_quarter"),
    )


def date_dimension(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    fiscal_start_month: int = 4,
    holidays: Iterable[dt.date] = (),
    annual_holidays: Iterable[tuple[int, int]] = FIXED_HOLIDAYS,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel by ``spark.range``."""
    days = (end - start).days + 1
    dates = spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_value"))
    return calendar_attributes(dates, "date_value", fiscal_start_month, holidays, annual_holidays)


def _key_span(df: DataFrame, key_col: str) -> DataFrame:
    day = key_to_date(F.col(key_col))
    return df.select(day.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def calendar_for_facts(
    wh: Warehouse,
    fiscal_start_month: int = 4,
    holidays: Iterable[dt.date] = (),
    annual_holidays: Iterable[tuple[int, int]] = FIXED_HOLIDAYS,
) -> DataFrame:
    """The calendar covering every real date that a fact is keyed on.

    The span is the earliest to the latest valid date key over transactions,
    card snapshots, service interactions and credit-score dates; keys that are
    not real dates are ignored.  Each fact contributes a one-row minimum and
    maximum (partial aggregation on every task), and the days of the span are
    then generated: the calendar grows with the years covered, not with the facts.
    """
    spans = (
        _key_span(wh.fact_transaction, "transaction_date_key")
        .unionByName(_key_span(wh.fact_credit_card, "snapshot_date_key"))
        .unionByName(_key_span(wh.fact_csr_interaction, "interaction_date_key"))
        .unionByName(wh.fact_credit_score.agg(F.min("score_date").alias("lo"), F.max("score_date").alias("hi")))
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    dates = spans.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_value")
    )
    return calendar_attributes(dates, "date_value", fiscal_start_month, holidays, annual_holidays)
