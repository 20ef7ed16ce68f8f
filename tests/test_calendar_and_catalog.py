"""Calendar generation, declared column defaults and the SQL catalog of tables and views."""

from __future__ import annotations

import datetime as dt

from ledgerlens import schemas
from ledgerlens.plans import views
from ledgerlens.plans.calendar import CALENDAR_COLUMNS, date_dimension
from ledgerlens.plans.catalog import register_warehouse
from ledgerlens.sources.loaders import column_defaults
from ledgerlens.warehouse import Warehouse, output_dir, shared_dir


def _expected_day(d: dt.date, holidays: set[tuple[int, int]]) -> tuple:
    dow = d.isoweekday() % 7
    fiscal_year = d.year if d.month >= 4 else d.year - 1
    return (
        d.year * 10000 + d.month * 100 + d.day, d, d.year, (d.month - 1) // 3 + 1, d.month, d.strftime("%b"), d.day,
        dow, d.strftime("%a"), d.isocalendar()[1], dow in (0, 6), (d.month, d.day) in holidays, fiscal_year,
        (d.month - 4) % 12 // 3 + 1,
    )


def test_calendar_matches_day_by_day_python_dates(spark):
    start, end = dt.date(2019, 12, 25), dt.date(2026, 1, 8)
    extra = dt.date(2024, 11, 28)
    cal = date_dimension(spark, start, end, holidays=[extra])
    assert tuple(cal.columns) == CALENDAR_COLUMNS
    rows = sorted(tuple(r) for r in cal.collect())
    fixed = {(1, 1), (7, 4), (12, 25)}
    expected = []
    d = start
    while d <= end:
        row = _expected_day(d, fixed)
        if d == extra:
            row = row[:11] + (True,) + row[12:]
        expected.append(row)
        d += dt.timedelta(days=1)
    assert rows == expected


def test_calendar_fiscal_start_month_and_empty_span(spark):
    cal = date_dimension(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 1), fiscal_start_month=1, annual_holidays=())
    row = cal.first()
    assert (row.fiscal_year, row.fiscal_quarter, row.is_holiday, row.week_of_year) == (2025, 1, False, 1)
    assert date_dimension(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0


def test_column_defaults_fill_only_absent_columns(spark):
    schema = spark.createDataFrame([], schemas.TABLE_DDL["dim_customer"]).schema
    # Two made-up customers; both state an explicit NULL is_current, which must stay NULL.
    df = spark.createDataFrame(
        [(1, "C1", None), (2, "C2", None)], "customer_key bigint, customer_id string, is_current boolean"
    )
    now = dt.datetime(2025, 11, 1, 8, 30)
    out = column_defaults(df, schema, schemas.column_defaults("dim_customer"), now=now)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    rows = {r.customer_key: r for r in out.collect()}
    assert rows[1].is_current is None
    assert rows[1].effective_date == now.date() and rows[1].expiry_date == dt.date(9999, 12, 31)
    assert rows[2].created_timestamp == now and rows[2].updated_timestamp == now
    assert rows[2].first_name is None


def test_column_defaults_follow_the_clock_when_not_pinned(spark):
    schema = spark.createDataFrame([], schemas.TABLE_DDL["fact_credit_score"]).schema
    df = spark.createDataFrame([(7, 3)], "credit_score_key bigint, customer_key bigint")
    row = column_defaults(df, schema, schemas.column_defaults("fact_credit_score")).first()
    assert row.score_date is not None and row.created_timestamp is not None
    assert schemas.column_defaults("fact_transaction") == {}


def test_registered_views_answer_sql_like_the_functions(spark, sf001):
    wh = Warehouse(spark, sf001)
    names = register_warehouse(wh)
    assert "fact_transaction" in names and "branch_performance" in names
    sql = """
        WITH busy AS (SELECT branch_id, total_transactions FROM branch_performance WHERE total_transactions > 1)
        SELECT count(*) AS n, sum(total_transactions) AS t FROM busy
    """
    got = spark.sql(sql).first()
    bp = views.branch_performance(wh).where("total_transactions > 1")
    assert got.n > 0
    assert (got.n, got.t) == (bp.count(), bp.agg({"total_transactions": "sum"}).first()[0])
    assert spark.sql("SELECT count(*) FROM fact_transaction").first()[0] == wh.fact_transaction.count()


def test_written_tables_go_under_the_configured_shared_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first = output_dir(spark, "calendar")
    second = output_dir(spark, "calendar")
    assert first.startswith(f"{base.rstrip('/')}/ledgerlens/calendar/")
    assert first != second
    assert output_dir(spark, "calendar", run="daily") == output_dir(spark, "calendar", run="daily")


def test_tables_that_a_folder_lacks_are_not_registered(spark, tmp_path):
    spark.createDataFrame([], schemas.schema("dim_branch")).write.parquet(str(tmp_path / "dim_branch.parquet"))
    assert register_warehouse(Warehouse(spark, str(tmp_path))) == ["dim_branch"]
