"""Published view tables: their control report, and that failed runs publish nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import marts, reference_sql
from ledgerlens.plans.catalog import VIEWS
from ledgerlens.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of_duck, rows_of_spark


def test_report_states_rows_and_totals_of_every_view(spark, sf001, duck001, tmp_path):
    out = str(tmp_path)
    report = {r.view_name: r[1:] for r in marts.publish_marts(Warehouse(spark, sf001), out).collect()}
    assert set(report) == set(VIEWS)
    for name, column in marts.CONTROL_COLUMNS.items():
        if sql := reference_sql(name):
            total = f"sum({column})" if column else "NULL"
            assert report[name] == duck001.execute(f"SELECT count(*), {total} FROM ({sql})").fetchone(), name
    tables = marts.current_marts(spark, out)
    assert_same_rows(rows_of_spark(tables["regional_analysis"]), rows_of_duck(duck001, reference_sql("regional_analysis")))


def test_totals_that_differ_publish_nothing(spark, sf001, tmp_path, monkeypatch):
    out, wh = str(tmp_path), Warehouse(spark, sf001)
    assert marts.current_marts(spark, out) == {}

    def short(warehouse):
        return VIEWS["branch_performance"](warehouse).limit(3)

    views = dict(VIEWS)
    monkeypatch.setattr(marts, "VIEWS", {**views, "branch_performance": short})
    with pytest.raises(marts.ControlError):
        marts.publish_marts(wh, out)
    assert marts.current_marts(spark, out) == {}
    monkeypatch.setattr(marts, "VIEWS", views)
    marts.publish_marts(wh, out)
    before = {n: rows_of_spark(t) for n, t in marts.current_marts(spark, out).items()}
    monkeypatch.setattr(marts, "VIEWS", {**views, "regional_analysis": lambda w: views["regional_analysis"](w).where(F.lit(False))})
    with pytest.raises(marts.ControlError):
        marts.publish_marts(wh, out)
    monkeypatch.setattr(marts, "VIEWS", views)
    for name, table in marts.current_marts(spark, out).items():
        assert_same_rows(rows_of_spark(table), before[name])
