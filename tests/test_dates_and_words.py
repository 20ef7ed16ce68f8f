"""Dates of metric queries and reports, words with special lower-case forms, and incomplete deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import tokens
from ledgerlens.plans import metrics, scenarios
from ledgerlens.sources.loaders import read_delivered
from tests.small_warehouse import build


def test_credit_scores_by_month(spark):
    scores = [(1, dt.date(2025, 1, 5), 600), (2, dt.date(2025, 1, 31), 700), (3, dt.date(2025, 2, 1), 500)]
    wh = build(spark, fact_credit_score=[{"credit_score_key": k, "customer_key": 1, "score_date": d, "credit_score": s} for k, d, s in scores])
    rows = metrics.metric_query(wh, {"mean": "avg(credit score)"}, by=["month"]).collect()
    assert {r["month"]: float(r["mean"]) for r in rows} == {202501: 650.0, 202502: 500.0}


def test_an_invalid_date_key_does_not_hide_the_last_date(spark):
    keys = [20250110, 20250301, 20259999]
    wh = build(spark, fact_transaction=[
        {"transaction_key": i, "customer_key": 1, "transaction_amount": 10, "transaction_date_key": k, "anomaly_flag": True} for i, k in enumerate(keys)
    ])
    assert scenarios.fraud_candidates(wh).first()["last_flagged_date"] == dt.date(2025, 3, 1)
    value = scenarios.customer_lifetime_value(wh).first()
    assert (value["first_date"], value["last_date"]) == (dt.date(2025, 1, 10), dt.date(2025, 3, 1))


def test_words_are_split_before_they_are_lower_cased(spark):
    found = spark.createDataFrame([("İZMİR card-2, OK",), (None,)], "t string").select(tokens(F.col("t")).alias("t")).collect()
    assert [len(r["t"]) for r in found] == [4, 0]
    assert found[0]["t"][1:] == ["card", "2", "ok"]


def test_a_delivery_without_a_declared_column_is_refused(spark, tmp_path):
    spark.range(1).select(F.col("id").alias("branch_key")).write.parquet(f"{tmp_path}/dim_branch.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_delivered(spark, str(tmp_path), "dim_branch")
