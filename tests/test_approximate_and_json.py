"""Approximate answers stay within their stated error; the search JSON matches the hits."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from ledgerlens import jobs


def test_branch_customers_within_error(spark, sf001):
    approx = jobs.branch_customers_approx(spark, sf001)
    txn = spark.read.parquet(f"{sf001}/fact_transaction.parquet").where("branch_key IS NOT NULL")
    exact = txn.groupBy("branch_key").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("d"))
    rows = approx.join(exact, "branch_key", "full").collect()
    assert rows
    for r in rows:
        assert r.transaction_count == r.n
        tolerance = 2 if r.d < 100 else 0.05 * r.d
        assert abs(r.approx_customers - r.d) <= tolerance, r


def test_amount_quantiles_within_rank_error(spark, sf001):
    approx = {r.transaction_type: r for r in jobs.amount_quantiles_approx(spark, sf001).collect()}
    txn = spark.read.parquet(f"{sf001}/fact_transaction.parquet").where("transaction_amount IS NOT NULL")
    kinds = txn.select(F.coalesce(F.upper(F.trim("transaction_type")), F.lit("UNKNOWN")).alias("t"), "transaction_amount")
    amounts: dict[str, list] = {}
    for r in kinds.collect():
        amounts.setdefault(r.t, []).append(r.transaction_amount)
    assert set(amounts) == set(approx)
    for kind, values in amounts.items():
        values.sort()
        n = len(values)
        assert approx[kind].amount_count == n
        for q, got in ((0.5, approx[kind].approx_median), (0.9, approx[kind].approx_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (kind, q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (kind, q)


def test_results_json_lists_the_hits_in_rank_order(spark, sf001):
    hits = jobs.search_calls(spark, sf001).orderBy("hit_rank").collect()
    doc = json.loads(jobs.search_results_json(spark, sf001).collect()[0].results_json)
    assert list(doc) == ["results"]
    assert [r["call_id"] for r in doc["results"]] == [h.call_id for h in hits]
    for r, h in zip(doc["results"], hits):
        assert set(r) == {"call_id", "score", "call_description", "rep_name"}
        assert abs(r["score"] - h.score) < 1e-9 and r["call_description"] == h.call_description


def test_calls_are_dealt_before_their_copies_are_compared(spark):
    from ledgerlens.plans.prepare import latest_staged_calls
    from tests.small_warehouse import T0, build

    # Invented calls for this test.
    calls = [{"call_id": i, "load_timestamp": T0.replace(day=d), "call_transcript": t} for i, d, t in (("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 1, None), (None, 1, "x"))]
    latest = latest_staged_calls(build(spark, stg_call_center_log=calls).stg_call_center_log)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Sort ")  # no file is sorted whole by the task that reads it
    assert {(r.call_id, r.call_transcript) for r in latest.collect()} == {("a", "new"), ("b", None), (None, "x")}
