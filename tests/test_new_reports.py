"""Reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import customers, lending, metrics, network, scenarios
from tests.small_warehouse import build

D = Decimal


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _visits(*pairs):
    return [{"transaction_key": i, "branch_key": b, "customer_key": c, "transaction_date_key": 20250101} for i, (b, c) in enumerate(pairs)]


def test_branches_of_a_city_share_customers(spark):
    branches = [{"branch_key": k, "geography_key": g} for k, g in ((1, 7), (2, 7), (3, 7), (4, 8), (5, None), (6, None))]
    shared = [(b, c) for c in (10, 11) for b in (1, 2, 3)]  # two customers of all three
    wh = build(spark, dim_branch=branches, fact_transaction=_visits(*shared, (1, 10), (1, 12), (2, 12), (1, 13), (4, 10), (5, 10), (6, 10), (None, 10), (99, 10)))
    assert _rows(network.branch_overlap(wh), "branch_key", "other_branch_key") == [(1, 2, 4, 3, 3, 1.0), (1, 3, 4, 2, 2, 1.0), (2, 3, 3, 2, 2, 1.0)]


def test_calls_repeated_within_seven_days(spark):
    start = dt.datetime(2025, 10, 1, 12)

    def call(key, customer, hours, issue="Card lost ", csr=1):
        return {"csr_interaction_key": key, "customer_key": customer, "csr_key": csr, "call_description": issue, "call_datetime": start + dt.timedelta(hours=hours)}

    calls = [
        call(1, 1, 0), call(2, 1, 0), call(3, 1, 168, "card lost", 2),  # both first calls repeated after exactly seven days
        call(4, 2, 0), call(5, 2, 169), call(6, 2, 1, "fee"), call(7, 3, 0, None), call(8, 3, 1, None),  # none repeated
        call(9, 4, 13 * 24), call(10, 4, 24 * 24 - 1, csr=9), call(11, 5, 23 * 24), call(12, 5, 24 * 24),  # calls after October 24 aren't judged
    ]
    wh = build(spark, fact_csr_interaction=calls, dim_csr=[{"csr_key": 1, "csr_id": "A"}, {"csr_key": 2, "csr_id": "A"}])
    assert _rows(customers.first_contact_resolution(wh), "csr_id") == [("A", 8, 3, 62.5)]


def test_repayments_by_month(spark):
    def loan(key, approved, amount, rate, term, status=" approved"):
        return {"loan_key": key, "approval_date_key": approved, "loan_amount": amount, "interest_rate": rate, "loan_term_months": term, "loan_status": status}

    # 1,000 at 0.1 percent a month over two months: instalments of 500.75, of which 1.00 and 0.50 are interest.
    loans = [loan(1, 20251031, 1000, 1.2, 2), loan(2, 20250915, 300, 0, 3), loan(3, 20251001, 9, 1, 2, "Rejected"), loan(4, 20240101, 9, 1, 2), loan(5, None, 9, 1, 2)]
    found = _rows(lending.loan_repayment_forecast(build(spark, fact_loan=loans)), "due_month")
    assert found == [(202511, 2, 599.75, 1.0, 600.25), (202512, 2, 600.25, 0.5, 0.0)]


def test_profiles_cover_all_versions(spark):
    versions = [(1, "A", False), (2, "A", True), (3, "B", True), (4, "C", False)]
    wh = build(
        spark,
        dim_customer=[{"customer_key": k, "customer_id": i, "is_current": c} for k, i, c in versions],
        dim_account=[{"account_key": 10, "customer_key": 1, "is_current": True}, {"account_key": 11, "customer_key": 2, "is_current": None}],
        fact_transaction=[
            {"transaction_key": k, "account_key": a, "customer_key": c, "transaction_date_key": d, "account_balance_after_transaction": b}
            for k, a, c, d, b in ((1, 10, 1, 20241031, 5), (2, 10, 2, 20241101, 7), (2, 10, 2, 20241101, 7), (3, 11, 4, 20251101, 20))
        ],
        fact_credit_card=[
            {"card_snapshot_key": k, "card_id": "X", "customer_key": c, "snapshot_date_key": d, "credit_card_balance": b}
            for k, c, d, b in ((1, 1, 20250131, 100), (2, 2, 20250228, 40), (3, 2, 20250228, 50))
        ],
        fact_loan=[{"loan_key": 1, "customer_key": 1, "loan_amount": 30, "loan_status": " APPROVED"}, {"loan_key": 2, "customer_key": 2, "loan_amount": 9, "loan_status": "Closed"}],
        fact_credit_score=[
            {"credit_score_key": k, "customer_key": c, "score_date": dt.date(2025, m, 1), "credit_score": s} for k, c, m, s in ((1, 2, 5, 600), (2, 1, 5, 650), (3, 1, 11, 700))
        ],
        fact_csr_interaction=[{"csr_interaction_key": 1, "customer_key": 2, "interaction_date_key": 20251031}],
        fact_feedback=[{"feedback_key": 1, "customer_key": 1, "resolution_status": "pending "}, {"feedback_key": 2, "customer_key": 1, "resolution_status": None}],
    )
    assert _rows(customers.customer_360(wh), "customer_id") == [("A", 1, D("27.00"), D("50.00"), D("30.00"), 650, 1, 1, 1), ("B", 0, D("0.00"), D("0.00"), D("0.00"), None, 0, 0, 0)]


def test_balances_stand_until_the_next_transaction(spark):
    moves = ((1, 1, 20241130, 10), (2, 1, 20241130, 12), (3, 1, 20250201, None), (4, 2, 20250115, 5), (5, 9, 20250301, 1))
    wh = build(
        spark,
        dim_account=[{"account_key": 1, "account_type": " savings"}, {"account_key": 2, "account_type": "SAVINGS"}],
        fact_transaction=[{"transaction_key": k, "account_key": a, "transaction_date_key": d, "account_balance_after_transaction": b} for k, a, d, b in moves],
    )
    assert _rows(customers.deposit_balance_history(wh), "account_type", "balance_month") == [
        (202503, None, 1, D("1.00")),
        (202411, "SAVINGS", 1, D("12.00")),
        (202412, "SAVINGS", 1, D("12.00")),
        (202501, "SAVINGS", 2, D("17.00")),
        (202502, "SAVINGS", 2, D("5.00")),
        (202503, "SAVINGS", 2, D("5.00")),
    ]


def _bankers(spark, **tables):
    return build(
        spark,
        dim_private_banker=[{"private_banker_key": 5, "specialization": "Estates"}],
        dim_customer=[{"customer_key": 1, "customer_id": "A", "private_banker_key": 5}, {"customer_key": 2, "customer_id": "A", "private_banker_key": 5}, {"customer_key": 3, "customer_id": "B"}],
        **tables,
    )


def test_views_of_the_metric_model_count_each_row_once(spark):
    wh = _bankers(
        spark,
        dim_account=[{"account_key": 10, "customer_key": 1, "customer_id": "A"}, {"account_key": 11, "customer_key": 3, "customer_id": "B"}],
        fact_transaction=[{"transaction_key": k, "account_key": a, "transaction_date_key": 20250101, "account_balance_after_transaction": b} for k, a, b in ((1, 10, 7), (2, 11, None))],
        fact_credit_card=[{"card_snapshot_key": k, "customer_key": 2, "credit_limit": 10, "credit_card_balance": b} for k, b in ((1, 5), (2, 10), (3, None))],
    )
    assert _rows(metrics.metric_query_views(wh), "private_banker_key") == [(None, 1, None, 0, None), (5, 1, D("7.00"), 3, 0.75)]


def test_loans_and_scores_match_on_missing_months(spark):
    wh = _bankers(
        spark,
        fact_loan=[{"loan_key": 1, "customer_key": 3, "loan_amount": 9}, {"loan_key": 2, "customer_key": 1, "loan_amount": 4, "approval_date_key": 20250105}],
        fact_credit_score=[{"credit_score_key": 1, "customer_key": 3, "credit_score": 700}, {"credit_score_key": 2, "customer_key": 77, "credit_score": None}],
    )
    assert _rows(metrics.metric_query_lending(wh), "month") == [(None, None, 1, D("9.00"), 1, 700.0), (202501, "Estates", 1, D("4.00"), 0, None)]


def test_names_mean_the_nearest_field():
    assert metrics.resolve("specialization", "fact_csr_interaction").table == "dim_csr"
    assert metrics.resolve("specialization", "fact_loan").table == "dim_private_banker"
    with pytest.raises(metrics.ModelError):
        metrics.resolve("specialization")


def test_high_value_customers_and_feedback(spark):
    wh = build(
        spark,
        dim_customer=[{"customer_key": k, "customer_id": i, "first_name": "F", "last_name": i, "is_current": True} for k, i in ((1, "A"), (2, "B"))],
        dim_account=[{"account_key": k, "customer_key": k, "customer_id": i, "is_current": True} for k, i in ((1, "A"), (2, "B"))],
        fact_transaction=[{"transaction_key": k, "account_key": k, "customer_key": k, "transaction_date_key": 20250101, "account_balance_after_transaction": b} for k, b in ((1, 100), (2, 90))],
        fact_credit_card=[{"card_snapshot_key": 1, "card_id": "X", "customer_key": 1, "snapshot_date_key": 20250131, "credit_card_balance": 30}],
        fact_feedback=[
            {"feedback_key": k, "feedback_type": t, "resolution_status": s, "resolution_days": d}
            for k, t, s, d in ((1, "praise", "Resolved", 2), (2, "Praise", "Resolved", 5), (3, "Praise", "Resolved", None), (4, None, "Pending", None))
        ],
    )
    assert _rows(scenarios.high_value_customers(wh), "value_rank") == [
        (2, "B", D("90.00"), D("0.00"), D("90.00"), 1),
        (1, "A", D("100.00"), D("30.00"), D("70.00"), 2),
    ]
    assert _rows(scenarios.feedback_resolution(wh), "feedback_count") == [
        (None, "Pending", 1, 0, None, None, None),
        ("Praise", "Resolved", 3, 2, D("3.50"), 2, 5),
    ]
