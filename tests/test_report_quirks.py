"""Hand-written cases for the documented behaviour of the views and reports.

All names, keys and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import views
from tests.small_warehouse import build

D = dt.date


def _cust(key, cid, first="Ann", last="Lee", current=True, banker=None, age=40):
    return dict(customer_key=key, customer_id=cid, first_name=first, last_name=last, age=age, is_current=current,
                private_banker_key=banker, address="1 Road", contact_number="0", email="x@example.test",
                effective_date=D(2020, 1, 1), expiry_date=D(9999, 12, 31))


def _txn(key, cust, acct, day, amount, kind="DEPOSIT", branch=1, balance=None, flag=False):
    return dict(transaction_key=key, transaction_id=f"T{key}", customer_key=cust, account_key=acct, branch_key=branch,
                transaction_date_key=day, transaction_amount=amount, account_balance_after_transaction=balance,
                transaction_type=kind, anomaly_flag=flag)


def test_two_customer_versions_repeat_the_bank_row_and_one_card_row_per_customer(spark):
    wh = build(
        spark,
        dim_customer=[_cust(1, "C1", current=False), _cust(2, "C1")],
        dim_account=[dict(account_key=10, customer_id="C1", customer_key=1, account_type="Checking",
                          date_of_account_opening=D(2020, 1, 1), effective_date=D(2020, 1, 1), expiry_date=D(9999, 12, 31))],
        fact_transaction=[_txn(1, 1, 10, 20250101, 5, balance=100), _txn(2, 1, 10, 20250102, 5, balance=120)],
        fact_credit_card=[dict(card_snapshot_key=1, card_id="A", customer_key=1, product_key=1, snapshot_date_key=20250131,
                               credit_card_balance=40, credit_limit=100),
                          dict(card_snapshot_key=2, card_id="B", customer_key=1, product_key=1, snapshot_date_key=20250131,
                               credit_card_balance=70, credit_limit=100)],
    )
    rows = views.account_balance(wh).collect()
    bank = [r for r in rows if r.account_category == "BANK_ACCOUNT"]
    card = [r for r in rows if r.account_category == "CREDIT_CARD"]
    assert sorted(r.customer_key for r in bank) == [1, 2] and {r.balance_amount for r in bank} == {Decimal("120.00")}
    assert len(card) == 1 and card[0].balance_amount == Decimal("70.00")


def test_null_amount_averages_differ_between_branch_and_customer_views(spark):
    wh = build(
        spark,
        dim_customer=[_cust(1, "C1")],
        dim_branch=[dict(branch_key=1, branch_id="BR1", branch_name="B", branch_type="Digital"),
                    dict(branch_key=2, branch_id="BR2", branch_name="Idle", branch_type="ATM Only")],
        fact_transaction=[_txn(1, 1, 10, 20250101, 10), _txn(2, 1, 10, 20250101, None)],
    )
    branch = views.branch_performance(wh).collect()
    assert [r.branch_id for r in branch] == ["BR1"]
    assert branch[0].avg_transaction_amount == Decimal("10.00000000")
    summary = views.customer_transaction_summary(wh).collect()[0]
    assert summary.avg_transaction_amount == Decimal("5.00000000") and summary.total_transactions == 2


def test_non_positive_or_missing_limits_give_no_ratio(spark):
    wh = build(spark, fact_credit_card=[
        dict(card_snapshot_key=i, card_id="A", customer_key=1, product_key=1, snapshot_date_key=20250131,
             credit_card_balance=50, credit_limit=lim) for i, lim in enumerate([0, -5, None, 100])
    ])
    ratios = sorted((r.credit_utilization_ratio for r in views.credit_card_metrics(wh).collect()), key=str)
    assert ratios[:3] == [None, None, None] or ratios.count(None) == 3
    assert Decimal("0.50000000") in ratios
