"""Customers as one identity each: profiles over all their versions, and their calls.

The customer dimension holds several versions of a customer, and facts refer to any of
them.  Measures are first reduced to one row per version key, where Spark combines them
before the shuffle, and only then folded into the customer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.latest import latest_as_of, latest_per_key
from ledgerlens.plans.views import latest_account_balances
from ledgerlens.warehouse import Warehouse


def _status(col: str, value: str) -> Column:
    return F.lower(F.trim(col)) == value


def customer_360(wh: Warehouse, as_of: dt.date = dt.date(2025, 10, 31)) -> DataFrame:
    """One profile per current customer, over everything that belongs to any of its versions.

    Accounts and their latest balances, the latest balance of every card, approved loans, the
    latest credit score up to ``as_of``, transactions and calls of the twelve months before it,
    and feedback still pending.  Missing sums and counts are 0, a missing score is NULL.
    """
    year_before = as_of.replace(year=as_of.year - 1, day=1)
    first = (year_before.replace(day=28) + dt.timedelta(days=4)).replace(day=1)  # the month after
    recent = (int(first.strftime("%Y%m%d")), int(as_of.strftime("%Y%m%d")))

    def per_key(rows: DataFrame, name: str, value: Column) -> DataFrame:
        return rows.groupBy("customer_key").agg(value.alias(name))

    owners = wh.dim_account.select("account_key", "customer_key")
    cards = latest_per_key(wh.fact_credit_card, ["card_id"], ["snapshot_date_key", "card_snapshot_key"], ["customer_key", "credit_card_balance"])
    reading = latest_as_of(wh.fact_credit_score, "customer_key", "score_date", F.lit(as_of), "credit_score_key", ["credit_score"])
    measures = [
        per_key(wh.dim_account.where("is_current"), "account_count", F.count(F.lit(1))),
        per_key(latest_account_balances(wh).join(owners, "account_key"), "bank_balance", F.sum("account_balance_after_transaction")),
        per_key(cards, "card_balance", F.sum("credit_card_balance")),
        per_key(wh.fact_loan.where(_status("loan_status", "approved")), "loan_amount", F.sum("loan_amount")),
        reading.select("customer_key", F.struct("score_date", "credit_score_key", "credit_score").alias("_reading")),
        per_key(wh.fact_transaction.where(F.col("transaction_date_key").between(*recent)), "transactions", F.count_distinct("transaction_key")),
        per_key(wh.fact_csr_interaction.where(F.col("interaction_date_key").between(*recent)), "calls", F.count(F.lit(1))),
        per_key(wh.fact_feedback.where(_status("resolution_status", "pending")), "open_feedback", F.count(F.lit(1))),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    versions = wh.dim_customer.select("customer_key", "customer_id", "is_current")
    sums = {"account_count": "bigint", "bank_balance": "decimal(38,2)", "card_balance": "decimal(38,2)", "loan_amount": "decimal(38,2)"}
    sums |= {"transactions": "bigint", "calls": "bigint", "open_feedback": "bigint"}
    folded = (
        versions.join(stacked, "customer_key", "left")
        .groupBy("customer_id")
        .agg(F.max("is_current").alias("_current"), F.max("_reading").alias("_reading"), *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in sums.items()])
    )
    score = F.col("_reading.credit_score").alias("credit_score")
    return folded.where("_current").select(
        "customer_id", "account_count", "bank_balance", "card_balance", "loan_amount", score, "transactions", "calls", "open_feedback"
    )


def first_contact_resolution(wh: Warehouse, last_day: dt.date = dt.date(2025, 10, 24), days: int = 7) -> DataFrame:
    """Per representative, the share of calls that the customer did not have to repeat.

    A call is repeated if the customer calls about the same issue again, later than this
    call but within ``days``.  Calls after ``last_day`` aren't judged, but can repeat earlier ones.

    Time is cut into stretches of ``days``.  A call can only be repeated in its own stretch
    or the next, so every call also stands at the end of the stretch before, and a customer
    with very many calls is spread over as many groups as there are stretches.
    """
    span = days * 86_400_000_000
    issue = F.lower(F.trim("call_description"))
    calls = wh.fact_csr_interaction.where("call_description is not null").select(
        "customer_key", issue.alias("issue"), "csr_key", "call_datetime", F.unix_micros(F.col("call_datetime").cast("timestamp")).alias("_at")
    )
    stretch = F.floor(F.col("_at") / span)
    placed = calls.withColumn("_own", stretch).withColumn("_stretch", F.explode(F.array(stretch, stretch - 1)))
    # In falling order of time, all strictly later calls of the group come before a call.
    later = Window.partitionBy("customer_key", "issue", "_stretch").orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    after = placed.withColumn("_next", F.min("_at").over(later)).where("_own = _stretch")
    judged = after.where(F.col("call_datetime") < F.lit(last_day + dt.timedelta(days=1)))
    repeated = F.coalesce(F.col("_next") - F.col("_at") <= span, F.lit(False))
    per_version = judged.groupBy("csr_key").agg(F.count(F.lit(1)).alias("calls"), F.count_if(repeated).alias("repeated_calls"))
    named = per_version.join(wh.dim_csr.select("csr_key", "csr_id"), "csr_key", "left")
    totals = named.groupBy("csr_id").agg(F.sum("calls").alias("calls"), F.sum("repeated_calls").alias("repeated_calls"))
    return totals.withColumn("resolved_pct", (F.col("calls") - F.col("repeated_calls")) / F.col("calls") * 100.0)


def deposit_balance_history(wh: Warehouse) -> DataFrame:
    """Accounts and the money they hold at each month's end, by account type.

    An account's balance stands until its next transaction, so only the changes are summed:
    one row per account and month with transactions, then running totals per account type.
    """
    month = F.floor(F.col("transaction_date_key") / 100)
    ends = latest_per_key(
        wh.fact_transaction.withColumn("balance_month", month),
        ["account_key", "balance_month"],
        ["transaction_date_key", "transaction_key"],
        ["account_balance_after_transaction"],
    ).withColumnRenamed("account_balance_after_transaction", "_balance")
    before = Window.partitionBy("account_key").orderBy("balance_month")  # at most one row per month
    steps = ends.withColumns({"_old": F.lag("_balance").over(before), "_first": F.row_number().over(before) == 1})
    types = wh.dim_account.select("account_key", F.upper(F.trim("account_type")).alias("account_type"))

    def change(value) -> Column:
        return value(F.col("_balance")) - value(F.col("_old"))

    changes = steps.join(types, "account_key", "left").groupBy("account_type", "balance_month").agg(
        F.count_if("_first").alias("_accounts"),
        F.sum(change(lambda c: F.coalesce(c, F.lit(0)))).alias("_money"),
        F.sum(change(lambda c: c.isNotNull().cast("int"))).alias("_known"),
    )
    last = changes.agg(F.max("balance_month").alias("m")).scalar()
    # Month numbers count on over the years; months without changes are filled in per type.
    number = F.floor(F.col("balance_month") / 100) * 12 + F.col("balance_month") % 100 - 1
    ahead = F.lead(number).over(Window.partitionBy("account_type").orderBy("balance_month"))
    end = F.coalesce(ahead - 1, F.floor(last / 100) * 12 + last % 100 - 1)
    so_far = Window.partitionBy("account_type").orderBy("balance_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(
        "account_type",
        number.alias("_from"),
        end.alias("_to"),
        F.sum("_accounts").over(so_far).alias("accounts"),
        F.when(F.sum("_known").over(so_far) > 0, F.sum("_money").over(so_far)).cast("decimal(38,2)").alias("total_balance"),
    )
    filled = running.withColumn("_month", F.explode(F.sequence("_from", "_to")))
    return filled.select(
        (F.floor(F.col("_month") / 12) * 100 + F.col("_month") % 12 + 1).cast("bigint").alias("balance_month"), "account_type", "accounts", "total_balance"
    )
