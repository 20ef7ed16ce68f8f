"""The warehouse's analytical views as lazy DataFrames.

Each function takes a :class:`~ledgerlens.warehouse.Warehouse` and returns a plan;
nothing runs until an action.  Facts are aggregated on their own keys before they
meet a dimension wherever the grouping allows it, so the join sees one row per
key instead of every transaction and a hot customer or branch never lands in a
single join task.  Known quirks of the views are kept on purpose and described
in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import key_to_date, month_name
from ledgerlens.functions.numeric import divide_half_up, mean_half_up, percent_half_up
from ledgerlens.functions.text import full_name
from ledgerlens.operators.latest import latest_per_key
from ledgerlens.warehouse import Warehouse

# Span of the warehouse calendar: transactions dated outside it drop out of the
# views that go through the calendar.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2026-12-31"


def _in_calendar(date_key_col: str = "transaction_date_key"):
    """True for real calendar dates inside the calendar span.

    The key range comes first so that Parquet min/max statistics can skip files.
    """
    key = F.col(date_key_col)
    lo, hi = (int(d.replace("-", "")) for d in (CALENDAR_START, CALENDAR_END))
    return key.between(lo, hi) & key_to_date(key).isNotNull()


def latest_account_balances(wh: Warehouse) -> DataFrame:
    """Per account, the balance stated by its latest transaction (date key, then transaction key)."""
    txn = wh.fact_transaction.select(
        "account_key", "transaction_date_key", "transaction_key", "account_balance_after_transaction"
    )
    return latest_per_key(
        txn, ["account_key"], ["transaction_date_key", "transaction_key"], ["account_balance_after_transaction"]
    )


def account_balance(wh: Warehouse) -> DataFrame:
    """Latest balance of every bank account, plus each customer's latest card balance.

    Bank rows join accounts to customers on ``customer_id`` without a current-version
    filter, so every version of a customer repeats the account's row.  Card rows
    take one snapshot per customer (not per card): the highest snapshot date key,
    then snapshot key.  Unmatched rows drop out.
    """
    customers = wh.dim_customer.select("customer_key", "customer_id", "first_name", "last_name")
    bank = (
        latest_account_balances(wh)
        .join(wh.dim_account.select("account_key", "customer_id", "account_type"), "account_key")
        .join(customers, "customer_id")
        .select(
            "customer_key",
            "customer_id",
            "first_name",
            "last_name",
            "account_key",
            "account_type",
            F.lit("BANK_ACCOUNT").alias("account_category"),
            F.col("transaction_date_key").alias("balance_date_key"),
            F.col("account_balance_after_transaction").cast("decimal(18,2)").alias("balance_amount"),
        )
    )
    card = wh.fact_credit_card.select("customer_key", "snapshot_date_key", "card_snapshot_key", "credit_card_balance")
    latest_card = latest_per_key(
        card, ["customer_key"], ["snapshot_date_key", "card_snapshot_key"], ["credit_card_balance"]
    )
    cards = latest_card.join(customers.select("customer_key", "customer_id"), "customer_key").select(
        "customer_key",
        "customer_id",
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.lit(None).cast("bigint").alias("account_key"),
        F.lit("CREDIT_CARD").alias("account_type"),
        F.lit("CREDIT_CARD").alias("account_category"),
        F.col("snapshot_date_key").alias("balance_date_key"),
        F.col("credit_card_balance").cast("decimal(18,2)").alias("balance_amount"),
    )
    return bank.unionByName(cards)


def anomaly_monitoring(wh: Warehouse) -> DataFrame:
    """Daily count, share and mean amount of source-flagged transactions.

    The day is the UTC calendar day of ``created_timestamp`` (not the date key),
    returned as the instant of that day's midnight; it does not depend on the
    session time zone.  A NULL flag counts in the total only.
    """
    txn = wh.fact_transaction.select("created_timestamp", "anomaly_flag", "transaction_amount")
    day_seconds = F.floor(F.unix_seconds(F.col("created_timestamp")) / 86400) * 86400
    flagged = F.col("anomaly_flag") == F.lit(True)
    daily = txn.groupBy(day_seconds.alias("_day")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(flagged).alias("anomalous_transactions"),
        F.sum(F.when(flagged, F.col("transaction_amount"))).alias("_flag_sum"),
        F.count(F.when(flagged, F.col("transaction_amount"))).alias("_flag_n"),
    )
    return daily.select(
        F.timestamp_seconds(F.col("_day")).alias("transaction_date"),
        "total_transactions",
        "anomalous_transactions",
        percent_half_up(F.col("anomalous_transactions"), F.col("total_transactions"), 2).alias("anomaly_percentage"),
        mean_half_up(F.col("_flag_sum"), F.col("_flag_n"), 8).alias("avg_anomaly_amount"),
    ).orderBy(F.col("transaction_date").desc())


def _branch_places(wh: Warehouse) -> DataFrame:
    """Branches with their city, state and region; branches without geography keep NULLs."""
    geo = wh.dim_geography.select("geography_key", "city_name", "state_name", "region_name")
    return wh.dim_branch.join(geo, "geography_key", "left")


def branch_performance(wh: Warehouse) -> DataFrame:
    """Transaction volume, value and distinct customers per branch that has transactions.

    Transactions with a NULL or unknown branch drop out; branches without geography
    stay with NULL place names.  The average skips NULL amounts.
    """
    per_branch = wh.fact_transaction.groupBy("branch_key").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("transaction_amount").alias("total_transaction_amount"),
        F.count("transaction_amount").alias("_amounts"),
        F.count_distinct("customer_key").alias("unique_customers"),
    )
    return per_branch.join(_branch_places(wh), "branch_key").select(
        "branch_id",
        "branch_name",
        "city_name",
        "state_name",
        "region_name",
        "branch_type",
        "total_transactions",
        F.col("total_transaction_amount").cast("decimal(38,2)").alias("total_transaction_amount"),
        mean_half_up(F.col("total_transaction_amount"), F.col("_amounts"), 8).alias("avg_transaction_amount"),
        "unique_customers",
    )


def credit_card_metrics(wh: Warehouse) -> DataFrame:
    """Utilization of every card snapshot: balance over limit, NULL unless the limit is positive.

    Ratios above 1 are kept; the ratio is rounded half up to eight places.
    """
    c = wh.fact_credit_card
    ratio = F.when(
        (F.col("credit_limit") > 0) & F.col("credit_card_balance").isNotNull(),
        divide_half_up(F.col("credit_card_balance"), F.col("credit_limit"), 8, den_scale=2),
    )
    return c.select(
        "card_id",
        "customer_key",
        "snapshot_date_key",
        "credit_limit",
        "credit_card_balance",
        ratio.cast("decimal(38,8)").alias("credit_utilization_ratio"),
        "minimum_payment_due",
        "rewards_points",
    )


def high_utilization_cards(wh: Warehouse, threshold: float = 0.8) -> DataFrame:
    """Card snapshots whose utilization is strictly above ``threshold``; NULL ratios drop."""
    return credit_card_metrics(wh).where(F.col("credit_utilization_ratio") > F.lit(threshold))


def customer_transaction_summary(wh: Warehouse) -> DataFrame:
    """Totals, deposits, withdrawals and last activity per current customer.

    Only transactions dated inside the calendar count, and only for customer rows
    whose current flag is true or NULL.  Unlike the other views, a NULL amount
    counts as 0 in the average.  Types match in any letter case but are not
    trimmed.  Groups are customer ID, both names and city.
    """
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0))
    kind = F.upper(F.col("transaction_type"))
    per_key = (
        wh.fact_transaction.where(_in_calendar())
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(amount).alias("_total"),
            F.max("transaction_date_key").alias("_last_key"),
            F.sum(F.when(kind == "DEPOSIT", amount).otherwise(0)).alias("_dep"),
            F.sum(F.when(kind == "WITHDRAWAL", amount).otherwise(0)).alias("_wdr"),
        )
    )
    customers = wh.dim_customer.where(F.coalesce(F.col("is_current"), F.lit(True))).select(
        "customer_key", "customer_id", "first_name", "last_name", "city"
    )
    grouped = (
        per_key.join(customers, "customer_key")
        .groupBy("customer_id", "first_name", "last_name", "city")
        .agg(
            F.sum("_n").alias("total_transactions"),
            F.sum("_total").alias("_total"),
            F.max("_last_key").alias("_last_key"),
            F.sum("_dep").alias("_dep"),
            F.sum("_wdr").alias("_wdr"),
        )
    )
    return grouped.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name"), null_as_empty=True).alias("full_name"),
        "city",
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("_total").cast("decimal(38,2)").alias("total_transaction_amount"),
        mean_half_up(F.col("_total"), F.col("total_transactions"), 8).alias("avg_transaction_amount"),
        key_to_date(F.col("_last_key")).alias("last_transaction_date"),
        F.col("_dep").cast("decimal(38,2)").alias("total_deposits"),
        F.col("_wdr").cast("decimal(38,2)").alias("total_withdrawals"),
    )


def monthly_transaction_trends(wh: Warehouse) -> DataFrame:
    """Volume, value and distinct customers per calendar month inside the calendar span."""
    key = F.col("transaction_date_key")
    monthly = (
        wh.fact_transaction.where(_in_calendar())
        .groupBy((key / 10000).cast("bigint").alias("year"), ((key / 100).cast("bigint") % 100).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("transaction_amount").alias("total_amount"),
            F.count("transaction_amount").alias("_amounts"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    return monthly.select(
        "year",
        "month",
        month_name(F.col("month")).alias("month_name"),
        "transaction_count",
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        mean_half_up(F.col("total_amount"), F.col("_amounts"), 8).alias("avg_amount"),
        "unique_customers",
    ).orderBy("year", "month")


def regional_analysis(wh: Warehouse) -> DataFrame:
    """Active branches, volume, value and distinct customers per region and state.

    Only branches with transactions count.  Branches without geography form one
    group whose region and state are both NULL.
    """
    per_pair = wh.fact_transaction.groupBy("branch_key", "customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("transaction_amount").alias("_total"),
        F.count("transaction_amount").alias("_amounts"),
    )
    places = _branch_places(wh).select("branch_key", "region_name", "state_name")
    grouped = (
        per_pair.join(places, "branch_key")
        .groupBy("region_name", "state_name")
        .agg(
            F.count_distinct("branch_key").alias("branch_count"),
            F.sum("_n").alias("total_transactions"),
            F.sum("_total").alias("_total"),
            F.sum("_amounts").alias("_amounts"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    return grouped.select(
        "region_name",
        "state_name",
        "branch_count",
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("_total").cast("decimal(38,2)").alias("total_transaction_amount"),
        mean_half_up(F.col("_total"), F.col("_amounts"), 8).alias("avg_transaction_amount"),
        "unique_customers",
    ).orderBy(F.col("region_name").asc_nulls_last(), F.col("state_name").asc_nulls_last())


def utilization_ratio(balance, limit):
    """Balance over a positive limit, rounded half up to eight places; NULL otherwise."""
    return F.when((limit > 0) & balance.isNotNull(), divide_half_up(balance, limit, 8, den_scale=2))
