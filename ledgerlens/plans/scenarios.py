"""Scenario analytics over the warehouse: customers, cards, credit, branches and calls.

These answer the bank's recurring questions (who holds what, who is at risk,
which branches lag, how calls feel).  Each is a plan of grouped aggregations;
facts are reduced on their own keys before meeting a dimension, and per-key
sequences use segmented windows so no key's rows gather in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_name, key_to_date, weekday0
from ledgerlens.functions.numeric import divide_half_up, mean_half_up, percent_half_up
from ledgerlens.functions.text import normalized_type
from ledgerlens.operators.latest import latest_as_of, latest_per_key
from ledgerlens.operators.running import segmented_previous
from ledgerlens.plans.prepare import latest_staged_calls
from ledgerlens.plans.views import account_balance, latest_account_balances, utilization_ratio
from ledgerlens.warehouse import Warehouse

AS_OF = dt.date(2025, 10, 31)


def _key_of(date: dt.date) -> int:
    return date.year * 10000 + date.month * 100 + date.day


def _const_join(left: DataFrame, right_one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (an equi-join on a constant)."""
    return left.withColumn("_k", F.lit(1)).join(F.broadcast(right_one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def card_holdings(wh: Warehouse) -> DataFrame:
    """Distinct (customer_key, product_key) pairs of the customers' card snapshots."""
    return wh.fact_credit_card.select("customer_key", "product_key").distinct()


def current_customer_keys(wh: Warehouse) -> DataFrame:
    return wh.dim_customer.where(F.col("is_current") == F.lit(True)).select("customer_key").distinct()


# --- customer dimension -------------------------------------------------------------------

CUSTOMER_SAMPLE_COLUMNS = ("customer_id", "first_name", "last_name", "gender", "address", "city", "contact_number", "email")


def column_sample_values(wh: Warehouse, columns=CUSTOMER_SAMPLE_COLUMNS, n: int = 3) -> DataFrame:
    """The ``n`` most frequent non-NULL values of each text column, ties by binary text order.

    Values are counted by a partial aggregation; the per-column top-``n`` is a
    ranked window that Spark limits within each task before the shuffle.
    """
    long = wh.dim_customer.select(*columns).unpivot([], list(columns), "column_name", "sample_value")
    counts = long.where(F.col("sample_value").isNotNull()).groupBy("column_name", "sample_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("sample_value").asc())
    ranked = counts.withColumn("value_rank", F.row_number().over(w)).where(F.col("value_rank") <= n)
    return ranked.select("column_name", F.col("value_rank").cast("int"), "sample_value", "occurrences")


# --- calls --------------------------------------------------------------------------------


def _shares(calls: Column, prefix: str = "") -> list:
    return [
        percent_half_up(F.col(f"_{s}"), calls, 2).alias(f"{prefix}{s}_pct") for s in ("positive", "negative", "neutral")
    ]


def _counter_sums() -> list:
    return [
        F.sum("call_count").alias("_calls"),
        F.sum("positive_call_count").alias("_positive"),
        F.sum("negative_call_count").alias("_negative"),
        F.sum("neutral_call_count").alias("_neutral"),
    ]


def sentiment_by_product_type(wh: Warehouse) -> DataFrame:
    """Call sentiment shares by card product held; a call counts once per product its caller holds."""
    per_customer = wh.fact_csr_interaction.groupBy("customer_key").agg(*_counter_sums())
    products = wh.dim_product.select("product_key", "product_name")
    pairs = per_customer.join(card_holdings(wh), "customer_key").join(products, "product_key")
    grouped = pairs.groupBy("product_name").agg(
        F.sum("_calls").alias("_calls"),
        F.count_distinct("customer_key").alias("callers"),
        F.sum("_positive").alias("_positive"),
        F.sum("_negative").alias("_negative"),
        F.sum("_neutral").alias("_neutral"),
    )
    return grouped.select(
        "product_name", F.col("_calls").cast("bigint").alias("calls"), "callers", *_shares(F.col("_calls"))
    )


def common_call_issues(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` most frequent call issues (trimmed, lower-cased) with callers and negative share."""
    issues = (
        wh.fact_csr_interaction.where(F.col("call_description").isNotNull())
        .groupBy(F.lower(F.trim(F.col("call_description"))).alias("issue"))
        .agg(
            F.sum("call_count").alias("_calls"),
            F.count_distinct("customer_key").alias("callers"),
            F.sum("negative_call_count").alias("_negative"),
        )
    )
    top = issues.orderBy(F.col("_calls").desc(), F.col("issue").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("_calls").desc(), F.col("issue").asc()))
    return top.select(
        rank.cast("int").alias("issue_rank"),
        "issue",
        F.col("_calls").cast("bigint").alias("calls"),
        "callers",
        percent_half_up(F.col("_negative"), F.col("_calls"), 2).alias("negative_pct"),
    )


def recent_negative_calls(wh: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` latest negative calls with the transcript of their latest staged copy."""
    calls = wh.fact_csr_interaction.where(F.col("negative_call_count") == 1).select(
        "call_id", "call_datetime", "customer_key", "call_description"
    )
    order = [F.col("call_datetime").desc(), F.col("call_id").desc()]
    top = calls.orderBy(*order).limit(k)
    wanted = wh.stg_call_center_log.join(F.broadcast(top.select("call_id")), "call_id", "left_semi")
    transcripts = latest_per_key(wanted, ["call_id"], ["load_timestamp"], ["call_transcript"])
    return (
        top.join(transcripts.select("call_id", "call_transcript"), "call_id", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("call_rank"),
            "call_id",
            "call_datetime",
            "customer_key",
            "call_description",
            "call_transcript",
        )
    )


def sentiment_trend(wh: Warehouse) -> DataFrame:
    """Weekly call volume and sentiment shares; weeks start on Monday."""
    day = F.to_date("call_datetime")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    grouped = wh.fact_csr_interaction.groupBy(week.alias("week_start")).agg(*_counter_sums())
    return grouped.select("week_start", F.col("_calls").cast("bigint").alias("calls"), *_shares(F.col("_calls"))).orderBy(
        "week_start"
    )


def sentiment_by_csr(wh: Warehouse) -> DataFrame:
    """Sentiment shares per representative version, dense-ranked by negative share within department."""
    per = wh.fact_csr_interaction.groupBy("csr_key").agg(*_counter_sums())
    rows = per.join(wh.dim_csr.select("csr_key", "csr_id", "department"), "csr_key").select(
        "csr_key", "csr_id", "department", F.col("_calls").cast("bigint").alias("calls"), *_shares(F.col("_calls"))
    )
    w = Window.partitionBy("department").orderBy(F.col("negative_pct").desc())
    return rows.withColumn("negative_rank", F.dense_rank().over(w).cast("int"))


# --- credit -------------------------------------------------------------------------------


def _score_month(date_col: str = "score_date") -> list:
    return [F.year(F.col(date_col)), F.month(F.col(date_col))]


def credit_score_changes(wh: Warehouse) -> DataFrame:
    """Each reading with the customer's previous score and category and the change."""
    readings = wh.fact_credit_score.where(F.col("score_date").isNotNull()).select(
        "credit_score_key", "customer_key", "score_date", "credit_score", "credit_risk_category"
    )
    with_prev = segmented_previous(
        readings,
        "customer_key",
        ["score_date", "credit_score_key"],
        ["credit_score", "credit_risk_category"],
        _score_month(),
    )
    return with_prev.select(
        "credit_score_key",
        "customer_key",
        "score_date",
        "credit_score",
        F.col("prev_credit_score").alias("prev_score"),
        F.col("prev_credit_risk_category").alias("prev_category"),
        (F.col("credit_score") - F.col("prev_credit_score")).alias("score_change"),
    )


def declining_credit_scores(wh: Warehouse, as_of: dt.date = AS_OF, min_drop: int = 1) -> DataFrame:
    """Customers whose latest score up to ``as_of`` is at least ``min_drop`` below the one before.

    Every reading takes along the one before it, found within the customer's months,
    and the latest reading is a grouped maximum, so a customer with very many
    readings is spread over tasks.  Repeated rows count once.
    """
    readings = wh.fact_credit_score.where(
        F.col("score_date").isNotNull() & (F.col("score_date") <= F.lit(as_of)) & F.col("credit_score").isNotNull()
    ).select("customer_key", "score_date", "credit_score_key", "credit_score")
    order = ["score_date", "credit_score_key"]
    with_previous = segmented_previous(readings.distinct(), "customer_key", order, ["credit_score"], _score_month())
    latest = latest_per_key(with_previous, ["customer_key"], order, ["credit_score", "prev_credit_score"])
    return latest.select(
        "customer_key",
        F.col("score_date").alias("latest_date"),
        F.col("credit_score").alias("latest_score"),
        F.col("prev_credit_score").alias("previous_score"),
        (F.col("prev_credit_score") - F.col("credit_score")).alias("score_drop"),
    ).where(F.col("score_drop") >= min_drop)


def latest_scores(wh: Warehouse, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer's latest non-NULL score dated on or before ``as_of`` (ties: higher key)."""
    scored = wh.fact_credit_score.where(F.col("credit_score").isNotNull())
    return latest_as_of(
        scored, "customer_key", "score_date", F.lit(as_of), "credit_score_key", ["credit_score", "credit_risk_category"]
    )


def cross_sell_candidates(wh: Warehouse, as_of: dt.date = AS_OF) -> DataFrame:
    """Card and loan products a current customer does not hold and whose minimum score they meet.

    Every product is expanded to one row per whole score it admits, up to the
    highest customer score, and joined on the score, so neither side has to be
    copied to every task.  Held products are removed with an anti join.
    """
    customers = current_customer_keys(wh).join(
        latest_scores(wh, as_of).select("customer_key", F.col("credit_score").alias("latest_score")), "customer_key"
    )
    products = wh.dim_product.where(
        F.col("product_type").isin("CREDIT_CARD", "LOAN") & F.col("min_credit_score").isNotNull()
    ).select("product_key", "product_name", "min_credit_score")
    top = customers.agg(F.max("latest_score")).scalar()
    admitted = products.where(F.col("min_credit_score") <= top).withColumn(
        "latest_score", F.explode(F.sequence(F.col("min_credit_score"), top))
    )
    eligible = customers.join(admitted, "latest_score")
    return eligible.join(card_holdings(wh), ["customer_key", "product_key"], "left_anti").select(
        "customer_key", "product_key", "product_name", "latest_score"
    )


# --- transactions -------------------------------------------------------------------------


def fraud_candidates(wh: Warehouse, min_flags: int = 2) -> DataFrame:
    """Customers with at least ``min_flags`` source-flagged transactions (exact repeats once)."""
    txn = wh.fact_transaction.select(
        "transaction_key", "customer_key", "anomaly_flag", "transaction_amount", "transaction_date_key"
    ).dropDuplicates(["transaction_key"])
    flagged = F.col("anomaly_flag") == F.lit(True)
    per = txn.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(flagged).alias("flagged_count"),
        F.sum(F.when(flagged, F.col("transaction_amount"))).alias("_flag_sum"),
        F.max(F.when(flagged, key_to_date(F.col("transaction_date_key")))).alias("last_flagged_date"),
    )
    return per.where(F.col("flagged_count") >= min_flags).select(
        "customer_key",
        "total_count",
        "flagged_count",
        divide_half_up(F.col("flagged_count"), F.col("total_count"), 4).alias("flagged_share"),
        F.col("_flag_sum").cast("decimal(38,2)").alias("flagged_amount"),
        "last_flagged_date",
    )


def transaction_patterns(wh: Warehouse) -> DataFrame:
    """Count, value and weekday share of each transaction type (trimmed, upper-cased; NULL as UNKNOWN)."""
    date = key_to_date(F.col("transaction_date_key"))
    kind = F.coalesce(normalized_type(F.col("transaction_type")), F.lit("UNKNOWN"))
    grouped = wh.fact_transaction.groupBy(weekday0(date).cast("int").alias("day_of_week"), kind.alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("transaction_amount").alias("_total")
    )
    day_total = F.sum("transaction_count").over(Window.partitionBy("day_of_week"))
    return grouped.select(
        "day_of_week",
        day_name(F.col("day_of_week")).alias("day_name"),
        "transaction_type",
        "transaction_count",
        F.col("_total").cast("decimal(38,2)").alias("total_amount"),
        percent_half_up(F.col("transaction_count"), day_total, 2).alias("share_pct"),
    )


def recent_transaction_trend(wh: Warehouse, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Volume, value and customers for the last ``months`` calendar months, with value growth.

    Every month appears, with zero counts when it has no transactions.
    """
    spark = wh.spark
    first = dt.date(as_of.year, as_of.month, 1)
    starts = spark.range(months).select(
        F.add_months(F.lit(first), (F.col("id") - (months - 1)).cast("int")).alias("month_start")
    )
    lo = _key_of(dt.date((first.year * 12 + first.month - 1 - (months - 1)) // 12, (first.month - 1 - (months - 1)) % 12 + 1, 1))
    hi = _key_of(as_of)
    key = F.col("transaction_date_key")
    monthly = (
        wh.fact_transaction.where(key.between(lo, hi) & key_to_date(key).isNotNull())
        .groupBy(F.trunc(key_to_date(key), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("transaction_amount").alias("_total"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    rows = starts.join(monthly, "month_start", "left").select(
        "month_start",
        F.coalesce(F.col("transaction_count"), F.lit(0)).alias("transaction_count"),
        F.col("_total").cast("decimal(38,2)").alias("total_amount"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).alias("unique_customers"),
    )
    prev = F.lag("total_amount").over(Window.orderBy("month_start"))
    growth = F.when(prev != 0, divide_half_up((F.col("total_amount") - prev) * F.lit(100), prev, 2, den_scale=2))
    return rows.withColumn("growth_pct", growth).orderBy("month_start")


def high_value_customers(wh: Warehouse, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest bank balances net of card balances."""
    rows = account_balance(wh)
    per = rows.groupBy("customer_key").agg(
        F.max("customer_id").alias("customer_id"),
        F.coalesce(F.sum(F.when(F.col("account_category") == "BANK_ACCOUNT", F.col("balance_amount"))), F.lit(0)).alias("_bank"),
        F.coalesce(F.sum(F.when(F.col("account_category") == "CREDIT_CARD", F.col("balance_amount"))), F.lit(0)).alias("_card"),
    )
    per = per.withColumn("_net", F.col("_bank") - F.col("_card"))
    order = [F.col("_net").desc(), F.col("customer_key").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        "customer_key",
        "customer_id",
        F.col("_bank").cast("decimal(38,2)").alias("bank_balance"),
        F.col("_card").cast("decimal(38,2)").alias("card_balance"),
        F.col("_net").cast("decimal(38,2)").alias("net_value"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("value_rank"),
    )


def customer_lifetime_value(wh: Warehouse, margin: str = "0.01") -> DataFrame:
    """Historical value per customer: transaction total times ``margin``, with activity span."""
    txn = wh.fact_transaction.select(
        "transaction_key", "customer_key", "transaction_amount", "transaction_date_key"
    ).dropDuplicates(["transaction_key"])
    per = txn.groupBy("customer_key").agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.min(key_to_date(F.col("transaction_date_key"))).alias("first_date"),
        F.max(key_to_date(F.col("transaction_date_key"))).alias("last_date"),
        F.count_distinct((F.col("transaction_date_key") / 100).cast("bigint")).alias("active_months"),
    )
    value = F.round(F.col("total_amount") * F.lit(margin).cast("decimal(10,4)"), 2).cast("decimal(38,2)")
    return per.withColumn("lifetime_value", value).select(
        "customer_key",
        "total_amount",
        "lifetime_value",
        "first_date",
        "last_date",
        "active_months",
        divide_half_up(F.col("lifetime_value"), F.col("active_months"), 2).alias("value_per_active_month"),
    )


# --- branches and places ------------------------------------------------------------------


def underperforming_branches(wh: Warehouse, quantile: float = 0.25) -> DataFrame:
    """Branches at or below ``quantile`` percent rank of value within their region, idle branches included."""
    per_branch = wh.fact_transaction.groupBy("branch_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_total")
    )
    regions = wh.dim_geography.select("geography_key", "region_name")
    branches = wh.dim_branch.select("branch_key", "branch_id", "geography_key").join(regions, "geography_key", "left")
    rows = branches.join(per_branch, "branch_key", "left").select(
        "branch_id",
        "region_name",
        F.coalesce(F.col("_n"), F.lit(0)).alias("transaction_count"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
    )
    ranked = rows.withColumn(
        "pct_rank", F.percent_rank().over(Window.partitionBy("region_name").orderBy("total_amount"))
    )
    return ranked.where(F.col("pct_rank") <= quantile)


def geography_rollup(wh: Warehouse) -> DataFrame:
    """Transaction totals at city, state, region and overall level (NULL names group together)."""
    per_pair = wh.fact_transaction.groupBy("branch_key", "customer_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_total")
    )
    geo = wh.dim_geography.select("geography_key", "region_name", "state_name", "city_name")
    places = wh.dim_branch.select("branch_key", "geography_key").join(geo, "geography_key", "left")
    rolled = (
        per_pair.join(places, "branch_key")
        .rollup("region_name", "state_name", "city_name")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("_n").alias("transaction_count"),
            F.sum("_total").alias("_total"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").when(F.col("_gid") == 3, "region").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "region_name",
        "state_name",
        "city_name",
        F.col("transaction_count").cast("bigint"),
        F.col("_total").cast("decimal(38,2)").alias("total_amount"),
        "unique_customers",
    )


# --- products, cards and accounts ---------------------------------------------------------


def product_adoption(wh: Warehouse) -> DataFrame:
    """Current customers holding each card product, as a count and a share of all current customers."""
    current = current_customer_keys(wh)
    holders = card_holdings(wh).join(current, "customer_key").groupBy("product_key").agg(
        F.count_distinct("customer_key").alias("_holders")
    )
    total = current.agg(F.count(F.lit(1)).alias("_current"))
    cards = wh.dim_product.where(F.col("product_type") == "CREDIT_CARD").select("product_key", "product_name")
    rows = _const_join(cards.join(holders, "product_key", "left"), total)
    return rows.select(
        "product_key",
        "product_name",
        F.coalesce(F.col("_holders"), F.lit(0)).alias("holders"),
        percent_half_up(F.coalesce(F.col("_holders"), F.lit(0)), F.col("_current"), 2).alias("holder_pct"),
    )


def banker_portfolio(wh: Warehouse) -> DataFrame:
    """Current clients, their accounts and latest account balances per current private banker."""
    bankers = wh.dim_private_banker.where(F.col("is_current") == F.lit(True)).select(
        "private_banker_key", "banker_id", "full_name"
    )
    clients = wh.dim_customer.where(
        (F.col("is_current") == F.lit(True)) & F.col("private_banker_key").isNotNull()
    ).select("customer_key", "private_banker_key")
    balances = latest_account_balances(wh).select("account_key", "account_balance_after_transaction")
    accounts = wh.dim_account.select("account_key", "customer_key").join(balances, "account_key", "left")
    per_client = clients.join(accounts, "customer_key", "left")
    per_banker = per_client.groupBy("private_banker_key").agg(
        F.count_distinct("customer_key").alias("client_count"),
        F.count_distinct("account_key").alias("account_count"),
        F.sum("account_balance_after_transaction").alias("_total"),
    )
    return bankers.join(per_banker, "private_banker_key", "left").select(
        "banker_id",
        "full_name",
        F.coalesce(F.col("client_count"), F.lit(0)).alias("client_count"),
        F.coalesce(F.col("account_count"), F.lit(0)).alias("account_count"),
        F.col("_total").cast("decimal(38,2)").alias("total_balance"),
    )


def card_payment_rewards(wh: Warehouse, as_of: dt.date = AS_OF) -> DataFrame:
    """Per card product over each card's latest snapshot up to ``as_of``: dues, points, days since payment."""
    snaps = wh.fact_credit_card.where(F.col("snapshot_date_key") <= _key_of(as_of))
    latest = latest_per_key(
        snaps,
        ["card_id"],
        ["snapshot_date_key", "card_snapshot_key"],
        ["product_key", "minimum_payment_due", "rewards_points", "last_payment_date_key"],
    )
    days = F.datediff(F.lit(as_of), key_to_date(F.col("last_payment_date_key")))
    per = latest.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("minimum_payment_due").alias("_due"),
        F.sum("rewards_points").alias("total_rewards_points"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_with_payment"),
    )
    return per.select(
        "product_key",
        "cards",
        F.col("_due").cast("decimal(38,2)").alias("total_minimum_due"),
        "total_rewards_points",
        mean_half_up(F.col("_days"), F.col("_with_payment"), 2).alias("avg_days_since_payment"),
    )


def account_opening_cohorts(wh: Warehouse) -> DataFrame:
    """Current accounts and opening balances by normalised account type and opening year."""
    acc = wh.dim_account.where(F.col("is_current") == F.lit(True))
    per = acc.groupBy(
        normalized_type(F.col("account_type")).alias("account_type"),
        F.year("date_of_account_opening").cast("int").alias("opening_year"),
    ).agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("opening_balance").alias("_total"),
        F.count("opening_balance").alias("_n"),
    )
    return per.select(
        "account_type",
        "opening_year",
        "account_count",
        F.col("_total").cast("decimal(38,2)").alias("total_opening_balance"),
        mean_half_up(F.col("_total"), F.col("_n"), 2).alias("avg_opening_balance"),
    )


AGE_SEGMENTS = ((18, "<18"), (30, "18-29"), (45, "30-44"), (60, "45-59"))


def age_segment(age: Column) -> Column:
    """'<18', '18-29', '30-44', '45-59' or '60+'."""
    out = F.when(age < AGE_SEGMENTS[0][0], AGE_SEGMENTS[0][1])
    for upper, label in AGE_SEGMENTS[1:]:
        out = out.when(age < upper, label)
    return out.otherwise("60+")


def utilization_by_segment(wh: Warehouse) -> DataFrame:
    """Age segments ranked by mean utilization of each card's latest snapshot."""
    latest = latest_per_key(
        wh.fact_credit_card,
        ["card_id"],
        ["snapshot_date_key", "card_snapshot_key"],
        ["customer_key", "credit_limit", "credit_card_balance"],
    )
    rows = (
        latest.select("customer_key", utilization_ratio(F.col("credit_card_balance"), F.col("credit_limit")).alias("_ratio"))
        .where(F.col("_ratio").isNotNull())
        .join(wh.dim_customer.where(F.col("age").isNotNull()).select("customer_key", "age"), "customer_key")
    )
    per = rows.groupBy(age_segment(F.col("age")).alias("segment")).agg(
        F.count(F.lit(1)).alias("cards"), F.sum("_ratio").alias("_sum")
    )
    per = per.withColumn("avg_utilization", mean_half_up(F.col("_sum"), F.col("cards"), 8))
    return per.select(
        "segment",
        "cards",
        "avg_utilization",
        F.dense_rank().over(Window.orderBy(F.col("avg_utilization").desc())).cast("int").alias("segment_rank"),
    )


def utilization_trend(wh: Warehouse) -> DataFrame:
    """Monthly portfolio utilization (balance over positive limits) and its change from the previous month."""
    month = (F.col("snapshot_date_key") / 100).cast("bigint")
    per = wh.fact_credit_card.where(F.col("credit_limit") > 0).groupBy(month.alias("snapshot_month")).agg(
        F.sum("credit_card_balance").cast("decimal(38,2)").alias("total_balance"),
        F.sum("credit_limit").cast("decimal(38,2)").alias("total_limit"),
    )
    per = per.withColumn(
        "utilization", divide_half_up(F.col("total_balance"), F.col("total_limit"), 8, den_scale=2)
    )
    m = F.col("snapshot_month")
    prev_month = F.when(m % 100 == 1, m - 89).otherwise(m - 1)
    previous = per.select(F.col("snapshot_month").alias("_prev_month"), F.col("utilization").alias("_prev_util"))
    return (
        per.join(previous, prev_month == F.col("_prev_month"), "left")
        .select(
            "snapshot_month",
            "total_balance",
            "total_limit",
            "utilization",
            (F.col("utilization").cast("decimal(30,8)") - F.col("_prev_util").cast("decimal(30,8)"))
            .cast("decimal(38,8)")
            .alias("change_from_previous"),
        )
        .orderBy("snapshot_month")
    )


# --- loans and feedback -------------------------------------------------------------------


def loan_portfolio_risk(wh: Warehouse, as_of: dt.date = AS_OF) -> DataFrame:
    """Loan count, principal, principal-weighted rate and mean term by product category, status and risk.

    The risk category is that of the borrower's latest credit reading on or
    before ``as_of`` (ties: higher score key).  Status and risk category are
    trimmed and lower-cased; missing values form groups of their own.  The
    weighted rate covers loans with both an amount and a rate.

    Loans are first summed per borrower, product and status (a partial
    aggregation on every task), so the join to the credit readings sees a few
    rows per borrower however many loans one borrower holds.
    """
    plain = lambda column: F.lower(F.trim(F.col(column)))
    rated = F.col("loan_amount").isNotNull() & F.col("interest_rate").isNotNull()
    sums = {
        "loan_count": F.count(F.lit(1)),
        "total_principal": F.sum("loan_amount"),
        "_weighted": F.sum(F.when(rated, F.col("loan_amount") * F.col("interest_rate"))),
        "_rated": F.sum(F.when(rated, F.col("loan_amount"))),
        "_months": F.sum("loan_term_months"),
        "_terms": F.count("loan_term_months"),
    }
    loans = wh.fact_loan.select(
        "customer_key", "product_key", plain("loan_status").alias("loan_status"), "loan_amount", "interest_rate", "loan_term_months"
    )
    per_borrower = loans.groupBy("customer_key", "product_key", "loan_status").agg(*[v.alias(k) for k, v in sums.items()])
    risk = latest_as_of(
        wh.fact_credit_score, "customer_key", "score_date", F.lit(as_of), "credit_score_key", ["credit_risk_category"]
    ).select("customer_key", plain("credit_risk_category").alias("risk_category"))
    grouped = (
        per_borrower.join(risk, "customer_key", "left")
        .join(wh.dim_product.select("product_key", "product_category"), "product_key", "left")
        .groupBy("product_category", "loan_status", "risk_category")
        .agg(*[F.sum(k).alias(k) for k in sums])
    )
    return grouped.select(
        "product_category",
        "loan_status",
        "risk_category",
        "loan_count",
        F.col("total_principal").cast("decimal(38,2)").alias("total_principal"),
        F.try_divide(F.col("_weighted").cast("double"), F.col("_rated").cast("double")).alias("weighted_rate"),
        F.try_divide(F.col("_months").cast("double"), F.col("_terms").cast("double")).alias("mean_term_months"),
    )


def feedback_resolution(wh: Warehouse) -> DataFrame:
    """Feedback count, resolved count and days to resolve by feedback type and resolution status, however they are spelled.

    Days to resolve are the days between the feedback and resolution date keys,
    or the recorded ``resolution_days`` where a key is missing or not a real
    date.  Items with neither count in ``feedback_count`` but not in the mean,
    minimum or maximum; the mean is at two places, rounded half up.
    """
    between = F.datediff(key_to_date(F.col("resolution_date_key")), key_to_date(F.col("feedback_date_key")))
    days = F.coalesce(between.cast("bigint"), F.col("resolution_days"))
    kinds = [F.initcap(F.trim(c)).alias(c) for c in ("feedback_type", "resolution_status")]
    per = wh.fact_feedback.groupBy(*kinds).agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.count(days).alias("resolved_count"),
        F.sum(days).alias("_days"),
        F.min(days).alias("min_days_to_resolve"),
        F.max(days).alias("max_days_to_resolve"),
    )
    return per.orderBy(
        F.col("feedback_type").asc_nulls_last(), F.col("resolution_status").asc_nulls_last()
    ).select(
        "feedback_type",
        "resolution_status",
        "feedback_count",
        "resolved_count",
        mean_half_up(F.col("_days"), F.col("resolved_count"), 2).alias("avg_days_to_resolve"),
        "min_days_to_resolve",
        "max_days_to_resolve",
    )


# --- approximate answers ------------------------------------------------------------------


def branch_customers_approx(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct customers per branch."""
    return (
        wh.fact_transaction.where(F.col("branch_key").isNotNull())
        .groupBy("branch_key")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
        )
    )


def amount_quantiles_approx(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per normalised type (rank error 1/accuracy)."""
    kind = F.coalesce(normalized_type(F.col("transaction_type")), F.lit("UNKNOWN"))
    q = F.percentile_approx("transaction_amount", [0.5, 0.9], accuracy)
    per = (
        wh.fact_transaction.where(F.col("transaction_amount").isNotNull())
        .groupBy(kind.alias("transaction_type"))
        .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
    )
    return per.select(
        "transaction_type",
        "amount_count",
        F.col("_q")[0].cast("decimal(18,2)").alias("approx_median"),
        F.col("_q")[1].cast("decimal(18,2)").alias("approx_p90"),
    )
