"""Metric queries over the star schema's declared relationships.

The semantic model names each table's fields (with synonyms) and its many-to-one
relationships.  A metric query names measures of one fact, grouping fields and
filters by those names; the planner here only resolves names and picks the join
path, then hands Catalyst one declarative plan: left joins along exactly the
relationships the query needs (Spark does not remove unused joins by itself),
filters, and one grouped aggregation.  Calendar grains (day to fiscal quarter)
are derived from the fact's own date key, so date filters prune Parquet files.

Two analytical views are members of the model as well.  Like facts, they have
relationships of their own, and each of their rows stands for one thing (an account,
a card snapshot) that a query must not count twice.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fiscal_quarter, fiscal_year, key_to_date
from ledgerlens.plans import views
from ledgerlens.warehouse import Warehouse

# Fields of each table with the synonyms a query may use for them.
FIELDS: dict[str, dict[str, tuple[str, ...]]] = {
    "fact_transaction": {
        "transaction_key": ("transaction", "transactions"),
        "transaction_amount": ("amount", "transaction amount", "transaction value"),
        "account_balance_after_transaction": ("balance", "balance after transaction"),
        "transaction_type": ("transaction type", "type of transaction"),
        "anomaly_flag": ("anomaly", "flagged", "suspicious"),
        "transaction_date_key": ("transaction date key",),
        "customer_key": (),
        "account_key": (),
        "branch_key": (),
    },
    "fact_credit_card": {
        "card_snapshot_key": ("card snapshot", "card snapshots"),
        "card_id": ("card", "cards"),
        "credit_limit": ("limit", "credit limit"),
        "credit_card_balance": ("balance", "card balance", "credit card balance"),
        "minimum_payment_due": ("minimum payment", "minimum due"),
        "rewards_points": ("rewards", "reward points"),
        "snapshot_date_key": ("snapshot date key",),
        "customer_key": (),
        "product_key": (),
    },
    "fact_csr_interaction": {
        "csr_interaction_key": ("interaction", "interactions"),
        "call_id": ("call", "calls"),
        "call_count": ("call count", "call volume"),
        "positive_call_count": ("positive calls",),
        "negative_call_count": ("negative calls",),
        "neutral_call_count": ("neutral calls",),
        "sentiment_label": ("sentiment",),
        "call_description": ("issue", "call reason"),
        "interaction_date_key": ("interaction date key",),
        "customer_key": (),
        "csr_key": (),
    },
    "fact_credit_score": {
        "credit_score_key": ("score reading", "score readings"),
        "credit_score": ("score", "credit score"),
        "credit_risk_category": ("risk category", "risk"),
        "source_system": ("score source",),
        "customer_key": (),
    },
    "fact_loan": {
        "loan_key": ("loan", "loans"),
        "loan_amount": ("loan amount", "principal"),
        "interest_rate": ("interest rate",),
        "loan_term_months": ("loan term",),
        "loan_status": ("loan status",),
        "approval_date_key": ("approval date key",),
        "customer_key": (),
        "product_key": (),
    },
    "account_balance": {
        "balance_amount": ("account balance", "bank balance"),
        "account_key": (),
    },
    "credit_card_metrics": {
        "credit_utilization_ratio": ("utilization", "card utilization"),
        "customer_key": (),
    },
    "dim_customer": {
        "customer_key": ("customer", "customers"),
        "customer_id": ("customer id",),
        "first_name": ("first name",),
        "last_name": ("last name",),
        "age": ("customer age",),
        "gender": (),
        "city": ("customer city",),
        "is_current": ("current customer",),
        "private_banker_key": (),
    },
    "dim_account": {
        "account_key": ("account", "accounts"),
        "account_type": ("account type",),
        "opening_balance": ("opening balance",),
        "date_of_account_opening": ("opening date",),
        "customer_key": (),
    },
    "dim_branch": {
        "branch_key": ("branch key",),
        "branch_id": ("branch",),
        "branch_name": ("branch name",),
        "branch_type": ("branch type",),
        "geography_key": (),
    },
    "dim_geography": {
        "city_name": ("city", "branch city"),
        "state_name": ("state",),
        "region_name": ("region",),
        "country_name": ("country",),
    },
    "dim_csr": {
        "csr_id": ("representative", "agent"),
        "full_name": ("representative name",),
        "department": ("department",),
        "specialization": ("specialization",),
    },
    "dim_product": {
        "product_name": ("product",),
        "product_type": ("product type",),
        "product_category": ("product category",),
    },
    "dim_private_banker": {
        "full_name": ("banker", "private banker"),
        "title": ("banker title",),
        "specialization": ("banker specialization",),
        "private_banker_key": ("banker key",),
        "branch_key": (),
    },
}


@dataclass(frozen=True)
class Edge:
    """A many-to-one relationship: ``table.column`` names one row of ``target.target_column``."""

    table: str
    column: str
    target: str
    target_column: str


# The declared relationships of the model, many to one.
RELATIONSHIPS: tuple[Edge, ...] = (
    Edge("account_balance", "account_key", "dim_account", "account_key"),
    Edge("credit_card_metrics", "customer_key", "dim_customer", "customer_key"),
    Edge("dim_account", "customer_key", "dim_customer", "customer_key"),
    Edge("dim_branch", "geography_key", "dim_geography", "geography_key"),
    Edge("dim_customer", "private_banker_key", "dim_private_banker", "private_banker_key"),
    Edge("fact_credit_card", "customer_key", "dim_customer", "customer_key"),
    Edge("fact_credit_card", "product_key", "dim_product", "product_key"),
    Edge("fact_credit_score", "customer_key", "dim_customer", "customer_key"),
    Edge("fact_csr_interaction", "csr_key", "dim_csr", "csr_key"),
    Edge("fact_csr_interaction", "customer_key", "dim_customer", "customer_key"),
    Edge("fact_loan", "customer_key", "dim_customer", "customer_key"),
    Edge("fact_loan", "product_key", "dim_product", "product_key"),
    Edge("fact_transaction", "account_key", "dim_account", "account_key"),
    Edge("fact_transaction", "branch_key", "dim_branch", "branch_key"),
    Edge("fact_transaction", "customer_key", "dim_customer", "customer_key"),
)

# Each fact's own date key, from which the calendar grains are derived.
FACT_DATES: dict[str, str] = {
    "fact_transaction": "transaction_date_key",
    "fact_credit_card": "snapshot_date_key",
    "fact_csr_interaction": "interaction_date_key",
    "fact_credit_score": "score_date",
    "fact_loan": "approval_date_key",
}


def bank_balances(wh: Warehouse) -> DataFrame:
    """``account_key, balance_amount``: each bank account of the balance view once.

    The view repeats an account for every version of its customer, with the same balance.
    """
    bank = views.account_balance(wh).where("account_category = 'BANK_ACCOUNT'")
    return bank.groupBy("account_key").agg(F.max("balance_amount").alias("balance_amount"))


# Members of the model that are computed rather than stored.
VIEW_MEMBERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "account_balance": bank_balances,
    "credit_card_metrics": views.credit_card_metrics,
}


def member(wh: Warehouse, name: str) -> DataFrame:
    """The rows of a table or view of the model."""
    return VIEW_MEMBERS[name](wh) if name in VIEW_MEMBERS else wh.table(name)

GRAINS = ("day", "week", "month", "quarter", "year", "fiscal_year", "fiscal_quarter")

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "count_distinct": F.count_distinct,
}


class ModelError(ValueError):
    """A field name that the model does not know, or that names several fields."""


@dataclass(frozen=True)
class FieldRef:
    table: str
    column: str


def _norm(name: str) -> str:
    return re.sub(r"[\s_]+", " ", name.strip().lower())


def resolve(name: str, prefer: str | None = None) -> FieldRef:
    """The field a name denotes: ``table.column``, a column name or a synonym.

    A name matching fields of several tables means the one that is fewest
    relationships away from ``prefer`` (the query's fact), its own fields first; if no
    single field is nearest, the name is an error.
    """
    if "." in name:
        table, column = name.split(".", 1)
        if table in FIELDS and column in FIELDS[table]:
            return FieldRef(table, column)
        raise ModelError(f"unknown field {name!r}")
    key = _norm(name)
    found = [
        FieldRef(t, c)
        for t, cols in FIELDS.items()
        for c, syns in cols.items()
        if _norm(c) == key or key in (_norm(s) for s in syns)
    ]
    found = list(dict.fromkeys(found))
    if prefer is not None and len(found) > 1:
        steps = {f: _steps(prefer, f.table) for f in found}
        nearest = [f for f in found if steps[f] is not None and steps[f] == min(n for n in steps.values() if n is not None)]
        if len(nearest) == 1:
            return nearest[0]
    if len(found) == 1:
        return found[0]
    if not found:
        raise ModelError(f"unknown field {name!r}")
    raise ModelError(f"ambiguous field {name!r}: {', '.join(f'{f.table}.{f.column}' for f in found)}")


def join_path(fact: str, target: str) -> list[Edge]:
    """The shortest chain of many-to-one relationships from ``fact`` to ``target``."""
    if fact == target:
        return []
    seen = {fact}
    queue: deque[tuple[str, list[Edge]]] = deque([(fact, [])])
    while queue:
        table, path = queue.popleft()
        for e in RELATIONSHIPS:
            if e.table == table and e.target not in seen:
                if e.target == target:
                    return path + [e]
                seen.add(e.target)
                queue.append((e.target, path + [e]))
    raise ModelError(f"{target} is not reachable from {fact}")


def _steps(fact: str, target: str) -> int | None:
    """How many relationships lead from ``fact`` to ``target``; None if none do."""
    try:
        return len(join_path(fact, target))
    except ModelError:
        return None


_MEASURE = re.compile(r"^\s*(\w+)\s*\(\s*(.*?)\s*\)\s*$")


@dataclass(frozen=True)
class Measure:
    agg: str
    field: FieldRef | None


def parse_measure(spec: str, fact: str | None = None) -> Measure:
    """``agg(field)`` or ``count(*)``; the field may be named by synonym."""
    m = _MEASURE.match(spec)
    if not m or m.group(1).lower() not in AGGREGATES:
        raise ModelError(f"measure {spec!r} is not agg(field) with agg in {sorted(AGGREGATES)}")
    agg, arg = m.group(1).lower(), m.group(2)
    if arg == "*":
        return Measure(agg, None)
    return Measure(agg, resolve(arg, fact))


def _grain(fact: str, grain: str, fiscal_start_month: int) -> Column:
    date = F.col(f"{fact}.{FACT_DATES[fact]}")
    if FACT_DATES[fact].endswith("_key"):
        date = key_to_date(date)
    return {
        "day": date,
        "week": F.date_sub(date, (F.dayofweek(date) + 5) % 7),
        "month": (F.year(date) * 100 + F.month(date)).cast("int"),
        "quarter": (F.year(date) * 10 + F.quarter(date)).cast("int"),
        "year": F.year(date).cast("int"),
        "fiscal_year": fiscal_year(date, fiscal_start_month),
        "fiscal_quarter": fiscal_quarter(date, fiscal_start_month),
    }[grain]


def metric_query(
    wh: Warehouse,
    measures: Mapping[str, str],
    by: Sequence[str] | Mapping[str, str] = (),
    where: Sequence[tuple[str, str, object]] = (),
    fact: str | None = None,
    fiscal_start_month: int = 4,
) -> DataFrame:
    """Aggregate one fact's ``measures`` by fields reachable through the relationships.

    ``measures`` maps output names to ``agg(field)`` specs; ``by`` lists grouping
    fields (or maps output names to them), where a calendar grain name (``month``,
    ``fiscal_quarter``...) groups by the fact's own date; ``where`` holds
    ``(field, op, value)`` filters with op one of ``= != < <= > >= in between``.
    The fact is the table of the first measure field unless given.
    """
    parsed = {alias: parse_measure(spec, fact) for alias, spec in measures.items()}
    if fact is None:
        tables = [m.field.table for m in parsed.values() if m.field is not None]
        if not tables:
            raise ModelError("name the fact when every measure is count(*)")
        fact = tables[0]
        parsed = {alias: parse_measure(spec, fact) for alias, spec in measures.items()}
    group_items = list(by.items()) if isinstance(by, Mapping) else [(None, b) for b in by]

    needed: dict[str, list[Edge]] = {}

    def column_for(ref: FieldRef) -> Column:
        if ref.table != fact:
            for e in join_path(fact, ref.table):
                needed.setdefault(e.target, join_path(fact, e.target))
        return F.col(f"{ref.table}.{ref.column}")

    group_cols: list[Column] = []
    for alias, name in group_items:
        if _norm(name).replace(" ", "_") in GRAINS:
            grain = _norm(name).replace(" ", "_")
            group_cols.append(_grain(fact, grain, fiscal_start_month).alias(alias or grain))
        else:
            ref = resolve(name, fact)
            group_cols.append(column_for(ref).alias(alias or ref.column))

    filters: list[Column] = []
    for name, op, value in where:
        grain = _norm(name).replace(" ", "_")
        col = _grain(fact, grain, fiscal_start_month) if grain in GRAINS else column_for(resolve(name, fact))
        filters.append(_compare(col, op, value))

    aggs = []
    for alias, m in parsed.items():
        if m.field is None:
            aggs.append(F.count(F.lit(1)).alias(alias))
        else:
            if m.field.table != fact:
                raise ModelError(f"measure {alias!r} is not a field of {fact}")
            aggs.append(AGGREGATES[m.agg](column_for(m.field)).alias(alias))

    plan = member(wh, fact).alias(fact)
    joined: set[str] = set()
    for target in sorted(needed, key=lambda t: len(needed[t])):
        for e in needed[target]:
            if e.target in joined:
                continue
            plan = plan.join(
                wh.table(e.target).alias(e.target),
                F.col(f"{e.table}.{e.column}") == F.col(f"{e.target}.{e.target_column}"),
                "left",
            )
            joined.add(e.target)
    for f in filters:
        plan = plan.where(f)
    return plan.groupBy(*group_cols).agg(*aggs)


def _compare(col: Column, op: str, value) -> Column:
    ops = {
        "=": lambda: col == value,
        "!=": lambda: col != value,
        "<": lambda: col < value,
        "<=": lambda: col <= value,
        ">": lambda: col > value,
        ">=": lambda: col >= value,
        "in": lambda: col.isin(list(value)),
        "between": lambda: col.between(*value),
    }
    if op not in ops:
        raise ModelError(f"unknown filter operator {op!r}")
    return ops[op]()


def side_by_side(keys: Sequence[str], *queries: DataFrame) -> DataFrame:
    """Metric queries of several facts as one table with a row per ``keys``, NULLs matching each other.

    Every query is already aggregated to ``keys``, so no measure is multiplied; measures of
    a fact that lacks a key are NULL.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), queries)
    measures = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])


def metric_query_lending(wh: Warehouse) -> DataFrame:
    """Monthly loans and credit scores by the specialization of the customer's private banker."""
    by = {"month": "month", "specialization": "banker specialization"}
    loans = metric_query(wh, {"loan_count": "count(*)", "loan_amount": "sum(loan amount)"}, by, fact="fact_loan")
    scores = metric_query(wh, {"score_count": "count(credit score)", "avg_credit_score": "avg(credit score)"}, by, fact="fact_credit_score")
    return side_by_side(list(by), loans, scores).select(
        F.col("month").cast("bigint").alias("month"),
        "specialization",
        F.coalesce("loan_count", F.lit(0)).alias("loan_count"),
        F.col("loan_amount").cast("decimal(38,2)").alias("loan_amount"),
        F.coalesce("score_count", F.lit(0)).alias("score_count"),
        "avg_credit_score",
    )


def metric_query_views(wh: Warehouse) -> DataFrame:
    """Bank balances and card utilization by private banker, from the balance and card views."""
    by = {"private_banker_key": "dim_private_banker.private_banker_key"}
    balances = metric_query(wh, {"accounts": "count(*)", "total_balance": "sum(account balance)"}, by, fact="account_balance")
    cards = metric_query(wh, {"card_snapshots": "count(*)", "avg_utilization": "avg(utilization)"}, by, fact="credit_card_metrics")
    return side_by_side(list(by), balances, cards).select(
        "private_banker_key",
        F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.col("total_balance").cast("decimal(38,2)").alias("total_balance"),
        F.coalesce("card_snapshots", F.lit(0)).alias("card_snapshots"),
        F.col("avg_utilization").cast("double").alias("avg_utilization"),
    )


def metric_query_time_grain(wh: Warehouse, fiscal_start_month: int = 4) -> DataFrame:
    """Transaction count, value and distinct customers per fiscal year and quarter."""
    return metric_query(
        wh,
        {
            "transaction_count": "count(*)",
            "total_amount": "sum(amount)",
            "unique_customers": "count_distinct(fact_transaction.customer_key)",
        },
        by=["fiscal_year", "fiscal_quarter"],
        fact="fact_transaction",
        fiscal_start_month=fiscal_start_month,
    ).select(
        "fiscal_year",
        "fiscal_quarter",
        "transaction_count",
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        "unique_customers",
    )


def metric_query_multi_fact(wh: Warehouse) -> DataFrame:
    """Monthly measures of transactions, calls and card snapshots side by side.

    Each fact is aggregated by month on its own and the results are outer-joined
    on the month, so no measure is multiplied by another fact's rows.
    """
    month = {"month": "month"}
    txn = metric_query(
        wh, {"transaction_count": "count(*)", "transaction_amount": "sum(amount)"}, month, fact="fact_transaction"
    )
    calls = metric_query(wh, {"call_count": "sum(call count)"}, month, fact="fact_csr_interaction")
    cards = metric_query(
        wh, {"card_snapshots": "count(*)", "card_balance": "sum(card balance)"}, month, fact="fact_credit_card"
    )
    joined = txn.join(calls, "month", "full").join(cards, "month", "full")
    return joined.select(
        F.col("month").cast("bigint").alias("month"),
        F.coalesce(F.col("transaction_count"), F.lit(0)).alias("transaction_count"),
        F.col("transaction_amount").cast("decimal(38,2)").alias("transaction_amount"),
        F.coalesce(F.col("call_count"), F.lit(0)).cast("bigint").alias("call_count"),
        F.coalesce(F.col("card_snapshots"), F.lit(0)).alias("card_snapshots"),
        F.col("card_balance").cast("decimal(38,2)").alias("card_balance"),
    )


def regional_account_mix(wh: Warehouse, start_key: int = 20250101, end_key: int = 20251231) -> DataFrame:
    """Example metric query: value, count and customers by region and account type over a date range."""
    return metric_query(
        wh,
        {
            "transaction_count": "count(*)",
            "total_amount": "sum(transaction amount)",
            "unique_customers": "count_distinct(fact_transaction.customer_key)",
        },
        by={"region_name": "region", "account_type": "account type"},
        where=[("transaction date key", "between", (start_key, end_key))],
    ).select(
        "region_name",
        "account_type",
        "transaction_count",
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        "unique_customers",
    )
