"""Load checks over the whole warehouse: required values, keys, references and value rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.dates import key_to_date
from ledgerlens.operators.quality import null_counts, orphan_keys, repeated_keys, rule_findings
from ledgerlens.sources.sinks import replace_table
from ledgerlens.warehouse import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_audit(wh: Warehouse) -> DataFrame:
    """NULL count of every column the warehouse declares required."""
    return _union([null_counts(wh.table(t), t, cols) for t, cols in schemas.REQUIRED_COLUMNS.items()])


def unique_key_audit(wh: Warehouse) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return _union([repeated_keys(wh.table(t), t, c) for t, c in schemas.UNIQUE_KEYS])


def foreign_key_audit(wh: Warehouse) -> DataFrame:
    """Non-NULL reference values without a parent row, for every declared relationship."""
    return _union(
        [
            orphan_keys(wh.table(r.child_table), r.child_table, r.child_column, wh.table(r.parent_table), r.parent_column)
            for r in schemas.FOREIGN_KEYS
        ]
    )


# Declared maximum lengths of the staged call columns.
STAGED_CALL_MAX_LENGTH = {
    "call_id": 50,
    "rep_id": 50,
    "rep_name": 100,
    "customer_name": 200,
    "customer_email": 255,
    "call_description": 500,
}
# Date-key columns checked for a real YYYYMMDD calendar date.
DATE_KEY_COLUMNS = {
    "fact_transaction": ("transaction_date_key",),
    "fact_credit_card": ("snapshot_date_key", "payment_due_date_key", "last_payment_date_key"),
    "fact_csr_interaction": ("interaction_date_key",),
}


def type_audit(wh: Warehouse) -> DataFrame:
    """Values that break their declared length, digit count or date-key form, and negative amounts.

    ``row_key`` is the row's first column as text; repeated rows give one finding.
    """
    c = F.col

    def bad_dates(table: str) -> list:
        return [(k, c(k).isNotNull() & key_to_date(c(k)).isNull(), "bad_date_key") for k in DATE_KEY_COLUMNS[table]]

    counters = ("call_count", "positive_call_count", "neutral_call_count", "negative_call_count")
    checks = [
        rule_findings(
            wh.stg_call_center_log,
            "stg_call_center_log",
            c("call_id"),
            [(col, F.length(c(col)) > n, "too_long") for col, n in STAGED_CALL_MAX_LENGTH.items()],
        ),
        rule_findings(
            wh.fact_credit_score,
            "fact_credit_score",
            c("credit_score_key"),
            [("credit_score", ~c("credit_score").between(0, 999), "out_of_range")],
        ),
        rule_findings(
            wh.fact_csr_interaction,
            "fact_csr_interaction",
            c("csr_interaction_key"),
            [(k, ~c(k).between(0, 9), "out_of_range") for k in counters] + bad_dates("fact_csr_interaction"),
        ),
        rule_findings(
            wh.fact_transaction,
            "fact_transaction",
            c("transaction_key"),
            bad_dates("fact_transaction") + [("transaction_amount", c("transaction_amount") < 0, "negative_amount")],
        ),
        rule_findings(
            wh.fact_credit_card,
            "fact_credit_card",
            c("card_snapshot_key"),
            bad_dates("fact_credit_card") + [("credit_limit", c("credit_limit") < 0, "negative_amount")],
        ),
        rule_findings(
            wh.dim_account,
            "dim_account",
            c("account_key"),
            [("opening_balance", c("opening_balance") < 0, "negative_amount")],
        ),
    ]
    return _union(checks)


def warehouse_audit(wh: Warehouse, out_dir: str) -> DataFrame:
    """Run every load check and write one summary row per check and column that has findings.

    ``findings`` counts NULLs, repeated key values, rows without a parent row, or
    values that break a rule.  The summary replaces ``<out_dir>/summary``; the
    checks' own results are written beside it.
    """
    checks = [
        ("not_null", not_null_audit(wh), "table_name", "column_name", F.sum("null_count")),
        ("unique", unique_key_audit(wh), "table_name", "column_name", F.count(F.lit(1))),
        ("foreign_key", foreign_key_audit(wh), "child_table", "child_column", F.sum("orphan_rows")),
        ("type", type_audit(wh), "table_name", "column_name", F.count(F.lit(1))),
    ]
    summary = [
        replace_table(found, f"{out_dir}/{name}")
        .groupBy(F.col(table).alias("table_name"), F.col(column).alias("column_name"))
        .agg(findings.cast("bigint").alias("findings"))
        .select(F.lit(name).alias("check_name"), "table_name", "column_name", "findings")
        for name, found, table, column, findings in checks
    ]
    return replace_table(_union(summary).where("findings > 0"), f"{out_dir}/summary")
