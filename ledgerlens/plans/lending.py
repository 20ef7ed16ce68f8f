"""Loans: what they will bring in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import Warehouse


def loan_repayment_forecast(wh: Warehouse, from_month: int = 202511) -> DataFrame:
    """Instalments due on approved loans per month from ``from_month`` on, as principal and interest.

    Loans are repaid in equal monthly instalments from the month after approval.  With the
    monthly rate r, the share of a loan of n months that is still owed after k instalments is
    ((1 + r)^n - (1 + r)^k) / ((1 + r)^n - 1), so every month follows without the ones before.
    All sums are in proportion to the amount: loans that started in the same month on the
    same terms are added up before they are spread over their months.
    """
    terms = ["_start", "interest_rate", "loan_term_months"]
    start = F.floor(F.col("approval_date_key") / 10000) * 12 + F.floor(F.col("approval_date_key") / 100) % 100 - 1
    loans = (
        wh.fact_loan.where(F.lower(F.trim("loan_status")) == "approved")
        .where("loan_amount > 0 and loan_term_months > 0 and interest_rate is not null and approval_date_key is not null")
        .groupBy(start.alias("_start"), "interest_rate", "loan_term_months")
        .agg(F.sum("loan_amount").cast("double").alias("_amount"), F.count(F.lit(1)).alias("_loans"))
    )
    first = F.greatest(F.lit(1), F.lit(from_month // 100 * 12 + from_month % 100 - 1) - F.col("_start"))
    spread = loans.where(first <= F.col("loan_term_months")).select(*terms, "_amount", "_loans", F.explode(F.sequence(first, "loan_term_months")).alias("_k"))
    rate = F.col("interest_rate").cast("double") / 1200
    growth, n = F.log1p(rate), F.col("loan_term_months")

    def owed(k: Column) -> Column:
        share = F.when(rate == 0, (n - k) / n).otherwise(F.expm1((n - k) * growth) * F.exp(k * growth) / F.expm1(n * growth))
        return F.col("_amount") * share

    due = spread.select(
        (F.col("_start") + F.col("_k")).alias("_due"), "_loans", owed(F.col("_k") - 1).alias("_before"), owed(F.col("_k")).alias("_after"), rate.alias("_rate")
    )
    months = due.groupBy("_due").agg(
        F.sum("_loans").alias("instalments"),
        F.round(F.sum(F.col("_before") - F.col("_after")), 2).alias("principal_due"),
        F.round(F.sum(F.col("_before") * F.col("_rate")), 2).alias("interest_due"),
        F.round(F.sum("_after"), 2).alias("balance_after"),
    )
    return months.select((F.floor(F.col("_due") / 12) * 100 + F.col("_due") % 12 + 1).cast("bigint").alias("due_month"), *months.columns[1:])
