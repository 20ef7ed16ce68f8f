"""The analytical views as stored tables, published together.

All views are first written to a folder of their own and checked against each other.
Only then does one row in the list of releases make them the current tables, so that
readers never meet tables from different runs, and a run that fails its checks or stops
halfway publishes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.catalog import VIEWS
from ledgerlens.sources.sinks import replace_table, table_exists
from ledgerlens.warehouse import Warehouse

# The money column whose sum is a view's control total.
CONTROL_COLUMNS: dict[str, str | None] = {
    "account_balance": "balance_amount",
    "anomaly_monitoring": None,
    "branch_performance": "total_transaction_amount",
    "credit_card_metrics": "credit_card_balance",
    "customer_transaction_summary": "total_transaction_amount",
    "monthly_transaction_trends": "total_amount",
    "regional_analysis": "total_transaction_amount",
}


class ControlError(RuntimeError):
    """Tables that should agree do not."""


def control_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``view_name, row_count, control_total``: one row per table."""
    rows = []
    for name, table in tables.items():
        column = CONTROL_COLUMNS[name]
        total = F.sum(column) if column else F.lit(None)
        rows.append(table.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("control_total")))
    return reduce(DataFrame.unionByName, rows)


def publish_marts(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write every view as a table and publish them under ``out_dir``; returns their control report.

    Branches and regions add up the same transactions, so their totals must be equal;
    otherwise a :class:`ControlError` is raised and the tables published before stay current.
    """
    release = uuid.uuid4().hex
    tables = {name: replace_table(view(wh), f"{out_dir}/{release}/{name}") for name, view in VIEWS.items()}
    report = replace_table(control_report(tables), f"{out_dir}/{release}/control_report")
    totals = {r["view_name"]: r["control_total"] for r in report.collect()}  # one row per view
    if totals["branch_performance"] != totals["regional_analysis"]:
        raise ControlError(f"branches add up to {totals['branch_performance']}, regions to {totals['regional_analysis']}")
    row = wh.spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{out_dir}/releases")
    return report


def current_marts(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The published tables by name; none before the first release."""
    if not table_exists(spark, f"{out_dir}/releases"):
        return {}
    release = spark.read.parquet(f"{out_dir}/releases").agg(F.max_by("release", "published_at")).first()[0]
    return {name: spark.read.parquet(f"{out_dir}/{release}/{name}") for name in VIEWS}
