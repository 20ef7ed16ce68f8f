"""The warehouse's tables and analytical views by name, for ad-hoc SQL.

After :func:`register_warehouse`, analysts query the warehouse with
``spark.sql`` (CTEs included) exactly as they would the stored views; every
name is a temporary view over the same lazy plans the library functions return,
so filters and column pruning in a SQL query still reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerlens import schemas
from ledgerlens.plans import views
from ledgerlens.warehouse import Warehouse

# The analytical views, by the name SQL queries use.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "account_balance": views.account_balance,
    "anomaly_monitoring": views.anomaly_monitoring,
    "branch_performance": views.branch_performance,
    "credit_card_metrics": views.credit_card_metrics,
    "customer_transaction_summary": views.customer_transaction_summary,
    "monthly_transaction_trends": views.monthly_transaction_trends,
    "regional_analysis": views.regional_analysis,
}


def register_warehouse(wh: Warehouse, tables: Iterable[str] | None = None, with_views: bool = True) -> list[str]:
    """Register each warehouse table present at the base path, then the views, as temporary views.

    Tables that the location does not hold are skipped, and so are views that
    need them.  Returns the registered names.
    """
    registered = []
    for name in tables if tables is not None else schemas.TABLE_DDL:
        try:
            wh.table(name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        registered.append(name)
    if with_views:
        for name, view in VIEWS.items():
            try:
                view(wh).createOrReplaceTempView(name)
            except AnalysisException:
                continue
            registered.append(name)
    return registered
