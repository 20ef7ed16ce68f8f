"""Plan shape: no Python UDF and no Cartesian product in any read-only query."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from ledgerlens import jobs

WRITING = {
    "transaction_ingest", "call_log_ingest", "interaction_fact_build", "warehouse_load", "warehouse_audit",
    "search_index_build", "search_index_refresh", "call_stream_dedup", "transaction_stream_daily", "report_outbox",
    "surrogate_keys", "utilization_by_age_group",
}
READ_ONLY = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
)


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf001, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, sf001).explain()
    plan = out.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"
