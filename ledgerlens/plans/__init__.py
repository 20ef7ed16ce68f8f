"""Query plans: views, reports, scenarios, preparation, audits, search and metrics."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL, for DuckDB over the warehouse tables, stating what query ``name`` returns.

    The statements sit beside the plans as ``<name>.sql``; tests compare each query
    with its statement.  Returns None for queries without one.
    """
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
