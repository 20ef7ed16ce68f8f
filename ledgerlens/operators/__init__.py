"""Reusable DataFrame operators that Spark does not provide in one call."""
