"""Newest row per key, and as-of lookups built on it.

Both are grouped aggregations of ``max(struct(order..., payload...))``: Spark runs a
partial aggregate on every map task before the shuffle, so a key that holds a
third of all rows still ships only one candidate row per task.  A window with
``row_number() == 1`` would gather each key's rows into one task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns compare left to right; NULL sorts lowest.  Output columns are
    ``keys``, ``order`` and ``payload``.  When several rows share the greatest
    ``order`` tuple the one with the greatest payload is kept, so the result does
    not depend on partitioning.
    """
    packed = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (*order, *payload)]
    )


def latest_as_of(
    history: DataFrame,
    key: str,
    time_col: str,
    cutoff: Column,
    tie_breaker: str,
    payload: Sequence[str],
) -> DataFrame:
    """Each key's latest ``history`` row with ``time_col`` on or before ``cutoff``.

    Ties on ``time_col`` go to the higher ``tie_breaker``.  Returns ``key``,
    ``time_col``, ``tie_breaker`` and ``payload``; left-join it to attach the
    values, so keys without history get NULLs.
    """
    eligible = history.where(F.col(time_col) <= cutoff)
    return latest_per_key(eligible, [key], [time_col, tie_breaker], payload)
