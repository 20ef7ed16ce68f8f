"""Running totals per key that stay parallel when one key is huge.

A window ``sum().over(partitionBy(key).orderBy(...))`` sends all of a key's rows
to one task.  Here each key's ordered rows are cut into contiguous segments (for
example one per day), the running sum is taken within each segment in
parallel, and each segment's offset is the sum of the key's earlier segments,
computed on the much smaller table of segment totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def segmented_running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    segments: Sequence[Column],
    name: str,
    initial: DataFrame | None = None,
    dedupe_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows of ``key``.

    ``order`` must be unique within a key.  ``segments`` are expressions that are
    non-decreasing along ``order`` within a key, so each distinct segment tuple is
    a contiguous run of the key's rows.  The rows are hash-partitioned once on
    ``key`` and the segments; the segment totals, one row per segment, are the
    only data shuffled again.

    ``initial`` (columns ``key`` and ``_initial``) adds a starting value per key
    and keeps only keys present in it.  ``dedupe_on`` names columns that identify
    exact repeats; repeats are dropped inside the same partitioning, without an
    extra shuffle, because repeats share their key and segments.
    """
    seg_names = [f"_seg{i}" for i in range(len(segments))]
    parts = [key, *seg_names]
    rows = df.withColumns({n: s for n, s in zip(seg_names, segments)}).withColumn("_v", value)
    # Rows without a key or segment cannot be placed; stating that here (rather than
    # leaving the join to infer it on one side) keeps both branches identical.
    for c in (*parts, *order):
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.repartition(*parts)
    if dedupe_on:
        rows = rows.dropDuplicates([*parts, *dedupe_on])
    within = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.sum("_v").over(within))
    # A segment's total is its last running value.  Taking it from the windowed rows
    # keeps both branches on the same columns, so Spark reuses the one shuffle.
    last = F.max(F.struct(*[F.col(o) for o in order], F.col("_local"))).alias("_last")
    totals = local.groupBy(*parts).agg(last).select(*parts, F.col("_last._local").alias("_seg_total"))
    earlier = Window.partitionBy(key).orderBy(*seg_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, F.coalesce(F.sum("_seg_total").over(earlier), F.lit(0)).alias("_offset"))
    if initial is not None:
        offsets = offsets.join(initial.select(key, "_initial"), key).select(
            *parts, (F.col("_initial") + F.col("_offset")).alias("_offset")
        )
    return (
        local.join(offsets, parts)
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop(*seg_names, "_v", "_local", "_offset")
    )


def segmented_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    segments: Sequence[Column],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the key's previous row in ``order``.

    Equivalent to ``lag(v).over(partitionBy(key).orderBy(order))`` but parallel
    within a key: rows are split into contiguous ``segments`` (non-decreasing
    along ``order``), ``lag`` runs inside each segment, and the first row of a
    segment takes the last row of the key's previous non-empty segment, found on
    the small table of one last row per segment.  ``order`` must be unique
    within a key.
    """
    seg_names = [f"_seg{i}" for i in range(len(segments))]
    parts = [key, *seg_names]
    rows = df.withColumns({n: s for n, s in zip(seg_names, segments)})
    packed = F.struct(*[F.col(v) for v in values])
    within = Window.partitionBy(*parts).orderBy(*order)
    local = rows.withColumn("_prev_local", F.lag(packed).over(within))
    last = rows.groupBy(*parts).agg(F.max(F.struct(*[F.col(o) for o in order], packed.alias("_v"))).alias("_last"))
    carried = last.select(
        *parts, F.lag(F.col("_last._v")).over(Window.partitionBy(key).orderBy(*seg_names)).alias("_prev_seg")
    )
    joined = local.join(carried, parts)
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_seg"))
    return joined.select(
        *[c for c in df.columns], *[prev.getField(v).alias(f"{prefix}{v}") for v in values]
    )
