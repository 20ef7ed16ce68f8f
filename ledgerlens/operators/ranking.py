"""Global row numbers and equal-count buckets without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into
one task.  Here rows are range-partitioned on the sort key (Spark samples the
key to pick balanced bounds), sorted within each partition and numbered locally;
a table with one count per partition, at most ``partitions`` rows by
construction, gives each partition its starting offset and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.warehouse import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Number rows 1..N in ``order`` (ascending columns or Column sort orders).

    Returns the numbered rows and the partition offset table (``_part``,
    ``_offset``, ``_count``, ``_total``).  The placed rows are checkpointed to the
    shared folder before they are counted: placed anew, with other range bounds,
    they would no longer fit their offsets.
    """
    n = _partition_count(df, partitions)
    mask = (1 << _LOCAL_BITS) - 1
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)))
        .drop("_mid")
    )
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        "_count",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
        F.sum("_count").over(Window.partitionBy()).alias("_total"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_local") + 1
    )
    return numbered, offsets


def equal_count_bucket(row_number: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based row number among ``total`` rows.

    Buckets hold consecutive rows, sizes differ by at most one, and the first
    ``total mod buckets`` buckets take the extra row (the rule of SQL ``ntile``).
    """
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = rem * (q + 1)
    return (
        F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((row_number - 1 - big) / q) + 1)
        .cast("int")
    )


def ntile_buckets(
    df: DataFrame,
    buckets: int,
    order: Sequence[Column | str],
    name: str = "bucket",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the rows' ``ntile(buckets)`` in ``order``, computed in parallel."""
    numbered, _ = number_rows(df, order, "_rn", partitions)
    return numbered.withColumn(name, equal_count_bucket(F.col("_rn"), F.col("_total"), buckets)).drop(
        "_part", "_local", "_offset", "_count", "_total", "_rn"
    )
