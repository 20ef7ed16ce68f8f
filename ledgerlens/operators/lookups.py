"""Lookups that stay parallel when one key holds much of the table.

A join on a key sends all of a key's rows to one task, and all rows without a key to
another.  ``attach_per_key`` joins the most frequent keys without moving their
rows, and spreads the rows that have nothing left to look up.  ``validity_spans``
prepares versions so that an event matches one row at most and need not be
regrouped after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys that are joined by broadcast.  Any other key has less than this part (one in so many) of all rows.
FREQUENT_KEYS = 1000


def attach_per_key(rows: DataFrame, table: DataFrame, key: str, size: str | None = None) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per ``key``; NULLs where it has none.

    ``size`` names a column of ``table`` that holds the number of ``rows`` of its key;
    without it they are counted.
    """
    names = [c for c in table.columns if c != key]
    if size is None:
        counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frequent = table.join(F.broadcast(counted.orderBy(F.desc("_n"), key).limit(FREQUENT_KEYS)), key).drop("_n")
    else:
        frequent = table.orderBy(F.desc(size), key).limit(FREQUENT_KEYS)
    packed = F.struct(*[F.col(c) for c in names], F.lit(True).alias("_there"))
    near = frequent.select(F.col(key).alias("_near_key"), packed.alias("_near"))
    far = table.select(F.col(key).alias("_far_key"), F.xxhash64(key).alias("_far_group"), packed.alias("_far"))
    done = F.col("_near").isNotNull() | F.col(key).isNull()
    # A second join column: the hash of the key, and of the whole row where nothing is left to look up.  (Spark would
    # take a constant out of the join's columns, and with it the spreading.)
    group = F.when(done, F.xxhash64(*[F.col(c) for c in rows.columns])).otherwise(F.xxhash64(key))
    met = rows.join(F.broadcast(near), F.col(key) == F.col("_near_key"), "left").withColumn("_group", group)
    both = met.join(far, (F.col(key) == F.col("_far_key")) & (F.col("_group") == F.col("_far_group")), "left")
    found = F.coalesce(F.col("_near"), F.col("_far"))
    return both.select(*rows.columns, *[found.getField(c).alias(c) for c in names])


def validity_spans(dim: DataFrame, id_col: str, key_col: str, payload: Sequence[str] = ()) -> DataFrame:
    """Which version of each ``id_col`` holds when: ``valid_from``, ``valid_until`` (exclusive), key and payload.

    A version holds from ``effective_date`` until before ``expiry_date``.  Where
    several do, the latest ``effective_date`` wins, then the higher key.  The spans
    of an ID do not overlap.  Versions of one ID are compared with each other, so
    this is for dimensions, whose rows have few versions each.
    """
    versions = dim.where(F.col("effective_date") < F.col("expiry_date")).select(
        id_col, "effective_date", "expiry_date", key_col, *payload
    )
    days = versions.select(id_col, F.explode(F.array("effective_date", "expiry_date")).alias("valid_from")).distinct()
    following = F.lead("valid_from").over(Window.partitionBy(id_col).orderBy("valid_from"))
    spans = days.withColumn("valid_until", following).where(F.col("valid_until").isNotNull())
    holding = (F.col("effective_date") <= F.col("valid_from")) & (F.col("expiry_date") > F.col("valid_from"))
    best = F.max(F.struct("effective_date", key_col, *payload)).alias("_best")
    picked = spans.join(versions, id_col).where(holding).groupBy(id_col, "valid_from", "valid_until").agg(best)
    return picked.select(id_col, "valid_from", "valid_until", *[F.col(f"_best.{c}").alias(c) for c in (key_col, *payload)])
