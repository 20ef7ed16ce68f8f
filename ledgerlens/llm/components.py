"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import shared_dir

#: Rows of links or labels that one task handles.
ROWS_PER_TASK = 500_000


def gathered(rows: DataFrame) -> DataFrame:
    """The rows, stored in as many partitions as their number asks for, so that small graphs need no shuffles."""
    stored = rows.checkpoint()
    tasks = 1 + stored.count() // ROWS_PER_TASK
    return stored.coalesce(tasks).checkpoint().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of the links ``a``, ``b``.

    Every node takes the smallest label among itself, its neighbours and the node
    that its own label names, until nothing changes; so long chains shrink fast.
    """
    shared_dir(links.sparkSession)
    tasks = links.rdd.getNumPartitions()
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.union(both.select("a", F.col("a").alias("b"))).coalesce(tasks).distinct().checkpoint().coalesce(tasks)
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).checkpoint().coalesce(tasks)
    while True:
        ahead = edges.union(labels.select(F.col("node").alias("a"), F.col("label").alias("b"))).coalesce(tasks)
        seen = ahead.join(labels, F.col("b") == F.col("node"))
        own = F.max(F.when(F.col("a") == F.col("b"), F.col("label")))
        taken = seen.groupBy("a").agg(F.min("label").alias("label"), own.alias("old")).checkpoint().coalesce(tasks)
        labels = taken.select(F.col("a").alias("node"), "label")
        if taken.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
