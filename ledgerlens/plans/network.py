"""The branch network: which branches serve the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import Warehouse


def branch_overlap(wh: Warehouse) -> DataFrame:
    """Pairs of branches in one city with the customers they share, as candidates for merging.

    Each customer is reduced to the set of branches they use in a city, and equal sets are
    counted before any pairs are made.  There are few such sets, however many customers
    there are, and a customer with very many transactions is one row like any other.
    """
    branches = wh.dim_branch.where("geography_key is not null").select("branch_key", "geography_key")
    visits = wh.fact_transaction.select("branch_key", "customer_key").distinct().join(branches, "branch_key")
    sizes = visits.groupBy("branch_key").agg(F.count(F.lit(1)).alias("customers"))
    used = visits.groupBy("customer_key", "geography_key").agg(F.array_sort(F.collect_list("branch_key")).alias("_used"))
    sets = used.where(F.size("_used") > 1).groupBy("_used").agg(F.count(F.lit(1)).alias("_n"))
    firsts = sets.select("_n", "_used", F.posexplode("_used").alias("_at", "branch_key"))
    later = F.slice("_used", F.col("_at") + 2, F.size("_used"))
    pairs = firsts.select("_n", "branch_key", F.explode(later).alias("other_branch_key"))
    shared = pairs.groupBy("branch_key", "other_branch_key").agg(F.sum("_n").alias("shared_customers"))
    others = sizes.select(F.col("branch_key").alias("other_branch_key"), F.col("customers").alias("other_customers"))
    return shared.join(sizes, "branch_key").join(others, "other_branch_key").select(
        "branch_key",
        "other_branch_key",
        "customers",
        "other_customers",
        "shared_customers",
        (F.col("shared_customers") / F.least("customers", "other_customers")).alias("overlap"),
    )
