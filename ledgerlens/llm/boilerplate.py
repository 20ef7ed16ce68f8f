"""Remove lines that many sites repeat.

Every line's sites are gathered in a HyperLogLog sketch, which merges across
tasks and stays small however often a line occurs.  Lines whose estimate is near
the limit get an exact count.  Lines of enough sites are boilerplate and leave
every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.warehouse import output_dir, shared_dir

#: A line on so many distinct sites is boilerplate.
MIN_SITES = 10
#: Estimates within this share of the limit (and within one site) are counted exactly.
NEAR = 0.15


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``line``: 64-bit hashes of trimmed, non-blank lines that occur on at least ``min_sites`` sites.  A NULL site is none."""
    lines = docs.select(F.xxhash64(site).alias("site"), F.explode(F.split("text", "\n", -1)).alias("line"), F.col(site).isNotNull().alias("known"))
    lines = lines.where((F.trim("line") != "") & F.col("known")).select("site", _line_hash(F.col("line")).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"))
    margin = max(1, round(NEAR * min_sites))
    spread = spread.where(F.col("sites") >= min_sites - margin).checkpoint()
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.join(near, "line").distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(F.col("sites") > min_sites + margin).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``doc_id``, ``text`` without boilerplate lines, and how many lines were ``removed``.

    Blank lines stay.  NULL text stays NULL, and rows that share an id are told apart by their text.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    out = output_dir(spark, "boilerplate")
    boilerplate_lines(docs, min_sites, site).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    placed = named.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    hits = placed.select("doc_id", "version", "place", _line_hash(F.col("line")).alias("line")).join(lines, "line")
    drop = hits.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(F.collect_set("place").alias("places"))
    # Stored, its size is known before the join, so that a small table spares the texts a shuffle.
    drop.write.parquet(f"{out}/places")
    drop = spark.read.parquet(f"{out}/places")
    joined = named.join(drop, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("places", i))
    return joined.select(
        "doc_id",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("removed"),
    ).withColumn("removed", F.greatest("removed", F.lit(0)))
