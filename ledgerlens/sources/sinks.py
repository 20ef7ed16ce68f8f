"""Table sinks that make jobs safe to rerun.

Every writer replaces its target (``mode('overwrite')``), so running a job twice
leaves the same table, and reads the written table back so that callers continue
from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered_write(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str | Column],
    sort_by: Sequence[str | Column] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` range-clustered on ``cluster_by`` so range scans skip files.

    Rows are range-partitioned and sorted within each file, so each file covers a
    narrow key range and Parquet min/max statistics let later filters skip most
    files.  Rows equal in the clustering columns are split further by ``sort_by``, so
    that one day with much of the table fills several files.  Replaces the target and
    reads it back.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *cluster_by, *sort_by).sortWithinPartitions(*cluster_by, *sort_by)
    return replace_table(laid_out, path)


def replace_named_table(df: DataFrame, name: str, comment: str | None = None) -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` (Parquet) and return the stored table."""
    writer = df.write.mode("overwrite").format("parquet")
    if comment:
        writer = writer.option("comment", comment)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table stands at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.schema("id long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def source_version(table: DataFrame) -> str:
    """A name for the present state of the files that ``table`` reads: it changes with their names, sizes and times.

    No column is read, and files count as a sum of hashes, however many there are.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    count, hashes = files.agg(F.count(F.lit(1)), F.coalesce(total, F.lit(0)).cast("string")).first()
    return f"{count}_{hashes.replace('-', 'm')}"
