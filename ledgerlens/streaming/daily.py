"""Daily transaction totals maintained from a stream, late and repeated rows included.

A transaction belongs to the day of its date key however late it arrives, so no
watermark drops anything.  Each batch stores the keys of the transactions that no
earlier batch had, and adds their totals per day; a day's totals are the sum of what
the batches added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.streaming.tables import read_batches, read_table_stream, write_batch

KEYS = "transaction_date_key bigint, transaction_key bigint, transaction_amount decimal(18,2), anomaly_flag boolean"
DAILY = "transaction_date_key bigint, transaction_count bigint, total_amount decimal(38,2), flagged_count bigint"


def add_transactions(rows: DataFrame, out_dir: str, batch: int) -> None:
    """Add one batch of transactions to the totals at ``out_dir``.

    Keys are stored by day, and only the days from the batch's first to its last are searched for repeats.
    """
    spark = rows.sparkSession
    rows = rows.select("transaction_date_key", "transaction_key", "transaction_amount", "anomaly_flag").where(F.col("transaction_date_key").isNotNull()).dropDuplicates(["transaction_date_key", "transaction_key"])
    first, last = rows.agg(F.min("transaction_date_key"), F.max("transaction_date_key")).first()
    earlier = read_batches(spark, f"{out_dir}/keys", KEYS, before=batch).where(F.col("transaction_date_key").between(F.lit(first), F.lit(last)))
    new = rows.join(earlier, ["transaction_date_key", "transaction_key"], "left_anti")
    write_batch(new.repartitionByRange("transaction_date_key", "transaction_key").sortWithinPartitions("transaction_date_key"), f"{out_dir}/keys", batch)
    stored = read_batches(spark, f"{out_dir}/keys", KEYS).where(F.col("batch") == batch)
    totals = stored.groupBy("transaction_date_key").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_if(F.col("anomaly_flag") == F.lit(True)).alias("flagged_count"),
    )
    write_batch(totals, f"{out_dir}/daily", batch)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """``transaction_date_key, transaction_count, total_amount, flagged_count`` over all batches."""
    added = read_batches(spark, f"{out_dir}/daily", DAILY)
    return added.groupBy("transaction_date_key").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("flagged_count").alias("flagged_count"),
    )


def transaction_stream_daily(spark: SparkSession, source_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain daily totals under ``out_dir`` from the transaction table read as a stream; return them."""
    stream = read_table_stream(spark, source_path, schemas.schema("fact_transaction"), max_files)
    query = (
        stream.writeStream.foreachBatch(lambda rows, batch: add_transactions(rows, out_dir, batch))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily(spark, out_dir)
