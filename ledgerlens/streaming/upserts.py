"""Latest-version upserts from a stream: the call table and the call transcript index.

A staged call may arrive several times, in any order.  The copy with the latest
``load_timestamp`` is the live one.  Batches only add what they bring; readers keep
the live copies, so that a batch costs what its own rows cost, however large the
tables have grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.operators.search import build_index
from ledgerlens.plans.prepare import latest_staged_calls
from ledgerlens.streaming.tables import read_batches, read_table_stream, write_batch

CALLS = "stg_call_center_log"
POSTINGS = "call_id string, term string, tf int, doc_length int"
VERSIONS = "call_id string, load_timestamp timestamp_ntz"


def merge_calls(rows: DataFrame, table_path: str, batch: int) -> None:
    """Merge one batch of staged calls into the call table: its latest copy of each call."""
    write_batch(latest_staged_calls(rows), table_path, batch)


def read_calls(spark: SparkSession, table_path: str) -> DataFrame:
    """The call table: the latest copy of each call over all batches."""
    return latest_staged_calls(read_batches(spark, table_path, schemas.TABLE_DDL[CALLS]))


def call_stream_dedup(spark: SparkSession, source_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Upsert the staged call log, read as a stream, into ``<out_dir>/calls``; return the table.

    Runs every available file (``availableNow``) and stops; the checkpoint under
    ``out_dir`` makes a rerun resume where the last run ended.
    """
    table = f"{out_dir}/calls"
    stream = read_table_stream(spark, source_path, schemas.schema(CALLS), max_files)
    query = (
        stream.writeStream.foreachBatch(lambda rows, batch: merge_calls(rows, table, batch))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_calls(spark, table)


def index_calls(rows: DataFrame, out_dir: str, batch: int) -> None:
    """Add one batch of staged calls to the transcript index at ``out_dir``.

    The versions come last: until they are written, readers pass over the batch's postings.
    """
    calls = latest_staged_calls(rows)
    write_batch(build_index(calls, ["call_id"], "call_transcript", unique_ids=True).postings, f"{out_dir}/postings", batch)
    write_batch(calls.select("call_id", "load_timestamp"), f"{out_dir}/versions", batch)


def read_call_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """``call_id, term, tf, doc_length`` of each call's live copy.

    A call's postings count only from the batch that brought its live copy.  Few calls are
    staged again, so the outdated ones are a small side of the join.
    """
    versions = read_batches(spark, f"{out_dir}/versions", VERSIONS)
    live = versions.groupBy("call_id").agg(F.max(F.struct("load_timestamp", "batch")).alias("_live"), F.count(F.lit(1)).alias("_copies"))
    restaged = live.where("_copies > 1").select("call_id", "_live.batch")
    outdated = versions.select("call_id", "batch").join(restaged.withColumnRenamed("batch", "_live"), "call_id").where("batch != _live")
    postings = read_batches(spark, f"{out_dir}/postings", POSTINGS)
    complete = F.broadcast(versions.select("batch").distinct())  # one row per batch
    current = postings.join(complete, "batch", "left_semi").join(outdated, ["call_id", "batch"], "left_anti")
    return current.select("call_id", "term", "tf", "doc_length")


def search_index_refresh(
    spark: SparkSession, source_path: str, out_dir: str, max_files: int | None = None, trigger_seconds: int | None = None
) -> DataFrame | StreamingQuery:
    """Keep the transcript index at ``out_dir`` equal to a full rebuild of the live calls.

    With ``trigger_seconds`` the stream keeps running on that processing-time trigger (the
    freshness target) and the running query is returned; otherwise it processes what is
    available, stops and returns the index.
    """
    stream = read_table_stream(spark, source_path, schemas.schema(CALLS), max_files)
    writer = stream.writeStream.foreachBatch(lambda rows, batch: index_calls(rows, out_dir, batch))
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_seconds:
        return query
    query.awaitTermination()
    return read_call_index(spark, out_dir)
