"""Streams fed in several batches, out of order and with restarts, end equal to a full rebuild."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reference_sql
from ledgerlens.streaming import daily, passages, tables, upserts
from tests.comparing import assert_same_rows, rows_of_duck, rows_of_spark


def _split(spark, table_path: str, parts: int, seed: int) -> tuple[str, list]:
    """Write a table as ``parts`` files in a fresh folder, rows shuffled across files."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-src-")
    df = spark.read.parquet(table_path).withColumn("_part", F.floor(F.rand(seed) * parts).cast("int"))
    written = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path + ".d")
        written.append(path + ".d")
    return folder, written


def _stage(written: list, count: int) -> str:
    """A source folder exposing the first ``count`` batch files."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-in-")
    for i, d in enumerate(written[:count]):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(folder, f"{i:03d}-{name}"))
    return folder


def test_index_refresh_equals_rebuild_across_batches_and_restart(spark, sf001, duck001):
    _, written = _split(spark, os.path.join(sf001, "stg_call_center_log.parquet"), 5, seed=7)
    out = tempfile.mkdtemp(prefix="ledgerlens-index-")
    first = _stage(written, 3)
    upserts.search_index_refresh(spark, first, out, max_files=1)
    # Restart over a folder that now also holds the remaining files.
    for i, d in enumerate(written[3:], start=3):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(first, f"{i:03d}-{name}"))
    result = upserts.search_index_refresh(spark, first, out, max_files=1)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck001, reference_sql("search_index_build")))


def test_call_merge_replay_changes_nothing(spark, sf001, duck001):
    calls = spark.read.parquet(os.path.join(sf001, "stg_call_center_log.parquet"))
    out = tempfile.mkdtemp(prefix="ledgerlens-calls-")
    table = f"{out}/calls"
    halves = calls.randomSplit([0.5, 0.5], seed=3)
    upserts.merge_calls(halves[1], table, 0)
    upserts.merge_calls(halves[0], table, 1)
    upserts.merge_calls(halves[0], table, 1)
    upserts.merge_calls(halves[0], table, 2)
    result = upserts.read_calls(spark, table)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck001, reference_sql("call_stream_dedup")))


def test_daily_totals_count_late_and_repeated_rows_once(spark, sf001, duck001):
    _, written = _split(spark, os.path.join(sf001, "fact_transaction.parquet"), 4, seed=11)
    source = _stage(list(reversed(written)), 4)
    out = tempfile.mkdtemp(prefix="ledgerlens-daily-")
    result = daily.transaction_stream_daily(spark, source, out, max_files=1)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck001, reference_sql("transaction_stream_daily")))
    again = daily.transaction_stream_daily(spark, source, out, max_files=1)
    assert_same_rows(rows_of_spark(again), rows_of_duck(duck001, reference_sql("transaction_stream_daily")))


def _service(spark, source, out, max_files=None):
    index = passages.refresh_passages(spark, source, out, max_files)
    return passages.best_per_source(index, "thing thble", where=F.col("lang") == "en")


STREAMS = {
    "calls": ("stg_call_center_log", upserts.call_stream_dedup, "call_stream_dedup", 1),
    "index": ("stg_call_center_log", upserts.search_index_refresh, "search_index_build", 2),
    "daily": ("fact_transaction", daily.transaction_stream_daily, "transaction_stream_daily", 2),
    "passages": ("documents", _service, "marketing_search_service", 3),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_stopped_at_any_write_resume_to_a_full_rebuild(spark, sf001, duck001, monkeypatch, name):
    """The stream is stopped before and after each write of its second batch, and readers never see half of it."""
    table, run, sql, writes = STREAMS[name]
    _, written = _split(spark, os.path.join(sf001, f"{table}.parquet"), 3, seed=5)
    source, out = _stage(written, 3), tempfile.mkdtemp(prefix="ledgerlens-stopped-")
    plain, left = tables.write_batch, {"n": 0}

    def stopping(rows, path, batch):
        left["n"] -= 1
        if left["n"] == 0:
            raise RuntimeError("stopped before a write")
        plain(rows, path, batch)
        if left["n"] == 1:
            raise RuntimeError("stopped after a write")

    for module in (upserts, daily, passages):
        monkeypatch.setattr(module, "write_batch", stopping)
    for stop in range(writes + 1, 2 * writes + 2):
        left["n"] = stop if stop == writes + 1 else stop - writes
        with pytest.raises(Exception, match="stopped"):
            run(spark, source, out, max_files=1)
    monkeypatch.undo()
    for _ in range(2):
        result = run(spark, source, out, max_files=1)
        assert_same_rows(rows_of_spark(result), rows_of_duck(duck001, reference_sql(sql)))


def test_a_repeated_chunk_goes_to_the_lowest_document(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string"
    out = str(tmp_path)
    passages.index_documents(spark.createDataFrame([(5, "red thing", "en", "b"), (6, "thing", "en", None), (7, " . ", "en", "b")], schema), out, 0)
    passages.index_documents(spark.createDataFrame([(2, "red thing", "fr", "a"), (9, "thing", "en", "c"), (8, "blue", "en", None)], schema), out, 1)
    index = passages.read_passages(spark, out)
    assert index.documents.count() == 3 and index.postings.count() == 4
    assert [tuple(r)[:4] for r in passages.best_per_source(index, "thing").orderBy("doc_id").collect()] == [("a", 1, 2, 0), (None, 1, 6, 0)]
    english = passages.best_per_source(index, "thing", where=F.col("lang") == "en").collect()
    everything = {r.doc_id: r.score for r in passages.best_per_source(index, "thing").collect()}
    assert [(r.doc_id, r.score) for r in english] == [(6, everything[6])]
