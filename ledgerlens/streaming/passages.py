"""A searchable index of document chunks, fed by a stream.

Many documents repeat each other's chunks.  A chunk's postings are stored once, under
a hash of its text, by the first batch that brings the text.  Who owns the text is
kept apart: of all documents seen so far it is the one with the lowest id, so a later
batch can change the owner, and with it language and source, without touching
postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.text import has_token, tokens
from ledgerlens.operators.search import LexicalIndex, bm25_scores, chunk_text
from ledgerlens.streaming.tables import read_batches, read_table_stream, write_batch

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
POSTINGS = "text_hash binary, term string, tf int, doc_length int"
OWNERS = "text_hash binary, doc_length int, doc_id bigint, chunk_index int, lang string, source string"
WORDS = "text_hash binary, doc_id bigint, chunk_index int, lang string, source string, words array<string>"
_OWNER = ("doc_id", "chunk_index", "lang", "source")


def index_documents(rows: DataFrame, out_dir: str, batch: int, size: int = 1500, overlap: int = 200) -> None:
    """Add one batch of documents to the chunk index at ``out_dir``.

    Its distinct chunks are cut into words once and stored, as two tables follow from them.
    The owners come last: until they are written, readers pass over the batch's postings.
    """
    spark = rows.sparkSession
    chunks = chunk_text(rows, "doc_id", "text", size, overlap, keep=["lang", "source"]).where(has_token(F.col("chunk_text")))
    distinct = chunks.groupBy(F.unhex(F.substring(F.sha2("chunk_text", 256), 1, 32)).alias("text_hash")).agg(
        F.min(F.struct(*_OWNER)).alias("_owner"), F.any_value("chunk_text").alias("chunk_text")
    )
    write_batch(distinct.select("text_hash", "_owner.*", tokens(F.col("chunk_text")).alias("words")), f"{out_dir}/words", batch)
    stored = read_batches(spark, f"{out_dir}/words", WORDS).where(F.col("batch") == batch).withColumn("doc_length", F.size("words"))
    known = read_batches(spark, f"{out_dir}/owners", OWNERS, before=batch).select("text_hash")
    new = stored.join(known, "text_hash", "left_anti").select("text_hash", "doc_length", F.explode("words").alias("term"))
    postings = new.groupBy("text_hash", "term", "doc_length").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    write_batch(postings.select("text_hash", "term", "tf", "doc_length"), f"{out_dir}/postings", batch)
    write_batch(stored.select("text_hash", "doc_length", *_OWNER), f"{out_dir}/owners", batch)


def read_passages(spark: SparkSession, out_dir: str) -> LexicalIndex:
    """The index over all batches, by ``text_hash``, with each chunk's owner as payload."""
    stored = read_batches(spark, f"{out_dir}/owners", OWNERS)
    owners = stored.groupBy("text_hash", "doc_length").agg(F.min(F.struct(*_OWNER)).alias("_owner"))
    complete = F.broadcast(stored.select("batch").distinct())  # one row per batch
    postings = read_batches(spark, f"{out_dir}/postings", POSTINGS).join(complete, "batch", "left_semi").drop("batch")
    return LexicalIndex(("text_hash",), postings, owners.select("text_hash", "doc_length", "_owner.*"))


def best_per_source(index: LexicalIndex, query: str, k: int = 5, where: Column | None = None) -> DataFrame:
    """``source, hit_rank, doc_id, chunk_index, score``: each source's ``k`` best chunks for ``query``.

    ``where`` (a Column over ``doc_id``, ``chunk_index``, ``lang`` and ``source``) restricts
    what is returned, not the corpus statistics.
    """
    hits = bm25_scores(index, query).where("score > 0").join(index.documents, "text_hash")
    if where is not None:
        hits = hits.where(where)
    by_rank = Window.partitionBy("source").orderBy(F.col("score").desc(), "doc_id", "chunk_index")
    ranked = hits.withColumn("hit_rank", F.row_number().over(by_rank).cast("int")).where(F.col("hit_rank") <= k)
    return ranked.select("source", "hit_rank", "doc_id", "chunk_index", "score")


def refresh_passages(spark: SparkSession, source_path: str, out_dir: str, max_files: int | None = None) -> LexicalIndex:
    """Bring the chunk index at ``out_dir`` up to date with the documents read as a stream, and return it."""
    stream = read_table_stream(spark, source_path, StructType.fromDDL(DOCUMENTS), max_files)
    query = (
        stream.writeStream.foreachBatch(lambda rows, batch: index_documents(rows, out_dir, batch))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_passages(spark, out_dir)
