"""The corpus operators over a folder of Parquet tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import alignment, boilerplate, chat, decontamination, infilling, language_model, mixing, near_duplicates, pages, personal_data, quality, token_store, topk
from ledgerlens.warehouse import output_dir

#: File of the tokenizer within the folder that ``TOKENIZER_DIR`` names.
TOKENIZER = "byte_bpe_50k.json"
#: File of the tokenizer that it is aligned with.
OTHER_TOKENIZER = "piece_bpe_32k.model"
#: Sources that make a line boilerplate.  The documents come from some twenty, and one of them may hold much of the corpus.
BOILERPLATE_SOURCES = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is accepted."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of it that was found."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other embeddings of every twentieth embedding."""
    return topk.search_embeddings(_table(spark, folder, "embeddings"))


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return chat.repair(_table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, positions and checksums of all documents, read back from their compact files."""
    return store_tokens(spark, _table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to compact files and report per document what they hold."""
    path = output_dir(spark, "token_store")
    token_store.write_store(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return token_store.read_store(spark, path)


def near_duplicates_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    return boilerplate.remove_boilerplate(_table(spark, folder, "documents"), BOILERPLATE_SOURCES)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in fill-in-the-middle form, with checksums of the new text and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, folder, "documents"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, with a checksum of the aligned groups."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, OTHER_TOKENIZER)]
    aligned = alignment.align_texts(_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    out = output_dir(spark, "token_alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(f"{out}/aligned")
    aligned = spark.read.parquet(f"{out}/aligned")
    scored = alignment.score_links(aligned, alignment.count_pairs(aligned))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by a model of six sevenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = language_model.score_documents(_table(spark, folder, "documents"), ~held_out, output_dir(spark, "language_model"))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
