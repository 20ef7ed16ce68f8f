"""Find documents that hold passages of a benchmark, edited copies included.

Benchmark items and documents are cut into overlapping passages.  A scan of the
documents keeps the passages that share a seed with an item: four words in order,
next to each other or with one other word among them, so that a copy with every
third word changed still has seeds.  Each such pair is a candidate.  If the passage
has enough of the item's words at all, local alignment (Smith and Waterman) of both
tells how much of the item it holds, allowing for changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sieve import passes, sieve
from ledgerlens.llm.words import chunks, word_hasher
from ledgerlens.warehouse import output_dir, shared_dir

#: Places of a seed's words.  A seed means the same in every shape, so that an added or missing word is bridged as well.
SEED_SHAPES = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
#: Words of an item's and of a document's passages; passages begin at every half of that.
ITEM_WORDS, PASSAGE_WORDS = 96, 256
#: Share of an item's passage that must be found, in aligned score.
CONTAMINATED = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All seeds of a row of word hashes: where each begins and ends (exclusive), and its hash, by beginning."""
    starts, stops, hashes = [], [], []
    for shape in SEED_SHAPES:
        count = max(0, len(words) - shape[-1])
        total = np.zeros(count, dtype=np.uint64)
        for place in shape:
            total = (total ^ words[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        starts.append(np.arange(count))
        stops.append(np.arange(count) + shape[-1] + 1)
        hashes.append(total)
    start = np.concatenate(starts)
    by = np.argsort(start, kind="stable")
    return start[by], np.concatenate(stops)[by], np.concatenate(hashes)[by]


def passages(texts: DataFrame, key: str, words: int, flags: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``id``, ``digest`` (of the whole text), ``words`` and ``seeds`` (hashes) of overlapping passages.

    With ``flags``, sieves of the sought seeds and of their upper halves, only seeds that pass both, and passages with such seeds.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch, part in chunks(batches):
            ids, digests = batch.column("id").to_pylist(), batch.column("digest").to_pylist()
            all_words, ends = hasher.hashes(part)
            at, until, found = seeds(all_words)
            if flags is not None:
                hits = passes(flags[0], found) & passes(flags[1], found >> np.uint64(32))
                at, until, found = at[hits], until[hits], found[hits]
            rows = []
            for doc in np.unique(np.searchsorted(ends, at, side="right")):
                begin, end = (int(ends[doc - 1]) if doc else 0), int(ends[doc])
                for start in range(begin, end, words // 2):
                    stop = min(end, start + words)
                    near = slice(*np.searchsorted(at, (start, stop)))
                    inside = found[near][until[near] <= stop]
                    if len(inside):
                        rows.append((ids[doc], digests[doc], (all_words[start:stop] >> np.uint64(32)).astype("<u4").tobytes(), np.unique(inside).view(np.int64).tolist()))
                    if stop == end:
                        break
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "digest", "words", "seeds"])

    named = texts.select(F.col(key).cast("long").alias("id"), F.xxhash64("text").alias("digest"), "text")
    return named.mapInArrow(run, "id long, digest long, words binary, seeds array<long>")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """For each pair, the best local alignment's score as a share of the item's own."""
    long, wide = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), long), np.int64), np.full((len(items), wide), -1, np.int64)
    for i, (x, y) in enumerate(zip(items, passages, strict=True)):
        a[i, : len(x)], a[i, len(x) :], b[i, : len(y)] = x, -2, y
    place = np.arange(wide + 1, dtype=np.int32) * -GAP
    above, best = np.zeros((len(items), wide + 1), np.int32), np.zeros(len(items), np.int32)
    for i in range(long):
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(b == a[:, i : i + 1], MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + place, axis=1) - place  # gaps along the passage
        best = np.maximum(best, row.max(axis=1))
        above = row
    return best / (MATCH * np.array([len(x) for x in items]))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, least: float = CONTAMINATED) -> DataFrame:
    """``doc_id``, ``digest`` (``xxhash64`` of the text), ``item_id`` and ``score`` of texts that hold benchmark items."""
    spark = docs.sparkSession
    shared_dir(spark)
    out = output_dir(spark, "decontamination")
    # Passages get numbers as they are written, as ids may be missing or stand for several texts.
    numbered = lambda rows, name: rows.withColumn(name, F.monotonically_increasing_id())
    numbered(passages(benchmark, "item_id", ITEM_WORDS).distinct(), "item").write.parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    sought = items.select("item", F.explode("seeds").alias("seed"))
    flags = sieve(sought, "seed"), sieve(sought.select(F.shiftrightunsigned("seed", 32).alias("half")), "half")
    numbered(passages(docs, "doc_id", PASSAGE_WORDS, flags), "passage").write.parquet(f"{out}/passages")
    found = spark.read.parquet(f"{out}/passages")
    hits = found.select("passage", F.explode("seeds").alias("seed")).join(sought, "seed")
    hits.select("passage", "item").distinct().write.parquet(f"{out}/candidates")
    pairs = spark.read.parquet(f"{out}/candidates").join(found.select("passage", "id", "digest", "words"), "passage")
    both = pairs.join(items.select("item", F.col("id").alias("item_id"), F.col("words").alias("item_words")), "item")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [[np.frombuffer(x, "<u4") for x in batch.column(c).to_pylist()] for c in ("item_words", "words")]
                # No alignment scores more than the share of the item's words that the passage has.
                able = [np.isin(x, y).mean() >= least for x, y in zip(*texts, strict=True)]
                if not any(able):
                    continue
                batch, texts = batch.filter(pa.array(able, pa.bool_())), [list(compress(t, able)) for t in texts]
                named = [batch.column(c) for c in ("id", "digest", "item_id")]
                yield pa.RecordBatch.from_arrays([*named, pa.array(alignment_scores(*texts))], ["doc_id", "digest", "item_id", "score"])

    scored = both.select("id", "digest", "item_id", "item_words", "words").mapInArrow(run, "doc_id long, digest long, item_id long, score double")
    return scored.where(F.col("score") >= least)


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = CONTAMINATED) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` (up to 1) of documents that hold benchmark items.

    ``benchmark`` has ``item_id`` and ``text``.  Items of fewer than four words
    can't be told from chance and are not looked for.  NULL text is empty.  Documents
    and items without an id are compared like all others; those that share an id,
    or have none, share a row.
    """
    return contaminated_texts(docs, benchmark, least).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = CONTAMINATED) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Of documents that share an id, or have none, only those whose own text holds an item go.
    """
    leaks = contaminated_texts(docs, benchmark, least).select("doc_id", "digest").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.digest"))
    return docs.alias("d").join(leaks.alias("l"), same, "left_anti").select(docs.columns)
