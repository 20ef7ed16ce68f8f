"""Near-duplicate documents by weighted shingles.

A document is its set of five-word shingles, each weighted by how often it occurs
there and by how rare its words are in the corpus.  Improved consistent weighted
sampling turns the set into samples that two documents share with a probability
equal to their weighted Jaccard similarity.  Documents that agree in a whole band
of samples are candidates, and their exact similarity decides.

Exact copies (equal words) are set aside first, so a text copied a million times
is compared once.  In the first bands, the documents of a bucket are compared with
one of them, which joins most of a large group of copies.  From then on whole
groups are compared: a bucket that holds several groups lets some members of each
meet members of the others, until no further link is found.  That joins most
groups cheaply.  What is still apart then is compared exactly: all documents that
share a bucket with another group are joined on the shingles that the fewest
groups share, of which near copies have at least one in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components, gathered
from ledgerlens.llm.sieve import passes, sieve
from ledgerlens.llm.words import chunks, ngram_hashes, word_hasher
from ledgerlens.warehouse import output_dir, shared_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two documents of similarity 0.8 share no band with a probability of 0.0002.
BANDS, ROWS = 16, 4
#: Words are counted in so many bins, so that the table of their weights has a fixed size.
WORD_BINS = 1 << 16
#: Bands whose buckets are compared with their centres first.
FIRST_BANDS = 4
#: In a bucket with up to so many groups each group meets each other; in one with more, each meets the largest.
FEW_GROUPS = 6
#: Members of a group that another group of the same bucket is compared with at a time.  Links that they miss are found exactly afterwards.
MET_MEMBERS = 2
#: Words of documents that are worked on at a time.
CHUNK_WORDS = 200_000
#: Rows of words or shingles, some thousand bytes each, that Spark reads or hands to Python at a time.
BATCH_ROWS = 1000
#: Documents whose shingles a task holds as numbers at a time.
DOCS_AT_A_TIME = 500
#: Shingles are counted in so many bins to find those that few groups share.
SHINGLE_BINS = 1 << 20
#: The least similarity, with room for rounding, by which pairs are left out unseen.
LEAST = SIMILARITY * (1 - 1e-5)


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Actions in this block keep at most ``BATCH_ROWS`` rows of a task together; the session's settings return afterwards.

    Spark's own sizes suit short rows.  With whole documents in them each batch takes
    many times their bytes, in the JVM as well as in Python.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, rows in before.items():
            spark.conf.set(name, min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS)
        yield
    finally:
        for name, rows in before.items():
            spark.conf.set(name, rows)


def hashed_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``, the hashes of the text's words, one after the other; texts are read only here."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch, texts in chunks(batches):
            words, ends = hasher.hashes(texts)
            offsets = np.concatenate(([0], ends * 8)).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(words)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data], ["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, words binary")


def _word_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Record batches cut to about ``CHUNK_WORDS`` words, with all their words and each document's end."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("words")
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 8
        words = np.frombuffer(column.buffers()[2] or b"", np.uint64, int(ends[-1]))
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_WORDS, side="right")) - 1)
            yield batch.slice(first, last - first), words[ends[first] : ends[last]], (ends[first + 1 : last + 1] - ends[first]).astype(np.int64)
            first = last


def word_weights(hashed: DataFrame) -> np.ndarray:
    """A weight from 1 (in every document) to 2 (in one) for each bin of words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BINS + 1, dtype=np.int64)
        for _, words, ends in _word_chunks(batches):
            bins = (words >> np.uint64(48)).astype(np.int64) + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) * WORD_BINS
            total[:-1] += np.bincount(np.unique(bins) % WORD_BINS, minlength=WORD_BINS)
            total[-1] += len(ends)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    counted = hashed.select("words").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(WORD_BINS + 1)
    for r in counted:
        n[r["bin"]] = r["n"]
    return (2 - np.log1p(n[:-1]) / np.log1p(max(1, n[-1]))).astype(np.float32)


def weighted_shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct shingles in ascending order, and their weights.  Shorter documents are one shingle."""
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    upto = np.concatenate(([0.0], np.cumsum(weights[(words >> np.uint64(48)).astype(np.int64)], dtype=np.float64)))
    found, first, times = np.unique(ngram_hashes(words, n), return_index=True, return_counts=True)
    return found, (times * (upto[first + n] - upto[first]) / n).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling of many sets at a time.

    The random numbers of a shingle are drawn from its hash: two from a gamma
    distribution of shape 2 and one uniform, per sample.
    """

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 1):
        draw = np.random.default_rng(seed)
        self._odd = draw.integers(1 << 62, size=samples, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        # Quantiles of the gamma distribution of shape 2, solved from its distribution function 1 - (1 + x) exp(-x).
        at, x = (np.arange(4096) + 0.5) / 4096, np.ones(4096)
        for _ in range(60):
            x = np.maximum(x + (at - 1 + (1 + x) * np.exp(-x)) / np.maximum(x * np.exp(-x), 1e-12), x / 4)
        self._gamma, self._log_gamma = x.astype(np.float32), np.log(x).astype(np.float32)

    def samples(self, shingles: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row of samples per set; sets lie one after the other and aren't empty."""
        starts = np.concatenate(([0], ends[:-1]))
        out = np.empty((len(ends), len(self._odd)), dtype=np.uint64)
        log_weight, place = np.log(weights), np.arange(len(shingles), dtype=np.uint64)
        for k, odd in enumerate(self._odd):
            h = shingles * odd
            h ^= h >> np.uint64(31)
            r = self._gamma[(h >> np.uint64(52)).astype(np.int32)]
            c = self._log_gamma[((h >> np.uint64(40)) & np.uint64(4095)).astype(np.int32)]
            b = ((h >> np.uint64(16)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
            t = np.floor(log_weight / r + b)
            a = c - r * (t - b + 1)
            order = a.view(np.uint32)
            order = np.where(a < 0, ~order, order | np.uint32(1 << 31)).astype(np.uint64)
            best = (np.minimum.reduceat((order << np.uint64(32)) | place, starts) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            out[:, k] = shingles[best] + t[best].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return out


def signatures(hashed: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal words) and ``bands`` of every document; NULL if it has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch, words, ends in _word_chunks(batches):
            sets, keys, rows = [], [], []
            for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                if a < b:
                    sets.append(weighted_shingles(words[a:b], weights))
                    order = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                    keys.append(int(np.bitwise_xor.reduce((words[a:b] ^ order) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)))
                    rows.append(i)
            bands = np.empty((len(sets), BANDS), dtype=np.int64)
            first = 0
            while first < len(sets):  # sets of some 50,000 shingles at a time stay in the processor's cache
                last, size = first, 0
                while last < len(sets) and (size < 50_000 or last == first):
                    size, last = size + len(sets[last][0]), last + 1
                part = sets[first:last]
                drawn = sampler.samples(np.concatenate([s for s, _ in part]), np.concatenate([w for _, w in part]), np.cumsum([len(s) for s, _ in part]))
                bands[first:last] = ngram_bands(drawn)
                first = last
            drawn = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            place = np.full(len(ends), -1)
            place[rows] = np.arange(len(rows))
            at = pa.array(place, pa.int64(), mask=place < 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.int64()).take(at), drawn.take(at)], ["doc_id", "key", "bands"])

    return hashed.mapInArrow(run, "doc_id long, key long, bands array<long>")


def ngram_bands(samples: np.ndarray) -> np.ndarray:
    """One hash for each band of samples; the same samples in another band give another hash."""
    total = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0xD6E8FEB86659FD93) + np.zeros((len(samples), 1), np.uint64)
    for i in range(ROWS):
        total = (total ^ samples[:, i::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _shingle_table(hashed: DataFrame, wanted: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``shingles`` and ``weights`` of the documents in ``wanted`` (and a few others)."""
    flags = sieve(wanted.select(F.xxhash64("doc_id").alias("h")), "h")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            some = whole.filter(pa.array(passes(flags, whole.column("h").to_numpy(zero_copy_only=False))))
            for batch, words, ends in _word_chunks([some]):
                sets = [weighted_shingles(words[a:b], weights) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                shingles = pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() for s, _ in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), shingles, pa.array([w.astype("<f4").tobytes() for _, w in sets], pa.binary())], ["doc_id", "shingles", "weights"])

    return hashed.select("doc_id", F.xxhash64("doc_id").alias("h"), "words").mapInArrow(run, "doc_id long, shingles binary, weights binary")


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Weighted Jaccard similarity of two documents, or the plain one of their shingles if that is higher.

    A changed word is often a rare one, whose weight would part copies that share
    four fifths of their shingles.
    """
    x, y = np.frombuffer(a[0], "<u4"), np.frombuffer(b[0], "<u4")
    v, w = np.frombuffer(a[1], "<f4"), np.frombuffer(b[1], "<f4")
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    low = np.minimum(v[same], w[at[same]]).sum()
    n = same.sum()
    return float(max(low / (v.sum() + w.sum() - low), n / (len(x) + len(y) - n)))


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``a_group`` and ``b_group``, as ``a`` and ``b``, of the pairs of documents whose similarity reaches the threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_docs(batches):
            columns = [batch.column(c).to_pylist() for c in ("sa", "wa", "sb", "wb")]
            like = [similarity((sa, wa), (sb, wb)) >= SIMILARITY for sa, wa, sb, wb in zip(*columns, strict=True)]
            yield batch.select(["a_group", "b_group"]).filter(pa.array(like, pa.bool_()))

    # Only shingles of documents in the pairs are worth a shuffle, and both joins can use the same one.
    needed = shingles.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id", "left_semi")
    one, two = (needed.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}"), F.col("weights").alias(f"w{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select("a_group", "b_group", "sa", "wa", "sb", "wb").mapInArrow(run, "a long, b long")


def _first_pairs(texts: DataFrame, folder: str) -> DataFrame:
    """Documents with the centres of their buckets in the first bands; each is its own group so far."""
    bucketed = texts.select("doc_id", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("bucket"))
    centres = bucketed.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"))
    centres.where("n > 1").select("bucket", "centre").write.parquet(folder)
    centres = texts.sparkSession.read.parquet(folder)
    met = bucketed.join(centres, "bucket").where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    return met.select("a", "b", F.col("a").alias("a_group"), F.col("b").alias("b_group"))


def _in_mixed_buckets(placed: DataFrame, folder: str) -> DataFrame:
    """The rows of ``placed`` (``doc_id``, ``group``, ``bucket``) whose bucket holds several groups."""
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    mixed.select("bucket").write.parquet(folder)
    return placed.join(placed.sparkSession.read.parquet(folder), "bucket").select("doc_id", "group", "bucket")


def _groups_by_bucket(placed: DataFrame) -> DataFrame:
    """``bucket``, ``group``, its ``size`` there and ``some`` of its members."""
    some = F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", "bucket", F.lit(i))) for i in range(MET_MEMBERS)))
    return placed.groupBy("bucket", "group").agg(F.count("*").alias("size"), some.alias("some"))


def _relabelled(parts: DataFrame, joined: DataFrame, turn: int) -> DataFrame:
    """``parts`` after their groups were ``joined`` to larger ones, each with members drawn anew."""
    parts = parts.join(joined, F.col("group") == F.col("node"), "left").withColumn("into", F.coalesce("component", "group"))
    some = F.array(*(F.min_by(F.col("some")[i], F.xxhash64("group", "bucket", F.lit(turn * MET_MEMBERS + i))) for i in range(MET_MEMBERS)))
    return parts.groupBy("bucket", F.col("into").alias("group")).agg(F.sum("size").alias("size"), some.alias("some"))


def _group_pairs(parts: DataFrame) -> DataFrame:
    """Pairs of documents from different groups of a bucket."""
    largest = parts.groupBy("bucket").agg(F.count("*").alias("groups"), F.max(F.struct("size", "group", "some")).alias("other")).where("groups > 1")
    beside = parts.join(largest, "bucket")
    few = beside.where(F.col("groups") <= FEW_GROUPS)
    mates = few.groupBy("bucket").agg(F.collect_list(F.struct("size", "group", "some")).alias("others"))
    few = few.join(mates, "bucket").select("group", "some", F.explode("others").alias("other")).where(F.col("group") < F.col("other.group"))
    many = beside.where((F.col("groups") > FEW_GROUPS) & (F.col("group") != F.col("other.group"))).select("group", "some", "other")
    member = lambda some, group, i: F.struct(F.col(some)[i].alias("id"), F.col(group).alias("group"))
    ends = F.array(*(F.sort_array(F.array(member("some", "group", i), member("other.some", "other.group", i))) for i in range(MET_MEMBERS)))
    met = few.union(many).select(F.explode(ends).alias("ends")).select(*(F.col("ends")[i][c].alias(n) for i, c, n in ((0, "id", "a"), (1, "id", "b"), (0, "group", "a_group"), (1, "group", "b_group"))))
    return met.dropDuplicates(["a", "b"])


def _few_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record batches, cut to ``DOCS_AT_A_TIME`` rows; none is empty."""
    for batch in batches:
        for first in range(0, batch.num_rows, DOCS_AT_A_TIME):
            yield batch.slice(first, DOCS_AT_A_TIME)


def _crossings(apart: DataFrame) -> np.ndarray:
    """For each bin of shingles, how many pairs of documents from different groups share one; 0 if none does."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_docs(batches):
            sets = [np.frombuffer(s, "<u4") for s in batch.column("shingles").to_pylist()]
            groups = np.repeat(batch.column("group").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).astype(np.int64)), pa.array(groups)], ["shingle", "group"])

    shared = apart.select("group", "shingles").mapInArrow(run, "shingle long, group long").groupBy("shingle", "group").agg(F.count("*").cast("double").alias("n"))
    pairs = shared.groupBy("shingle").agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("pairs"))
    found = pairs.where("pairs > 0").groupBy((F.col("shingle") % SHINGLE_BINS).alias("bin")).agg(F.sum("pairs").alias("pairs")).toArrow()
    crossings = np.zeros(SHINGLE_BINS)
    crossings[found.column("bin").to_numpy()] = found.column("pairs").to_numpy()
    return crossings


def telling_shingles(shingles: np.ndarray, weights: np.ndarray, crossings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a document of which each near copy in another group has at least one among its own.

    All documents order their shingles alike.  Copies share more than the last
    ones together weigh, so they share one of those before.  With each shingle
    comes how many there are from it on, and their weight.
    """
    cost = crossings[shingles % SHINGLE_BINS]
    order = np.lexsort((shingles, cost))
    left, heavy = np.arange(len(order), 0, -1), np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
    told = ((left >= LEAST * left[:1]) | (heavy >= LEAST * heavy[:1])) & (cost[order] > 0)
    return shingles[order[told]], left[told], heavy[told]


def _exact_pairs(apart: DataFrame, folder: str) -> DataFrame:
    """All pairs of documents from different groups that can be near copies."""
    crossings = _crossings(apart)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_docs(batches):
            shingles = [np.frombuffer(s, "<u4") for s in batch.column("shingles").to_pylist()]
            weights = [np.frombuffer(w, "<f4") for w in batch.column("weights").to_pylist()]
            told = [telling_shingles(s, w, crossings) for s, w in zip(shingles, weights, strict=True)]
            of = pa.array(np.repeat(np.arange(len(told)), [len(t) for t, _, _ in told]))
            size, weight = pa.array([len(s) for s in shingles], pa.int64()), pa.array([w.sum(dtype=np.float64) for w in weights], pa.float64())
            columns = [np.concatenate(c).astype(k) for c, k in zip(zip(*told, strict=True), (np.int64, np.int64, np.float64), strict=True)]
            columns += [c.take(of) for c in (batch.column("doc_id"), batch.column("group"), size, weight)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["shingle", "left", "heavy", "doc_id", "group", "size", "weight"])

    apart.mapInArrow(run, "shingle long, left long, heavy double, doc_id long, group long, size long, weight double").write.parquet(folder)
    told = apart.sparkSession.read.parquet(folder)
    # From the first shingle that two copies share, both have at least their common part left.
    enough = lambda rest, whole: F.least(f"a.{rest}", f"b.{rest}") >= F.lit(LEAST / (1 + LEAST)) * (F.col(f"a.{whole}") + F.col(f"b.{whole}"))
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") < F.col("b.group"))
    met = told.alias("a").join(told.alias("b"), same & (enough("left", "size") | enough("heavy", "weight")))
    return met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.group").alias("a_group"), F.col("b.group").alias("b_group")).distinct()


def _regrouped(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` that their ``group`` has in ``joined``; a group without one stays."""
    names = joined.select(F.col("node").alias("group"), "component")
    return rows.join(names, "group", "left").withColumn("group", F.coalesce("component", "group")).select(rows.columns)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents that are its near copies, or copies of those.

    Copies share five-word shingles with a similarity of at least 0.8.  A
    document without words, or without an id, is in a class of its own.
    """
    with short_batches(docs.sparkSession):
        return _classes(docs)


def _classes(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    shared_dir(spark)
    out = output_dir(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    hashed = stored(hashed_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "words")
    weights = word_weights(hashed)
    every = stored(signatures(hashed, weights), "signatures")
    comparable = F.col("key").isNotNull() & F.col("doc_id").isNotNull()
    signed = every.where(comparable)
    # Equal words have equal bands.
    texts = stored(signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "texts")

    pairs = stored(_first_pairs(texts, f"{out}/centres"), "first_pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    found = components(gathered(_verified(pairs, stored(_shingle_table(hashed, ids, weights), "first_shingles"))))
    # Groups only grow from here on, so a bucket with one group needs no second look.
    texts = stored(_regrouped(texts.withColumn("group", F.col("doc_id")), found), "grouped")
    placed = texts.select("doc_id", "group", F.explode("bands").alias("bucket"))
    placed = stored(_in_mixed_buckets(placed, f"{out}/mixed_buckets"), "placed")
    parts = stored(_groups_by_bucket(placed), "parts")
    shingles = stored(_shingle_table(hashed, parts.select(F.explode("some").alias("doc_id")), weights), "shingles")

    # Each turn joins groups; only buckets that hold one of the joined groups are gone through again.
    links, turn = None, 0
    while True:
        pairs = _group_pairs(parts)
        if turn:
            pairs = pairs.join(spark.read.parquet(*(f"{out}/pairs/{t}" for t in range(turn))).select("a", "b"), ["a", "b"], "left_anti")
        found = gathered(_verified(stored(pairs, f"pairs/{turn}"), shingles))
        if found.isEmpty():
            break
        links, turn = found if links is None else links.union(found), turn + 1
        joined = stored(components(found), f"joined/{turn}")
        changed = parts.join(joined, F.col("group") == F.col("node"), "left_semi").select("bucket").distinct()
        parts = stored(_relabelled(parts.join(changed, "bucket", "left_semi"), joined, turn), f"parts_again/{turn}")
    classes = texts.select("key", "group")
    if links is not None:
        joined = stored(components(gathered(links)), "joined_groups")
        classes, placed = _regrouped(classes, joined), stored(_regrouped(placed, joined), "placed_again")

    apart = stored(_in_mixed_buckets(placed, f"{out}/mixed_again").select("doc_id", "group").distinct(), "apart")
    apart = stored(_shingle_table(hashed, apart, weights).join(apart, "doc_id"), "apart_shingles")
    found = gathered(_verified(stored(_exact_pairs(apart, f"{out}/telling"), "exact_pairs"), apart))
    if not found.isEmpty():
        classes = _regrouped(classes, components(found))
    classes = stored(classes.withColumnRenamed("group", "class_id"), "classes")
    found = signed.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id")
    return found.union(every.where(~comparable).select("doc_id", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns; repeated rows stay once."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
