"""Log-probabilities of texts under a hierarchical Pitman-Yor model of their words.

A word is drawn in the restaurant of its history.  A history is what the word before
ends in: its last four letters, of which there are ``FINE`` classes; their parents are
the ``COARSE`` classes of its last two letters; the parent of all of these is one root,
which draws from even shares for every known word and one more for all others.  A text
begins after an end.

All training texts are counted.  Every distinct word's customers stay together in one
of many buckets, so that a word's seating at all levels is sampled in one place; what
restaurants need to know of each other are their totals, and there are no more of those
than classes.  Each pass over the buckets seats all customers anew by Gibbs sampling
given the totals of the pass before.

Texts travel in blocks: a block asks each bucket for its own distinct words and
histories, and only these are answered.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import TABLE_WORDS, WordCodes

COARSE, FINE = 64, 1024
#: A restaurant's pull towards its parent, besides the discount (which is estimated).
STRENGTH = 1.0
#: Customers of a dish up to which the ways to seat them are kept in a table.
FEW = 256
#: Points of the integral that counts the ways to seat more customers, and how far it reaches.
POINTS, REACH = 64, 4.0
#: Seatings of all levels in a pass, and how many of them at the end are averaged.
ROUNDS, KEPT = 4, 3
#: Passes over all buckets.
PASSES = 2
#: Characters after which a block ends with its current document.
BLOCK_CHARS = 8_000_000
#: Words and histories that a bucket is asked for, about.
BUCKET_ITEMS = 500_000

END = b""
_U64 = np.uint64


class WordTable:
    """Texts to arrays of word hashes and of the classes that words put their successors in."""

    def __init__(self) -> None:
        self._codes = WordCodes()
        self._hashes, self._classes = np.zeros(1024, _U64), np.zeros(1024, np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' words (A to Z in lower case, cut at ASCII white space, an end after each text), their histories and each text's size."""
        if len(self._codes) > TABLE_WORDS:
            self.__init__()
        look, codes, sizes = self._codes.__getitem__, [look_end := self._codes[END]], []
        for text in texts:
            words = text.lower().split()
            codes.extend(map(look, words))
            codes.append(look_end)
            sizes.append(len(words) + 1)
        if new := self._codes.take_new():
            known = len(self._codes) - len(new)
            if len(self._codes) > len(self._hashes):
                self._hashes, self._classes = np.resize(self._hashes, 2 * len(self._codes)), np.resize(self._classes, 2 * len(self._codes))
            self._hashes[known : len(self._codes)] = [int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little") for w in new]
            self._classes[known : len(self._codes)] = [zlib.crc32(w[-2:]) % COARSE * (FINE // COARSE) + zlib.crc32(w[-4:]) % (FINE // COARSE) for w in new]
        found = np.array(codes, np.int64)
        return self._hashes[found[1:]], self._classes[found[:-1]].astype(np.uint16), np.array(sizes, np.int64)


@cache
def _word_table() -> WordTable:
    """One table for all tasks of a Python worker."""
    return WordTable()


def distinct(words: np.ndarray, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, and the place of each given pair among them."""
    order = np.lexsort((histories, words))
    w, h = words[order], histories[order]
    new = np.ones(len(w), dtype=bool)
    new[1:] = (w[1:] != w[:-1]) | (h[1:] != h[:-1])
    place = np.empty(len(w), np.uint32)
    place[order] = np.cumsum(new) - 1
    return w[new], h[new], place


_BLOCK = "block string, doc_ids array<long>, training array<boolean>, sizes array<long>, tokens binary, items long, words binary, histories binary, counts binary"


def _make_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0

    def block() -> pa.RecordBatch:
        ids, training, sizes = ([x for part in held for x in part[k].tolist()] for k in (0, 1, 2))
        words, histories, place = distinct(*(np.concatenate([part[k] for part in held]) for k in (3, 4)))
        counts = np.bincount(place, np.repeat(training, sizes), len(words)).astype("<u4")
        row = [uuid.uuid4().hex, ids, training, sizes, place.tobytes(), len(words), words.tobytes(), histories.tobytes(), counts.tobytes()]
        kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.int64(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], [c.split()[0] for c in _BLOCK.split(", ")])

    for batch in batches:
        texts = batch.column("text").to_pylist()
        first = 0
        while first < len(texts):
            upto = first
            while upto < len(texts) and chars < BLOCK_CHARS:
                chars += len(texts[upto])
                upto += 1
            words, histories, sizes = _word_table().read(texts[first:upto])
            ids = np.array(batch.column("doc_id").slice(first, upto - first).to_pylist(), dtype=object)
            held.append((ids, np.array(batch.column("training").slice(first, upto - first).to_pylist(), dtype=bool), sizes, words, histories))
            first = upto
            if chars >= BLOCK_CHARS:
                yield block()
                held, chars = [], 0
    if held:
        yield block()


_BUCKET = (
    "bucket long, words binary, histories binary, counts binary, blocks array<string>, sizes array<long>, asked binary, "
    "n_tokens long, n_words long, n_once long, n_twice long"
)


def _bucket_of(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> _U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words), np.int64)


def _merge_bucket(part: pa.Table) -> pa.Table:
    """All blocks' questions to one bucket as one row: distinct words and histories with their counts, and who asked for which."""
    columns = {c: part.column(c).to_pylist() for c in ("bucket", "block", "words", "histories", "counts")}
    sizes = [len(x) // 8 for x in columns["words"]]
    words, histories, counts = (np.frombuffer(b"".join(columns[c]), kind) for c, kind in (("words", _U64), ("histories", np.uint16), ("counts", "<u4")))
    words, histories, asked = distinct(words, histories)
    counts = np.bincount(asked, counts, len(words)).astype(np.int64)
    by_word = np.add.reduceat(counts, np.flatnonzero(np.diff(words, prepend=~words[0])))
    row = [columns["bucket"][0], words.tobytes(), histories.tobytes(), counts.tobytes(), columns["block"], sizes, asked.tobytes()]
    row += [int(counts.sum()), int((by_word > 0).sum()), int((by_word == 1).sum()), int((by_word == 2).sum())]
    kinds = [pa.int64(), *[pa.binary()] * 3, pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), *[pa.int64()] * 4]
    return pa.table([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], [c.split()[0] for c in _BUCKET.split(", ")])


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that follow from the seeds and the step alone."""
    x = seeds + _U64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return ((x ^ (x >> _U64(31))) >> _U64(11)) * 2.0**-53


@cache
def _few_ways(discount: float) -> np.ndarray:
    """log of the weight of all ways to seat n customers (row) at t tables (column), up to ``FEW``; a table of size s weighs (1 - d)(2 - d)...(s - 1 - d)."""
    tables = np.arange(FEW + 1)
    ways = np.full((FEW + 1, FEW + 1), -np.inf)
    ways[1, 1] = 0
    with np.errstate(divide="ignore"):
        for n in range(1, FEW):
            ways[n + 1] = ways[n] + np.log(np.maximum(n - discount * tables, 0))
            ways[n + 1, 1:] = np.logaddexp(ways[n + 1, 1:], ways[n, :-1])
    return ways


def _many_ways(customers: np.ndarray, new_table: np.ndarray, discount: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Dishes (their places), the least number of tables of each, and the shares of that number and the next ones.

    The weight of t tables for n customers is the coefficient of z^n in (w / d (1 - (1 - z)^d))^t / t!.
    It is integrated along a parabola around the cut of (1 - z)^d, through the saddle point of the sum over t,
    or along the circle through that point where hardly any customers share a table.
    """
    n, rate, odds = customers + 1.0, new_table / discount, np.zeros(len(customers))
    for _ in range(12):  # Newton's method for x = 1 - z at the saddle, by the logarithm of x / (1 - x)
        miss = np.log(new_table / n) + (1 - discount) * np.log1p(np.exp(-odds)) - np.log1p(np.exp(odds))
        share = 1 / (1 + np.exp(-odds))
        odds = np.clip(odds + miss / ((1 - discount) * (1 - share) + share), -50, 30)
    saddle = np.maximum(1 / (1 + np.exp(-odds)), 1 / n)
    mean = rate * (1 - saddle**discount)
    spread = 8 * np.sqrt(np.maximum(mean - customers / (1 + (1 - discount) * (1 - saddle) / saddle), 0) + 1) + 12
    first = np.maximum(1, mean - spread).astype(np.int64)
    width = np.minimum(customers, mean + spread).astype(np.int64) - first + 1
    pull = (saddle / (1 - saddle)) ** 2
    bend = np.maximum(rate * discount * (1 - discount) * saddle**discount + (n - n * n / mean) * pull, pull)  # of one term's logarithm
    steps = (np.arange(POINTS) + 0.5) * REACH / POINTS
    circle = np.exp(1j * np.pi / REACH * steps)
    order = np.argsort(width, kind="stable")
    at = 0
    while at < len(order):
        part = order[at : at + 512]
        part = part[width[part] <= 1.2 * width[part[0]]]
        at += len(part)
        scale = 1 / np.sqrt(4 * bend[part] + 2 * n[part] * saddle[part])[:, None]
        turn = 1 + 1j * scale * np.sinh(steps)
        alone = (customers - mean < 45)[part, None]
        z = np.where(alone, circle / (1 + np.exp(odds[part, None])), 1 - saddle[part, None] * turn**2)
        each = rate[part, None] * (1 - (1 - z) ** discount)
        start = first[part, None].astype(float)
        log = start * np.log(each / start) + start - n[part, None] * np.log(z)
        term = np.exp(log - log.real.max(axis=1, keepdims=True)) * np.where(alone, circle, turn * np.cosh(steps))
        shares = np.empty((len(part), int(width[part].max())))
        for i in range(shares.shape[1]):
            shares[:, i] = term.real.sum(axis=1)
            term *= each / (start + i + 1)
        yield part, first[part], np.where(np.arange(shares.shape[1]) < width[part, None], np.maximum(shares, 0), 0)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables that each dish's customers sit at: one step of Gibbs sampling for all of them together.

    A customer joins a table by its size less ``discount``, or opens one by the weight
    ``new_table``.  The number of tables is drawn by the weight of all ways to seat every
    customer of the dish, however many there are.
    """
    tables = np.minimum(customers, 1)
    drawn = _uniform(seeds, 0)

    def draw(dishes: np.ndarray, first: np.ndarray | int, shares: np.ndarray) -> None:
        upto = shares.cumsum(axis=1)
        tables[dishes] = first + (upto[:, :-1] <= drawn[dishes, None] * upto[:, -1:]).sum(axis=1)

    few = np.flatnonzero((customers > 1) & (customers <= FEW))
    few = few[np.argsort(customers[few], kind="stable")]
    at = 0
    while at < len(few):
        least = int(customers[few[at]])
        upto = min(at + 1_000_000 // least, int(np.searchsorted(customers[few], least + least // 4, side="right")))
        dishes, counts = few[at:upto], np.arange(1, int(customers[few[upto - 1]]) + 1)
        logs = _few_ways(discount)[customers[dishes], 1 : len(counts) + 1] + np.log(new_table[dishes, None]) * counts
        draw(dishes, 1, np.exp(logs - logs.max(axis=1, keepdims=True)))
        at = upto
    many = np.flatnonzero(customers > FEW)
    if len(many):
        for part, first, shares in _many_ways(customers[many], new_table[many], discount):
            draw(many[part], first, shares)
    return tables


class Totals:
    """Customers and tables of every restaurant: the fine classes, then the coarse ones, then the root."""

    SIZE = FINE + COARSE + 1

    def __init__(self, customers: np.ndarray, tables: np.ndarray):
        self.customers, self.tables = customers, tables

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        at = [FINE, FINE + COARSE]
        return list(zip(np.split(self.customers, at), np.split(self.tables, at), strict=True))


class Bucket:
    """The dishes of one bucket at all levels, from the counts of distinct words and histories (sorted)."""

    def __init__(self, words: np.ndarray, histories: np.ndarray, counts: np.ndarray, n_words: int, discount: float):
        self._counts, self._even, self._discount = counts, 1 / (n_words + 1), discount
        coarse = histories.astype(np.int64) // (FINE // COARSE)
        new_word = np.diff(words, prepend=~words[:1]) != 0
        new_coarse = new_word | (np.diff(coarse, prepend=-1) != 0)
        self._coarse_first, self._word_first = np.flatnonzero(new_coarse), np.flatnonzero(new_word[new_coarse])
        self._coarse_of, self._word_of = np.cumsum(new_coarse) - 1, np.cumsum(new_word[new_coarse]) - 1
        self._places = histories.astype(np.int64), coarse[new_coarse], np.zeros(len(self._word_first), np.int64)
        mixed = words ^ (histories.astype(_U64) << _U64(40))
        self._seeds = mixed, mixed[self._coarse_first] ^ _U64(0xA5A5), words[new_word] ^ _U64(0x5A5A5A)
        self.word_counts = np.add.reduceat(np.add.reduceat(counts, self._coarse_first), self._word_first)[self._word_of][self._coarse_of]

    def _chance(self, level: int, parent: np.ndarray, customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
        all_customers, all_tables = (x[self._places[level]] for x in totals.split()[level])
        return (customers - self._discount * tables + (STRENGTH + self._discount * all_tables) * parent) / (STRENGTH + all_customers)

    def _chances(self, customers: list[np.ndarray], tables: list[np.ndarray], totals: Totals) -> list[np.ndarray]:
        """Each dish's predictive probability at the three levels."""
        root = self._chance(2, self._even, customers[2], tables[2], totals)
        coarse = self._chance(1, root[self._word_of], customers[1], tables[1], totals)
        return [self._chance(0, coarse[self._coarse_of], customers[0], tables[0], totals), coarse, root]

    def seatings(self, totals: Totals | None) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
        """Customers and tables at the three levels, once per kept round.  Without totals, each dish has one table."""
        firsts = self._coarse_first, self._word_first
        customers, tables = [self._counts], [np.minimum(self._counts, 1)]
        for first in firsts:
            customers.append(np.add.reduceat(tables[-1], first))
            tables.append(np.minimum(customers[-1], 1))
        if totals is None:
            yield customers, tables
            return
        for number in range(ROUNDS):
            _, coarse, root = self._chances(customers, tables, totals)
            parents = coarse[self._coarse_of], root[self._word_of], np.full(len(root), self._even)
            for level, (_, all_tables) in enumerate(totals.split()):
                if level:
                    customers[level] = np.add.reduceat(tables[level - 1], firsts[level - 1])
                opened = (STRENGTH + self._discount * all_tables[self._places[level]]) * parents[level]
                tables[level] = seat(customers[level], opened, self._discount, self._seeds[level] + _U64(number * 1_000_003))
            if number >= ROUNDS - KEPT:
                yield customers, tables

    def totals(self, given: Totals | None) -> Totals:
        """This bucket's share of the restaurants' totals, averaged over the kept rounds."""
        sums, kept = np.zeros((2, Totals.SIZE)), 0
        for kinds in self.seatings(given):
            kept += 1
            for k, levels in enumerate(kinds):
                sums[k] += np.concatenate([np.bincount(p, x, n) for p, x, n in zip(self._places, levels, (FINE, COARSE, 1), strict=True)])
        return Totals(*(sums / kept))

    def log_chances(self, given: Totals, totals: Totals) -> np.ndarray:
        """log10 of each word's probability after each history: the mean over rounds seated by ``given`` and weighed by ``totals``."""
        return np.log10(np.mean([self._chances(*seating, totals)[0] for seating in self.seatings(given)], axis=0))


def _buckets_of(batch: pa.RecordBatch, n_words: int, discount: float) -> Iterator[tuple[int, Bucket]]:
    for i in range(batch.num_rows):
        raw = [np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in (("words", _U64), ("histories", np.uint16), ("counts", np.int64))]
        yield i, Bucket(*raw, n_words, discount)


def _sum_totals(buckets: DataFrame, given: Totals | None, n_words: int, discount: float) -> Totals:
    """The restaurants' totals after one more pass; ``Totals.SIZE`` rows reach the driver at most."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, bucket in _buckets_of(batch, n_words, discount):
                own = bucket.totals(given)
                used = np.flatnonzero(own.customers)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own.customers[used]), pa.array(own.tables[used])], ["place", "customers", "tables"])

    sums = buckets.select("words", "histories", "counts").mapInArrow(run, "place long, customers double, tables double")
    out = Totals(np.zeros(Totals.SIZE), np.zeros(Totals.SIZE))
    # Whole numbers (a mean of KEPT rounds times 48 is one) add up to the same sum in any order.
    for r in sums.groupBy("place").agg(*(F.sum(F.round(F.col(c) * 48).cast("decimal(38,0)")).alias(c) for c in ("customers", "tables"))).collect():
        out.customers[r["place"]], out.tables[r["place"]] = float(r["customers"]) / 48, float(r["tables"]) / 48
    return out


def score_documents(docs: DataFrame, training: Column, folder: str) -> DataFrame:
    """Score every document by a model of those that ``training`` holds for.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (log10 probability with one added
    to each word's count, regardless of history), ``score`` (log10 probability by the model) and
    ``perplexity`` by the model.  NULL text is empty: its end alone is scored.  Where ``training``
    is NULL, a document isn't learned from.  Intermediate tables are written to ``folder``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))
    named.mapInArrow(_make_blocks, _BLOCK).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    items = blocks.agg(F.sum("items")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(items / BUCKET_ITEMS))) if items else 0

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw = [batch.column(c)[i].as_py() for c in ("words", "histories", "counts")]
                bucket, first = np.unique(_bucket_of(np.frombuffer(raw[0], _U64), bits), return_index=True)
                ends = [*first[1:].tolist(), len(raw[0]) // 8]
                cut = [pa.array([x[a * s : b * s] for a, b in zip(first.tolist(), ends, strict=True)], pa.binary()) for x, s in zip(raw, (8, 2, 4), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array([batch.column("block")[i].as_py()] * len(bucket)), *cut], ["bucket", "block", "words", "histories", "counts"])

    asked = blocks.select("block", "words", "histories", "counts").mapInArrow(ask, "bucket long, block string, words binary, histories binary, counts binary")
    asked.groupBy("bucket").applyInArrow(_merge_bucket, _BUCKET).write.option("compression", "zstd").parquet(f"{folder}/buckets")
    buckets = spark.read.schema(_BUCKET).parquet(f"{folder}/buckets")

    sums = buckets.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_tokens", "n_words", "n_once", "n_twice"))).first()
    n_tokens, n_words = sums["n_tokens"], sums["n_words"]
    discount = min(0.95, max(0.1, sums["n_once"] / max(1, sums["n_once"] + 2 * sums["n_twice"])))
    given, totals = None, _sum_totals(buckets, None, n_words, discount)
    for _ in range(PASSES):
        given, totals = totals, _sum_totals(buckets, totals, n_words, discount)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, bucket in _buckets_of(batch, n_words, discount):
                place = np.frombuffer(batch.column("asked")[i].as_py(), np.uint32)
                chances, counts = bucket.log_chances(given, totals).astype(np.float32)[place], bucket.word_counts[place]
                ends = np.cumsum(batch.column("sizes")[i].as_py()).tolist()
                cut = [pa.array([x[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary()) for x in (chances, counts)]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("bucket")[i].as_py()] * len(ends)), batch.column("blocks")[i].values, *cut], ["bucket", "block", "chances", "counts"])

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        chances, counts = (np.frombuffer(b"".join(answers.column(c).to_pylist()), kind) for c, kind in (("chances", np.float32), ("counts", np.int64)))
        tokens = np.frombuffer(own.column("tokens")[0].as_py(), np.uint32)
        sizes = np.array(own.column("sizes")[0].as_py())
        first = np.cumsum(sizes) - sizes
        base = np.log10((counts + 1) / (n_tokens + n_words + 1))
        sums = [np.add.reduceat(x[tokens], first) for x in ((counts > 0).astype(np.int64), base, chances.astype(float))]
        ids, training = (own.column(c)[0].values for c in ("doc_ids", "training"))
        return pa.table([ids, training, sizes, *sums], ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"])

    answers = buckets.select("bucket", "words", "histories", "counts", "blocks", "sizes", "asked").mapInArrow(answer, "bucket long, block string, chances binary, counts binary")
    texts = blocks.select("block", "doc_ids", "training", "sizes", "tokens").groupBy("block").cogroup(answers.groupBy("block"))
    scored = texts.applyInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score", perplexity.alias("perplexity"))
