"""Token ids of a corpus in compact files, in document order.

The ids are Huffman-coded with one canonical code for the whole corpus.  Code
lengths come from the ids' global counts and are limited, so that a plain table
finds each next id.  A stored block holds some consecutive documents, the bit
offset of every ``MARK_EVERY``-th id, and needs only the code book to be read;
the marks let a reader decode many places of a block at once.

Blocks and code book are Parquet tables, written by Spark, so that a lost
executor's blocks are simply written again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, compress
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordCodes, chunks

#: Longest code in bits, unless the vocabulary itself needs more.
MAX_BITS = 16
#: A bit offset is kept for each so many ids of a document.
MARK_EVERY = 256
#: Bytes of code after which a block ends with its current document.
BLOCK_BYTES = 1_000_000
#: Pieces of text that an encoder remembers before it starts afresh (bounds its memory).
TABLE_PIECES = 400_000
#: Characters of text that are encoded at a time; the more, the fewer distinct pieces there are to each of them.
ENCODED_CHARS = 2_000_000

#: By byte: letters, and marks that no tokenizer joins to the word before them.
_LETTERS, _MARKS = (np.isin(np.arange(256), list(x)) for x in (ascii_letters.encode(), b".,;:!?"))
_ODD_SPACE = re.compile(r"[^\S \n]")


class TextEncoder:
    """Encodes texts to exactly the ids that the tokenizer gives for the whole text.

    A byte-level tokenizer splits text before every space that follows a word, and
    between a word and a full stop or comma, so such pieces can be encoded apart and
    remembered.  Texts with other white space than single spaces and line breaks are
    encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end_id = end_id
        # In a byte-level vocabulary each character of a token stands for one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._restart()

    def _restart(self) -> None:
        self._pieces = WordCodes()
        self._pieces[None] = 0  # the end of a document
        self._ids, self._from, self._size = np.array([self._end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokenizer's ids of all texts in one array, and how many each has."""
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _learn(self, pieces: list) -> None:
        """Add the ids of new pieces.  Numbers stand for texts that are encoded whole, with their end."""
        spaced = [isinstance(x, str) and len(x) > 1 and x[0] == " " for x in pieces]
        words, alone = list(compress(pieces, spaced)), [i for i, x in enumerate(spaced) if not x]
        # Words with a space before them are encoded many at a time; the bytes of the ids tell where each ends.
        ids, _ = self._encode(["".join(words[i : i + 100]) for i in range(0, len(words), 100)])
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        upto = np.cumsum(self._bytes[ids])
        last = np.searchsorted(upto, ends)
        if len(words) and (upto[-1] != ends[-1] or (upto[last] != ends).any()):  # a token of its own kind, such as a marker
            ids, sizes = self._encode(words)
        else:
            sizes = np.diff(last, prepend=-1)
        other, other_sizes = self._encode([self._whole.get(x, x) for x in (pieces[i] for i in alone)])
        whole = np.array([isinstance(pieces[i], int) for i in alone], bool)
        other = np.insert(other, np.cumsum(other_sizes)[whole], self._end_id)
        size = np.empty(len(pieces), np.int64)
        size[np.array(spaced, bool)], size[alone] = sizes, other_sizes + whole
        begin = np.empty(len(pieces), np.int64)
        begin[np.array(spaced, bool)] = np.cumsum(sizes) - sizes
        begin[alone] = len(ids) + np.cumsum(size[alone]) - size[alone]
        self._from = np.concatenate((self._from, begin + len(self._ids)))
        self._size = np.concatenate((self._size, size))
        self._ids = np.concatenate((self._ids, ids, other))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by the end id, and each text's end in it."""
        if len(self._pieces) > TABLE_PIECES or len(self._ids) > 16 * TABLE_PIECES:
            self._restart()
        look = self._pieces.__getitem__
        closing = np.zeros(len(texts), np.int64)
        self._whole: dict[int, str] = {}
        for i in _unusual(texts):
            self._whole[len(self._pieces)] = texts[i]
            closing[i] = look(len(self._pieces))
        pieces, ends = _pieces([t if not c else "" for t, c in zip(texts, closing.tolist(), strict=True)] if self._whole else texts)
        # Arrow finds the distinct pieces, so that few are looked up one by one.
        found = pieces.dictionary_encode()
        codes = np.fromiter(map(look, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
        if new := self._pieces.take_new():
            self._learn(new)
        which = np.insert(found.indices.to_numpy(), ends, len(codes) + np.arange(len(ends)))
        codes = np.concatenate((codes, closing))
        size = self._size[codes][which]
        upto = np.cumsum(size)
        at = np.repeat(self._from[codes][which] - upto + size, size)
        at += np.arange(len(at))
        return self._ids[at], upto[ends + np.arange(len(ends))]


def _bytes(texts: list[str]) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """The texts' UTF-8 as a buffer and as numbers, and where each text begins, with the end of the last."""
    _, offsets, data = pa.array(texts, pa.string()).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = data or pa.py_buffer(b"")
    return data, np.frombuffer(data, np.uint8, int(bounds[-1])), bounds


def _unusual(texts: list[str]) -> list[int]:
    """Which texts hold white space, or control characters, by which they can't be cut."""
    _, data, bounds = _bytes(texts)
    white = (data == 32) | (data == 10)
    found = np.zeros(len(texts), bool)
    for at in (np.flatnonzero((data < 32) & ~white), np.flatnonzero(white[:-2] & white[1:-1] & white[2:])):
        found[np.searchsorted(bounds, at, side="right") - 1] = True
    last = np.flatnonzero(np.diff(bounds) > 1)
    found[last] |= white[bounds[last + 1] - 1] & white[bounds[last + 1] - 2]
    return [i for i, (text, odd) in enumerate(zip(texts, found.tolist(), strict=True)) if odd or not text.isascii() and (_ODD_SPACE.search(text) or text[-2:].isspace())]


def _pieces(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut before each space, around each line break and between a word and a mark; how many pieces there are up to each text's end."""
    buffer, data, bounds = _bytes(texts)
    line = data == 10
    first = (data == 32) | line
    first[1:] |= line[:-1] | (_LETTERS[data[:-1]] & _MARKS[data[1:]])
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first).astype(np.int32)
    offsets = np.append(starts, bounds[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), buffer), np.searchsorted(starts, bounds[1:])


@cache
def _encoder(path: str, end_id: int) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that it learns each word once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks have the other cores
    return TextEncoder(path, end_id)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32- or 16-bit numbers, by ``wide``) of every document; NULL text is empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, end_id)
        for batch, texts in chunks(batches, chars=ENCODED_CHARS):
            ids, ends = encoder.encode(texts)
            wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
            kind = np.dtype("<u4" if wide else "<u2")
            offsets = np.concatenate(([0], ends * kind.itemsize)).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([wide] * len(texts)), data], ["doc_id", "wide", "ids"])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(run, "doc_id long, wide boolean, ids binary")


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of :func:`tokenize` in one array, and each document's end in it."""
    rows = [np.frombuffer(x, "<u4" if wide else "<u2") for wide, x in zip(batch.column("wide").to_pylist(), batch.column("ids").to_pylist(), strict=True)]
    ends = np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
    return (np.concatenate(rows) if rows else np.zeros(0, "<u2")), ends


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs: ``id``, ``n``; at most one row per id of the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids, _ = _ids_of(batch)
            n = np.bincount(ids, minlength=len(total))
            n[: len(total)] += total
            total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.select("wide", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code without codes over ``max_bits`` (or what the number of symbols needs).

    Package-merge: at each level the symbols are merged with pairs from the level
    below; how many symbols the cheapest picks of each level hold tells the lengths.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    max_bits = max(max_bits, int(np.ceil(np.log2(n))))
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    level, is_coin = coins, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((coins, pairs))
        by = np.argsort(both, kind="stable")
        level = both[by]
        is_coin.append(by < n)
    bits = np.zeros(n, dtype=np.int64)
    take = 2 * n - 2
    for coin in reversed(is_coin):
        picked = int(coin[:take].sum())
        bits[:picked] += 1
        take = 2 * (take - picked)
    out = np.empty(n, dtype=np.int64)
    out[order] = bits
    return out


class Code:
    """A canonical prefix code: shorter codes first, equal lengths in order of id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order], bits[order]
        self.top = int(bits.max()) if len(bits) else 1
        share = np.left_shift(1, self.top - bits)
        start = np.cumsum(share) - share
        self.bits = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.int64)
        self.code = np.zeros_like(self.bits)
        self.bits[ids] = bits
        self.code[ids] = start >> (self.top - bits)
        size = 1 << self.top
        self.next_id = np.zeros(size, dtype=np.uint32)
        self.next_bits = np.ones(size, dtype=np.int64)
        self.next_id[: share.sum()] = np.repeat(ids, share)
        self.next_bits[: share.sum()] = np.repeat(bits, share)

    def pack(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The code of all ids, each document from a whole byte on; each document's end in bytes; each id's first bit."""
        bits = self.bits[ids]
        upto = np.concatenate(([0], np.cumsum(bits)))
        begins = np.concatenate(([0], ends[:-1]))
        whole = (upto[ends] - upto[begins] + 7) // 8
        ends_at = np.cumsum(whole)
        at = upto[:-1] + np.repeat((ends_at - whole) * 8 - upto[begins], ends - begins)
        shifted = self.code[ids].astype(np.uint64) << (64 - (at & 31) - bits).astype(np.uint64)
        word = at >> 5
        size = int(ends_at[-1]) // 4 + 2 if len(ends_at) else 0
        packed = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(np.uint32).astype(">u4").tobytes(), ends_at, at

    def unpack(self, data: bytes, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of runs that begin at the bits ``marks`` and hold ``sizes`` ids each, in order."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
        ahead = sum(raw[i : len(raw) - 4 + i] << np.uint64(32 - 8 * i) for i in range(5))  # 40 bits from each byte on
        out = np.empty(int(sizes.sum()), dtype=np.uint32)
        order = np.argsort(-sizes, kind="stable")
        at, to, left = marks[order].copy(), (np.cumsum(sizes) - sizes)[order], sizes[order]
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, side="left"))
            at, to = at[:live], to[:live]
            peek = (ahead[at >> 3] >> (40 - self.top - (at & 7)).astype(np.uint64)).astype(np.int64) & ((1 << self.top) - 1)
            out[to + step] = self.next_id[peek]
            at += self.next_bits[peek]
        return out


def _marks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of documents with ``sizes`` ids each: which id every run begins with, counted over all, and the runs' sizes."""
    runs = -(-sizes // MARK_EVERY)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    begins = np.repeat(np.cumsum(sizes) - sizes, runs) + nth * MARK_EVERY
    return begins, np.minimum(MARK_EVERY, np.repeat(sizes, runs) - nth * MARK_EVERY)


_BLOCK = "part int, before long, doc_ids array<long>, sizes array<long>, marks array<long>, code binary"


def write_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, partitions: int | None = None) -> None:
    """Encode every document's whole text and store the ids under ``path``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``.  Documents without an id come first, and
    rows that share an id stand together, in no set order.
    """
    spark = docs.sparkSession
    tokenize(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    counted = sorted((r["id"], r["n"]) for r in count_ids(tokens).collect())
    ids, counts = (np.array([x[i] for x in counted], dtype=np.int64) for i in (0, 1))
    bits = code_lengths(counts)
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist(), strict=True)), "id long, bits long").coalesce(1).write.parquet(f"{path}/book")
    code = Code(ids, bits)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                all_ids, ends = _ids_of(part)
                data, ends_at, at = code.pack(all_ids, ends)
                sizes = np.diff(ends, prepend=0)
                begins, _ = _marks(sizes)
                starts_at = np.concatenate(([0], ends_at[:-1]))
                of = np.searchsorted(ends, begins, side="right")
                marks = np.split(at[begins] - starts_at[of] * 8, np.cumsum(-(-sizes // MARK_EVERY))[:-1])
                codes = [data[a:b] for a, b in zip(starts_at, ends_at, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array([m.tolist() for m in marks], pa.list_(pa.int64())), pa.array(codes, pa.binary())],
                    ["doc_id", "size", "marks", "code"],
                )

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stored(held: list[dict], before: int) -> pa.RecordBatch:
            at = np.cumsum([0, *(len(x["code"]) for x in held)]) * 8
            row = {"part": held[0]["part"], "before": before, "doc_ids": [x["doc_id"] for x in held], "sizes": [x["size"] for x in held]}
            row["marks"] = [int(a) + m for a, x in zip(at, held, strict=False) for m in x["marks"]]
            row["code"] = b"".join(x["code"] for x in held)
            longs = [(k, pa.list_(pa.int64())) for k in ("doc_ids", "sizes", "marks")]
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("before", pa.int64()), *longs, ("code", pa.binary())]))

        before, held, held_bytes = 0, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                held_bytes += len(row["code"])
                if held_bytes >= BLOCK_BYTES:
                    yield stored(held, before)
                    before, held, held_bytes = before + sum(x["size"] for x in held), [], 0
        if held:
            yield stored(held, before)

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 and counted else []
    edges = sorted({int(b) for b in bounds})
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col("doc_id"))) if edges else F.lit(0)
    coded = tokens.mapInArrow(encode, "doc_id long, size long, marks array<long>, code binary").withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(part).cast("int"))
    laid = coded.repartitionById(len(edges) + 1, F.col("part")).sortWithinPartitions("doc_id")
    laid.mapInArrow(block, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode the store at ``path``.

    Per document: ``doc_id``; ``start``, the number of ids of all documents before
    it; ``n_tokens``; ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit
    numbers.
    """
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4", copy=False)), pa.int64())


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode the store at ``path`` to ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids array<long>", lambda ids: ids.tolist(), pa.list_(pa.int64()))


def _decoded(spark: SparkSession, path: str, schema: str, last, kind: pa.DataType) -> DataFrame:
    book = spark.read.schema("id long, bits long").parquet(f"{path}/book").collect()
    code = Code(np.array([r["id"] for r in book], dtype=np.int64), np.array([r["bits"] for r in book], dtype=np.int64))
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {k: batch.column(k)[row] for k in ("part", "before", "doc_ids", "sizes", "marks", "code")}
                sizes = np.array(x["sizes"].as_py(), dtype=np.int64)
                _, runs = _marks(sizes)
                ids = code.unpack(x["code"].as_py(), np.array(x["marks"].as_py(), dtype=np.int64), runs)
                ends = np.cumsum(sizes)
                digests = [last(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["part"].as_py()] * len(sizes), pa.int32()), x["doc_ids"].values, pa.array(ends - sizes + x["before"].as_py()), pa.array(sizes), pa.array(digests, kind)],
                    ["part", *names],
                )

    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    totals = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    docs = blocks.mapInArrow(run, f"part int, {schema}")
    return docs.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), *names[2:])
