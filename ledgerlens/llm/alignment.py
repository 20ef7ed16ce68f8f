"""How the tokens of two tokenizers line up in the same texts, and which pairs of tokens meet how often.

Two tokens are linked where they share bytes of a text.  Every pair of ids has an
inverted list: per block of documents, compressed bitmaps of the documents that link
it.  One bitmap stands for each binary digit of the number of links, so that ORing
them counts documents and weighing them counts links.  The lists then carry each
pair's corpus-wide count back to the documents.

Texts are cut where neither tokenizer joins what stands on both sides: before a single
space or line break between other characters.  Each worker aligns such a piece once.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordCodes, chunks

#: Documents of a block, at most; a bitmap over all of them takes an eighth as many bytes.
BLOCK_DOCS = 4096
#: Characters after which a block ends with its current document.
BLOCK_CHARS = 4_000_000
DENSE_BYTES = BLOCK_DOCS // 8
#: Pieces of text, and pairs of ids, that an aligner remembers before it starts afresh; a piece takes some 400 bytes.
TABLE_PIECES, TABLE_PAIRS = 150_000, 600_000

_WHITE = r"\s\x1c-\x1f\x85▁"
_CUT = re.compile(rf"(?<=[^{_WHITE}])(?=[ \n][^{_WHITE}])")
_ODD = re.compile("[\0\t\r\f\v\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000▁]")


def pieces_of(text: str) -> list[str]:
    """``text`` after a space, cut before single spaces and line breaks between other characters."""
    text = " " + text
    if _ODD.search(text) or any(x in text for x in ("  ", "\n\n", " \n", "\n ")) or text[-1] in " \n":
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _byte_table(tokenizer) -> list[bytes]:
    """The bytes behind every id of a byte-level tokenizer, which writes unprintable bytes as characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    out = []
    for i in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(i)
        out.append(bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode())
    return out


class Aligner:
    """Aligns pieces of text and remembers them.

    Per piece: the numbers of tokens, groups and links, whether both tokenizers keep
    all its bytes, the linked pairs and the groups as text.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        names = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        if any("▁" in x.lstrip("▁") or "\n" in x for x in names):
            raise ValueError(f"{piece_path} has pieces that cross words or lines")
        self._bytes = _byte_table(self._a), [bytes([int(x[3:5], 16)]) if self._b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self._sizes = [np.array([len(x) for x in table]) for table in self._bytes]
        self._texts = [[f"{i}{end}" for i in range(max(map(len, self._bytes)))] for end in ",|;\n"]
        self._pair_codes = WordCodes()
        self._forget_pieces()

    def _forget_pieces(self) -> None:
        self._codes = WordCodes()
        self._groups: list[str] = []
        self._counts = np.zeros((1024, 5), np.int64)  # tokens of each kind, groups, links, whether all is kept
        self._pairs, self._first = np.zeros(1024, np.int32), np.zeros(1024, np.int64)
        self._used = 0

    def begin_block(self) -> None:
        """Codes of pairs may change here, and nowhere else."""
        if len(self._pair_codes) > TABLE_PAIRS:
            self._pair_codes = WordCodes()
            self._forget_pieces()

    def pair_names(self) -> np.ndarray:
        """The pairs of ids (``a << 32 | b``) by their codes."""
        return np.fromiter(self._pair_codes, np.int64, len(self._pair_codes))

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of each text, which begins with a space; None if one of them changes its bytes."""
        found = zip([x.ids for x in self._a.encode_batch_fast(texts, add_special_tokens=False)], self._b.encode([x[1:] for x in texts], num_threads=1), strict=True)
        return [ids if all(b"".join(map(t.__getitem__, x)) == text.encode() for t, x in zip(self._bytes, ids, strict=True)) else None for text, ids in zip(texts, found, strict=True)]

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, many in a row, as they do not touch each other's tokens.

        A row begins with a full stop, since the second tokenizer adds a space before each text, and ends after white space.
        """
        rows = [[" ."]]
        for piece in pieces:
            rows[-1].append(piece)
            if len(rows[-1]) > 200 or piece[-1].isspace() or piece[-1] in "▁\x85":
                rows.append([" ."])
        texts = ["".join(row) for row in rows]
        found, kept = [], []
        for row, ids in zip(rows, self._encode(texts), strict=True):
            if ids is None:  # find the pieces at fault
                alone = self._encode([" ." + piece for piece in row[1:]])
                found += [(x or self._encode([" ."])[0], [" .", piece] if x else [" ."]) for x, piece in zip(alone, row[1:], strict=True)]
                kept += [x is not None for x in alone]
            else:
                found.append((ids, row))
                kept += [True] * (len(row) - 1)
        a, b = (np.array([i for ids, _ in found for i in ids[k]], np.int64) for k in (0, 1))
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        piece_ends = np.cumsum([len(x.encode()) for _, row in found for x in row])
        is_piece = np.array([i > 0 for _, row in found for i in range(len(row))])
        ends = np.union1d(a_ends, b_ends)  # each stretch between two ends lies in one token of each kind
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of = [np.searchsorted(piece_ends, x) for x in (a_ends, b_ends, shared, ends)]
        counts = np.zeros((len(pieces), 5), np.int64)
        kept = np.array(kept)
        counts[kept] = np.stack([*(np.bincount(x, minlength=len(piece_ends)) for x in of), np.ones(len(piece_ends), np.int64)], axis=1)[is_piece]

        # Groups in order, the first tokenizer's ids before the second's; what follows an id tells where group and piece end.
        group = [np.searchsorted(shared, x) for x in (a_ends, b_ends)]
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in group)
        mark = np.concatenate((last_a * 1, last_b * 2 + np.isin(b_ends, piece_ends)))[order]
        lines = "".join([self._texts[m][i] for m, i in zip(mark.tolist(), np.concatenate((a, b))[order].tolist(), strict=True)]).split("\n")
        lines = iter([line for line, own in zip(lines, is_piece.tolist(), strict=False) if own])
        self._groups += [next(lines) if ok else "" for ok in kept.tolist()]

        links = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)])[is_piece[of[3]]]
        names, code = np.unique(links, return_inverse=True)
        links = np.fromiter(map(self._pair_codes.__getitem__, names.tolist()), np.int32, len(names))[code]
        known = len(self._groups) - len(pieces)
        while self._used + len(links) > len(self._pairs):
            self._pairs = np.resize(self._pairs, 2 * len(self._pairs))
        while known + len(pieces) > len(self._first):
            self._first, self._counts = np.resize(self._first, 2 * len(self._first)), np.resize(self._counts, (2 * len(self._counts), 5))
        self._pairs[self._used : self._used + len(links)] = links
        self._first[known : known + len(pieces)] = self._used + np.cumsum(counts[:, 3]) - counts[:, 3]
        self._counts[known : known + len(pieces)] = counts
        self._used += len(links)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its counts and its groups; then the codes of all texts' linked pairs and each one's text."""
        if len(self._codes) > TABLE_PIECES or self._used > 16 * TABLE_PIECES:
            self._forget_pieces()
        look = self._codes.__getitem__
        found = [list(map(look, pieces_of(text))) if text else [] for text in texts]
        if new := self._codes.take_new():
            for i in range(0, len(new), 20_000):
                self._learn(new[i : i + 20_000])
        codes = np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in found)])
        of = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        whole = np.bincount(of, self._counts[codes, 4] == 0, len(texts)) == 0  # all bytes of the text are kept
        counts = np.stack([np.bincount(of, self._counts[codes, k], len(texts)).astype(np.int64) for k in range(4)], axis=1) * whole[:, None]
        groups = [";".join(map(self._groups.__getitem__, x)) if ok else "" for x, ok in zip(found, whole.tolist(), strict=True)]
        codes, of = codes[whole[of]], of[whole[of]]
        n = self._counts[codes, 3]
        at = np.repeat(self._first[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return counts, groups, self._pairs[at], np.repeat(of, n)


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that it aligns few pieces twice."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks have the other cores
    return Aligner(byte_path, piece_path)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends`` (in items) into binary values."""
    offsets = np.concatenate(([0], ends * data.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def pack_bitmaps(rows: np.ndarray, docs: np.ndarray, n_rows: int) -> pa.Array:
    """One compressed bitmap per row, of the documents ``docs`` (sorted within sorted ``rows``).

    Few documents are listed as 16-bit numbers, which takes less than ``DENSE_BYTES``; otherwise there is a bit for each.
    """
    sizes = np.bincount(rows, minlength=n_rows)
    dense = sizes * 2 >= DENSE_BYTES
    out = np.zeros(int(np.where(dense, DENSE_BYTES, sizes * 2).sum()), np.uint8)
    ends = np.cumsum(np.where(dense, DENSE_BYTES, sizes * 2))
    starts = np.concatenate(([0], ends[:-1]))
    few = ~dense[rows]
    nth = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    places = starts[rows[few]] + 2 * nth[few]
    out[places], out[places + 1] = docs[few] & 0xFF, docs[few] >> 8
    many_rows, many_docs = rows[~few], docs[~few]
    np.bitwise_or.at(out, starts[many_rows] + (many_docs >> 3), (1 << (many_docs & 7)).astype(np.uint8))
    return _binaries(out, ends)


def unpack_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each set bit's row and document."""
    _, offsets, data = bitmaps.buffers()
    bounds = np.frombuffer(offsets, np.int32)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    sizes = np.diff(bounds)
    dense = np.flatnonzero(sizes == DENSE_BYTES)
    bits = np.unpackbits(raw[bounds[dense][:, None] + np.arange(DENSE_BYTES)], axis=1, bitorder="little")
    row, doc = np.nonzero(bits)
    n = np.where(sizes == DENSE_BYTES, 0, sizes // 2)
    at = np.repeat(bounds[:-1] - 2 * (np.cumsum(n) - n), n) + 2 * np.arange(n.sum())
    return np.concatenate((dense[row], np.repeat(np.arange(len(sizes)), n))), np.concatenate((doc, raw[at] | raw[at + 1].astype(np.int64) << 8))


_DOC = [("doc_id", pa.int64()), ("place", pa.int32()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string())]
_LIST = [("a", pa.int32()), ("b", pa.int32()), ("digit", pa.int32()), ("docs", pa.binary())]
_ALIGNED = "block string, doc_id long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, digit int, docs binary"


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align every document and list the pairs of ids that each block of documents links.

    ``byte_path`` is a byte-level tokenizer's JSON file, which gets each text after a space;
    ``piece_path`` a sentence-piece model, which adds that space itself.  Rows with a
    ``place`` are documents: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (such as
    ``12,7|9;4|3,1``).  The others are bitmaps of the documents (by place in their block) in
    whose number of links between ``a`` and ``b`` the binary ``digit`` is set.  Texts that are
    NULL or empty, or whose bytes a tokenizer changes, have no tokens.  Store the result
    before using it twice, as blocks get new names in each run.
    """

    def lists(block: str, names: np.ndarray, pairs: list[np.ndarray], places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        both, times = np.unique(np.concatenate(pairs).astype(np.int64) * BLOCK_DOCS + np.concatenate(places), return_counts=True)
        pair, place = both // BLOCK_DOCS, both % BLOCK_DOCS
        for digit in range(int(times.max()).bit_length() if len(times) else 0):
            has = (times >> digit & 1).astype(bool)
            used, row = np.unique(pair[has], return_inverse=True)
            if len(used):
                own = {"a": names[used] >> 32, "b": names[used] & 0xFFFFFFFF, "digit": np.full(len(used), digit), "docs": pack_bitmaps(row, place[has], len(used))}
                yield filled(block, len(used), own)

    def filled(block: str, n: int, own: dict) -> pa.RecordBatch:
        columns = [pa.array([block] * n, pa.string())]
        columns += [own[c] if isinstance(own.get(c), pa.Array) else pa.array(own[c], kind) if c in own else pa.nulls(n, kind) for c, kind in _DOC + _LIST]
        return pa.RecordBatch.from_arrays(columns, ["block", *(c for c, _ in _DOC + _LIST)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        block, count, chars, pairs, places = uuid.uuid4().hex, 0, 0, [], []
        aligner.begin_block()
        for batch, texts in chunks(batches):
            for first in range(0, len(texts), BLOCK_DOCS):
                part = texts[first : first + BLOCK_DOCS]
                if pairs and (count + len(part) > BLOCK_DOCS or chars > BLOCK_CHARS):
                    yield from lists(block, aligner.pair_names(), pairs, places)
                    block, count, chars, pairs, places = uuid.uuid4().hex, 0, 0, [], []
                    aligner.begin_block()
                counts, groups, found, of = aligner.align(part)
                own = dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T, strict=True))
                own |= {"doc_id": batch.column("doc_id").slice(first, len(part)), "place": np.arange(count, count + len(part)), "groups": groups}
                yield filled(block, len(part), own)
                pairs.append(found)
                places.append(of + count)
                count, chars = count + len(part), chars + sum(map(len, part))
        if pairs:
            yield from lists(block, aligner.pair_names(), pairs, places)

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(run, _ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per pair of ids ``a``, ``b``: the ``documents`` that link it and its ``links`` in all of them.

    Within a block, documents are counted in the union of a pair's bitmaps and links by the weight of each bitmap's digit.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            ends = np.asarray(lists.offsets)[1:] - np.asarray(lists.offsets)[0]
            flat = lists.flatten()
            row, doc = unpack_bitmaps(flat.field("docs"))
            pair = np.searchsorted(ends, row, side="right")
            links = np.bincount(pair, 2.0 ** flat.field("digit").to_numpy()[row], len(ends)).astype(np.int64)
            union = np.unique(pair * BLOCK_DOCS + doc) // BLOCK_DOCS
            sizes = np.bincount(union, minlength=len(ends))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sizes), pa.array(links)], ["a", "b", "documents", "links"])

    by_block = aligned.where("digit is not null").groupBy("a", "b", "block").agg(F.collect_list(F.struct("digit", "docs")).alias("lists"))
    found = by_block.select("a", "b", "lists").mapInArrow(run, "a int, b int, documents long, links long")
    return found.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))


def score_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document the corpus-wide counts behind its links, through the lists of :func:`align_texts`.

    ``n_best``: links whose pair is the most frequent one (or tied) of its ``b``; ``count_sum``: the
    pairs' counts, summed over links.  All other columns of documents are kept.
    """
    top = F.max("links").over(Window.partitionBy("b"))  # at most one row per id of the first tokenizer
    scored = pairs.select("a", "b", "links", (F.col("links") == top).alias("best"))

    def run(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        column = {c: part.column(c).combine_chunks() for c in ("block", "digit", "docs", "links", "best")}
        column = {k: v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for k, v in column.items()}
        row, doc = unpack_bitmaps(column["docs"])
        times = np.left_shift(1, column["digit"].to_numpy().astype(np.int64))[row]
        sums, best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
        np.add.at(sums, doc, times * column["links"].to_numpy()[row])
        np.add.at(best, doc, times * column["best"].to_numpy(zero_copy_only=False)[row])
        places = np.flatnonzero(sums)
        return pa.table({"block": [column["block"][0].as_py()] * len(places), "place": pa.array(places, pa.int32()), "n_best": best[places], "count_sum": sums[places]})

    lists = aligned.where("digit is not null").select("block", "a", "b", "digit", "docs").join(scored, ["a", "b"])
    returned = lists.select("block", "digit", "docs", "links", "best").groupBy("block").applyInArrow(run, "block string, place int, n_best long, count_sum long")
    found = aligned.where("place is not null").drop("a", "b", "digit", "docs").join(returned, ["block", "place"], "left")
    return found.drop("block", "place").fillna(0, ["n_best", "count_sum"])
