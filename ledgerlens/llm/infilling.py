"""Fill-in-the-middle training texts: a span of the text moves to its end, behind marks.

A text is cut between units: a unit is a word with the white space before it, or the
white space at the end of the text.  Which texts are changed, where they are cut and
in which of two orders the parts stand follows from the document's id alone, so that
reruns agree and rows need not meet.

To find a cut, a text is divided into blocks of ``BLOCK_BYTES`` bytes, and a Fenwick
tree over the blocks holds how many units end and how many characters begin in them.
A descent through the tree finds the block of the wanted unit and the characters
before it; only that block is then searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024
#: Bytes of text whose marks are worked out at a time.
CHUNK_BYTES = 4_000_000

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CUTS = "n long, prefix_chars long, middle_chars long"


class BlockTree:
    """Units that end and characters that begin in the blocks of one text, as a Fenwick tree."""

    def __init__(self, unit_ends: np.ndarray, char_starts: np.ndarray):
        self._ends, self._starts = unit_ends, char_starts
        firsts = np.arange(0, len(unit_ends), BLOCK_BYTES)
        self._size = len(firsts)
        self._sums = np.zeros((self._size + 1, 2), dtype=np.int64)
        if self._size:
            self._sums[1:, 0] = np.add.reduceat(unit_ends, firsts, dtype=np.int64)
            self._sums[1:, 1] = np.add.reduceat(char_starts, firsts, dtype=np.int64)
        step = 1
        while step < self._size:
            nodes = np.arange(step, self._size + 1 - step, 2 * step)
            self._sums[nodes + step] += self._sums[nodes]
            step *= 2

    def chars_before_cut(self, units: int) -> int:
        """How many characters the first ``units`` units hold."""
        if units == 0:
            return 0
        block, chars = 0, 0
        step = 1 << self._size.bit_length()
        while step := step >> 1:
            if block + step <= self._size and self._sums[block + step, 0] < units:
                block += step
                units -= int(self._sums[block, 0])
                chars += int(self._sums[block, 1])
        first = block * BLOCK_BYTES
        last = first + int(np.flatnonzero(self._ends[first : first + BLOCK_BYTES])[units - 1])
        return chars + int(np.count_nonzero(self._starts[first : last + 1]))


def _texts_as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins in it (and the last one ends)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def cut_texts(texts: pa.Array, cut: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text's number of units and, where ``cut`` is set, the characters before the middle and in it."""
    data, bounds = _texts_as_bytes(texts)
    wanted, draws = cut.to_numpy(zero_copy_only=False), np.stack([first.to_numpy(), second.to_numpy()])
    units, prefix, middle = (np.zeros(len(texts), np.int64) for _ in range(3))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
        part, own = data[bounds[at] : bounds[upto]], bounds[at : upto + 1] - bounds[at]
        white = _WHITE[part]
        ends = np.zeros(len(part), dtype=bool)
        ends[:-1] = ~white[:-1] & white[1:]
        ends[own[1:][np.diff(own) > 0] - 1] = True
        starts = (part & 0xC0) != 0x80
        units[at:upto] = np.diff(np.concatenate(([0], np.cumsum(ends)))[own])
        for i in np.flatnonzero(wanted[at:upto]):
            tree = BlockTree(ends[own[i] : own[i + 1]], starts[own[i] : own[i + 1]])
            low, high = sorted(int(d) % (int(units[at + i]) + 1) for d in draws[:, at + i])
            prefix[at + i] = tree.chars_before_cut(low)
            middle[at + i] = tree.chars_before_cut(high) - prefix[at + i]
        at = upto
    return pa.StructArray.from_arrays([pa.array(units), pa.array(prefix), pa.array(middle)], ["n", "prefix_chars", "middle_chars"])


def _cut_batches(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, cut, first, second in batches:
        yield cut_texts(texts, cut, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 42, change_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Every document's text, ``change_percent`` of them with the middle moved to the end.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (NULL for
    plain texts) and ``output``.  Forms: ``spm`` is suffix, prefix, middle; ``psm`` is prefix,
    suffix, middle, each part behind its mark; ``plain`` is the text itself.  Empty and NULL
    texts, and those that hold a mark already, stay plain.  Rows without an id are drawn as if
    their id were empty; rows that share an id are drawn alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw[2] % 100 >= change_percent)
    named = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), digest.alias("_digest"))
    drawn = named.select(
        "doc_id", "text", draw[0].alias("_first"), draw[1].alias("_second"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    )
    cuts = F.arrow_udf(_cut_batches, _CUTS)("text", F.col("form") != "plain", "_first", "_second")
    cut = drawn.withColumn("_cuts", cuts).select("doc_id", "text", "form", "_cuts.*")
    prefix = F.substring("text", F.lit(1), F.col("prefix_chars").cast("int"))
    middle = F.substring("text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int"))
    suffix = F.substring("text", (F.col("prefix_chars") + F.col("middle_chars") + 1).cast("int"), F.length("text"))
    output = (
        F.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    chars = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return cut.select("doc_id", "n", "form", *chars, output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its ``output`` and ``form``."""
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        ahead = F.substring_index(rest, second, 1)
        return F.substring(ahead, F.lit(len(first) + 1), F.length(ahead)), F.substring_index(rest, second, -1)

    suffix_first, prefix_last = parts(SUFFIX, PREFIX)
    prefix_first, suffix_last = parts(PREFIX, SUFFIX)
    return (
        F.when(form == "spm", F.concat(prefix_last, middle, suffix_first)).when(form == "psm", F.concat(prefix_first, middle, suffix_last)).otherwise(output)
    )
