"""Words of a text as numbers, worked out once per distinct word.

A corpus repeats its words, so each Python worker keeps a table from word to
number.  Texts then become NumPy arrays, and all further work is vectorised.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Words a worker remembers before it starts its table afresh (bounds its memory).
TABLE_WORDS = 600_000
#: The same for hashes, which are quick to work out again; a word takes some 400 bytes.
HASHED_WORDS = 150_000
#: Characters of text that are turned into arrays at a time.
CHUNK_CHARS = 1_000_000


class WordCodes(dict):
    """Word to code, codes counting up from 0 in order of first sight."""

    def __init__(self) -> None:
        self._fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self._fresh.append(word)
        return code

    def take_new(self) -> list[str]:
        """The words that came since the last call, in order of their codes."""
        fresh, self._fresh = self._fresh, []
        return fresh


def normal_form(word: str) -> str:
    """``word`` in lower case without the punctuation at its ends."""
    word = word.lower()
    if word.isalnum():
        return word
    first, last = 0, len(word)
    while first < last and not word[first].isalnum():
        first += 1
    while last > first and not word[last - 1].isalnum():
        last -= 1
    return word[first:last]


def word_hash(word: str) -> int:
    """A 64-bit hash of the word's normal form; 0 if nothing is left of it."""
    form = normal_form(word)
    if not form:
        return 0
    return int.from_bytes(hashlib.blake2b(form.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") | 1


class WordHasher:
    """Texts to arrays of word hashes.

    Words are the pieces between white space, in lower case and without the
    punctuation at their ends; a piece of punctuation alone is no word.
    """

    def __init__(self) -> None:
        self._codes = WordCodes()
        self._hashes = np.zeros(1024, dtype=np.uint64)

    def hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' word hashes in one array, and each text's end in it."""
        if len(self._codes) > HASHED_WORDS:
            self.__init__()
        look, codes, sizes = self._codes.__getitem__, [], []
        for text in texts:
            words = text.split()
            codes.extend(map(look, words))
            sizes.append(len(words))
        if new := self._codes.take_new():
            if len(self._codes) > len(self._hashes):
                self._hashes = np.resize(self._hashes, 2 * len(self._codes))
            self._hashes[len(self._codes) - len(new) : len(self._codes)] = np.fromiter(map(word_hash, new), np.uint64, len(new))
        found = self._hashes[np.fromiter(codes, np.int64, len(codes))]
        keep = found != 0
        kept = np.concatenate(([0], np.cumsum(keep)))
        return found[keep], kept[np.cumsum(np.asarray(sizes, dtype=np.int64))]


@cache
def word_hasher() -> WordHasher:
    """One hasher for all tasks of a Python worker, so that it works out each word once."""
    return WordHasher()


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", chars: int = CHUNK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Record batches cut to about ``chars`` characters, with their texts (NULL as empty)."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        first = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= chars or i == len(texts) - 1:
                yield batch.slice(first, i + 1 - first), texts[first : i + 1]
                first, size = i + 1, 0


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (the last ``n - 1`` positions have none)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = (total ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total
