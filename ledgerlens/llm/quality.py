"""Document quality from pairwise preferences.

A Bradley-Terry model gives every document a strength, here a weighted sum of
text features.  It is fitted on pairs of a preferred and a rejected document by
the logistic loss of their feature difference.  The share of rejected documents
among the labelled ones sets the quantile of strengths below which a document is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import CHUNK_CHARS, TABLE_WORDS, WordCodes

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: The score of a document whose strength is just on the threshold.
ACCEPTED_SCORE = 0.3

FEATURES = ("symbol words", "symbol endings", "symbols", "upper case", "digits", "repeated words", "word length", "words")


def _traits(word: str) -> tuple[float, ...]:
    letters = sum(map(str.isalpha, word))
    digits = sum(map(str.isdigit, word))
    plain = word.rstrip(".,;:!?)\"'»”’")
    return (
        float(not letters and not digits),
        float(bool(plain) and not plain[-1].isalnum() or len(word) - len(plain) > 1),
        float(len(word) - letters - digits),
        float(sum(map(str.isupper, word))),
        float(digits),
        float(len(word)),
    )


class TextFeatures:
    """Texts to rows of ``FEATURES``: shares of words or characters, mean word length and log of length."""

    def __init__(self) -> None:
        self._codes = WordCodes()
        self._traits = np.zeros((0, 6))

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self._codes) > TABLE_WORDS:
            self.__init__()
        codes, sizes = [], []
        for text in texts:
            words = text.split()
            codes.extend(map(self._codes.__getitem__, words))
            sizes.append(len(words))
        if new := self._codes.take_new():
            self._traits = np.concatenate((self._traits, np.array([_traits(w) for w in new])))
        which, n = np.array(codes, dtype=np.int64), np.array(sizes, dtype=np.int64)
        ends = np.cumsum(n)
        again = np.zeros(len(which))
        again[1:] = which[1:] == which[:-1]
        again[(ends - n)[n > 0]] = 0
        upto = np.zeros((len(which) + 1, 7))
        np.cumsum(np.column_stack((self._traits[which], again)), axis=0, out=upto[1:])
        odd, ending, symbols, upper, digits, chars, repeats = (upto[ends] - upto[ends - n]).T
        n, chars = np.maximum(n, 1), np.maximum(chars, 1)
        return np.column_stack((odd / n, ending / n, symbols / chars, upper / chars, digits / chars, repeats / n, chars / n / 10, np.log1p(n) / 10))


def _slices(texts: list[str]) -> Iterator[list[str]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            yield texts[first : i + 1]
            first, size = i + 1, 0


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the strength on the threshold."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """0 to 1, higher for better texts; ``ACCEPTED_SCORE`` on the threshold.  NULL text is empty."""
        weights, threshold = np.array(self.weights), self.threshold

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features = TextFeatures()
            for batch in batches:
                strengths = [features(part) @ weights for part in _slices([t or "" for t in batch])]
                above = np.concatenate(strengths or [np.zeros(0)]) - threshold
                odds = ACCEPTED_SCORE / (1 - ACCEPTED_SCORE) * np.exp(np.clip(above, -30, 30))
                yield pd.Series(odds / (1 + odds))

        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from fitting: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_strengths(features: np.ndarray, good: np.ndarray, pairs_each: int = 8, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Bradley-Terry weights: the logistic loss of preferred minus rejected features, by Newton's method."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    spread = features.std(axis=0) + 1e-9
    weights = np.zeros(features.shape[1])
    if not len(better) or not len(worse):
        return weights
    draw = np.random.default_rng(0)
    n = pairs_each * max(len(better), len(worse))
    gap = (features[draw.choice(better, n)] - features[draw.choice(worse, n)]) / spread
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (1 - p) / n - ridge * weights
        bend = (gap * (p * (1 - p))[:, None]).T @ gap / n + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 preferred, 0 rejected).  If there
    are no labels of both kinds, every document is accepted.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("_quality")).distinct()
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "_quality")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for batch in batches:
            rows = np.concatenate([features(part) for part in _slices([t or "" for t in batch["text"]])] or [np.zeros((0, len(FEATURES)))])
            yield pd.DataFrame({"quality": batch["_quality"].to_numpy(), "features": list(rows)})

    rows = sorted(texts.mapInPandas(run, "quality int, features array<double>").collect())
    features = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    good = np.array([r["quality"] == 1 for r in rows], dtype=bool)
    if good.all() or not good.any():
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    weights = fit_strengths(features, good)
    strengths = np.sort(features @ weights)
    rejected = int((~good).sum())
    return QualityModel(tuple(weights.tolist()), float(strengths[rejected - 1 : rejected + 1].mean()))


def score_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 accepted, 0 rejected)."""
    model = fit(docs, labels, sample_rows)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def keep_accepted(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents whose score is not below the threshold, with all their columns."""
    return docs.where(fit(docs, labels, sample_rows).score(F.col("text")) >= ACCEPTED_SCORE)
