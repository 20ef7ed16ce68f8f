"""The language model: exact counts, probabilities that add up, and held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tests.llm.conftest import table

from ledgerlens.llm import language_model as lm


def _words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [""]


def test_counts_and_base_scores(spark, odd_rows, tmp_path):
    rows = odd_rows + [(300 + i, f"The ÉTÉ the\x85cat {i % 7}\tsat\x1c on", "s") for i in range(30)]
    training = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))
    found = lm.score_documents(table(spark, rows).repartition(3), training, str(tmp_path)).collect()
    known = Counter(w for i, t, _ in rows if i is not None and i % 5 != 1 for w in _words(t))
    total = sum(known.values())

    def want(i, text):
        words = _words(text)
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        return i, i is not None and i % 5 != 1, len(words), sum(known[w] > 0 for w in words), total, round(base, 6)

    assert sorted(((*r[:5], round(r["base_score"], 6)) for r in found), key=repr) == sorted((want(i, t) for i, t, _ in rows), key=repr)
    assert all(r["score"] < 0 and math.isclose(r["perplexity"], 10 ** (-r["score"] / r["n_tokens"])) for r in found)


def test_held_out_texts_are_likelier_than_by_plain_counts(spark, tmp_path):
    draw = np.random.default_rng(7)
    after = {i: draw.integers(0, 300, 3) for i in range(300)}  # made-up words that each have three successors
    names = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(300)]

    def text():
        at, out = int(draw.integers(300)), []
        for _ in range(60):
            out.append(names[at])
            at = int(draw.choice(after[at]))
        return " ".join(out)

    rows = [(i, text(), "s") for i in range(400)]
    held = lm.score_documents(table(spark, rows), F.col("doc_id") % 7 != 2, str(tmp_path)).where("not training")
    sums = held.selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert sums[0] / sums[2] > sums[1] / sums[2] + 0.5  # histories make each word three times likelier at least


def test_probabilities_after_a_history_add_up_to_one():
    draw = np.random.default_rng(3)
    words = np.sort(draw.integers(1, 2**62, 400).astype(np.uint64))
    histories = np.array([5, 6, 40, 700], np.uint16)
    counts = np.where(draw.random(1600) < 0.4, draw.pareto(0.6, 1600).astype(np.int64).clip(0, 10**6), 0)
    bucket = lm.Bucket(np.repeat(words, 4), np.tile(histories, 400), counts, 400, 0.6)
    given = bucket.totals(None)
    totals = bucket.totals(given)
    sums = (10 ** bucket.log_chances(given, totals)).reshape(400, 4).sum(axis=0)
    assert np.all(np.abs(sums - 1) < 0.02)  # the rest goes to unknown words


def test_seating_follows_its_weights():
    n, weight, discount = 20_000, 1.5, 0.4
    seeds = np.arange(n, dtype=np.uint64) << np.uint64(20)

    def shares(customers):
        """Chance of each number of tables, by the weight of every way to seat the customers."""
        ways = {(1,): weight}
        for _ in range(customers - 1):
            new = Counter()
            for sizes, w in ways.items():
                new[tuple(sorted((*sizes, 1)))] += w * weight
                for i, s in enumerate(sizes):
                    new[tuple(sorted((*sizes[:i], s + 1, *sizes[i + 1 :])))] += w * (s - discount)
            ways = new
        by_tables = Counter()
        for sizes, w in ways.items():
            by_tables[len(sizes)] += w
        return {t: w / sum(by_tables.values()) for t, w in by_tables.items()}

    for customers in (2, 3, 5):
        drawn = Counter(lm.seat(np.full(n, customers), np.full(n, weight), discount, seeds).tolist())
        assert all(abs(drawn[t] / n - share) < 0.02 for t, share in shares(customers).items())
    for customers in (9, 100, 10**7):
        drawn = lm.seat(np.full(n, customers), np.full(n, weight), discount, seeds)
        assert drawn.min() >= 1 and drawn.max() <= customers


def test_all_of_many_customers_are_drawn():
    draws, tables = 5_000, np.arange(1, 2001)
    seeds = np.arange(draws, dtype=np.uint64) << np.uint64(20)
    for discount, weight in ((0.4, 0.3), (0.6, 30.0), (0.8, 1e5)):
        shares = np.eye(1, 2000)[0]
        for n in range(1, 2000):
            if n in (100, 600):
                _compare(lm.seat(np.full(draws, n), np.full(draws, weight), discount, seeds), tables, shares)
            joined = np.maximum(n - discount * tables, 0) * shares
            shares = joined + weight * np.concatenate([[0], shares[:-1]])
            shares /= shares.sum()
        _compare(lm.seat(np.full(draws, 2000), np.full(draws, weight), discount, seeds), tables, shares)


def _compare(drawn, tables, shares):
    found = np.bincount(drawn, minlength=2001)[1:].cumsum() / len(drawn)
    assert np.abs(found - shares.cumsum()).max() < 0.03


def test_nothing_to_learn_from(spark, no_docs, odd_docs, tmp_path):
    assert lm.score_documents(no_docs, F.lit(True), str(tmp_path / "a")).collect() == []
    unseen = lm.score_documents(odd_docs, F.lit(None).cast("boolean"), str(tmp_path / "b")).collect()
    assert len(unseen) == odd_docs.count() and all(r["train_tokens"] == r["n_known"] == r["base_score"] == 0 for r in unseen)
