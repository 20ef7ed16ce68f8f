"""A small table of documents with the odd rows that real corpora hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, _source string, part int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    """Documents from (doc_id, text, source), with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "k", "s", 0) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    rows = [(i, prose(i, 40 + i), f"site{i % 4}") for i in range(40)]
    rows += [(100, None, "site0"), (101, "", None), (102, " \n ", "site1"), (103, prose(103, 30_000), "site2"), (None, prose(104, 50), "site3")]
    return rows + [(5, prose(5, 45), "site1")] * 2


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return table(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
