"""Fill-in-the-middle texts against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from tests.llm.conftest import prose, table

from ledgerlens.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_all_texts_follow_the_rules_and_are_restored(spark, odd_rows):
    odd = ["é ü x y 𝔘 ", "\n\t a", "a\x1cb c", "<P", "a <M> b", "< S>P>", "𝔘" * 3000 + " b " + "é " * 2000, "x", " "]
    rows = odd_rows + [(1000 + i, odd[i % len(odd)], "s") for i in range(180)] + [(2000 + i, prose(i, i), "s") for i in range(200)]
    made = infilling.fill_in_middle(table(spark, rows))
    found = made.withColumn("restored", infilling.restore(made["output"], made["form"])).collect()
    assert len(found) == len(rows)
    want = sorted(((i, *plainly(i, t), t or "") for i, t, _ in rows), key=repr)
    assert sorted((tuple(r) for r in found), key=repr) == want
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("blocks", [1, 2, 3, 7, 8, 13])
def test_the_tree_counts_like_a_scan(blocks):
    draw = np.random.default_rng(blocks)
    size = blocks * infilling.BLOCK_BYTES - 5
    ends, starts = draw.random(size) < 0.01, draw.random(size) < 0.7
    tree, places = infilling.BlockTree(ends, starts), np.flatnonzero(ends)
    assert [tree.chars_before_cut(k) for k in range(len(places) + 1)] == [0, *(int(starts[: p + 1].sum()) for p in places)]


def test_no_documents(no_docs):
    assert infilling.fill_in_middle(no_docs).collect() == []
