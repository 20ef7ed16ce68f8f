"""Aligned tokenizers against both tokenizers run over whole texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tests.llm.conftest import prose, table

from ledgerlens.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plainly(texts, paths):
    """Counts, links and groups of every text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    table_a = alignment._byte_table(first)
    assert all(ByteLevel().decode([first.id_to_token(i)]) == table_a[i].decode("utf-8", "replace") for i in range(0, 50_000, 97))
    out = []
    for text in texts:
        raw = f" {text or ''}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        a_bytes = [table_a[i] for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            out.append((0, 0, 0, [], ""))
            continue
        a_ends, b_ends = (np.cumsum([len(x) for x in y]).tolist() for y in (a_bytes, b_bytes))
        links = [
            (x, y)
            for i, x in enumerate(a)
            for j, y in enumerate(b)
            if a_ends[i] > b_ends[j] - len(b_bytes[j]) and b_ends[j] > a_ends[i] - len(a_bytes[i])
        ]
        groups, p, q = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            u, v = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[p:u])) + "|" + ",".join(map(str, b[q:v])))
            p, q = u, v
        out.append((len(a), len(b), len(groups), links, ";".join(groups)))
    return out


ODD = [
    None, "", " ", "\n", "a", " lead", "trail ", "two  spaces", "a\nb", "a\n b", "a \nb", "\n\nx\r\ny", "tab\tbed", "it's 'so' don't\n's", "café naïve 你好 \U0001f600!",
    "<|endoftext|> </s> <s> <unk> <0x41>", "low ▁ line", "a▁ b c", " no break em　wide", "nul \0 in", "x\x1cy \x1dz", "12345 67,890.12", "é combining", "}\r\n\t{", "ﬁ ligature",
]


def test_documents_match_whole_texts(spark, paths, odd_rows):
    texts = ODD + [prose(i, 30 + i) for i in range(30)] + [prose(3, 33)] * 3
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s")]
    stored = alignment.align_texts(table(spark, rows).repartition(3), *paths).checkpoint()
    pairs = alignment.count_pairs(stored)
    found = {r["doc_id"]: r for r in alignment.score_links(stored, pairs).collect()}
    assert len(found) == len(rows)
    want = plainly([t for _, t, _ in rows], paths)
    links = Counter(x for _, _, _, own, _ in want for x in own)
    documents = Counter(x for _, _, _, own, _ in want for x in set(own))
    assert {(r["a"], r["b"]): (r["links"], r["documents"]) for r in pairs.collect()} == {x: (n, documents[x]) for x, n in links.items()}
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    for (i, text, _), (n_a, n_b, n_groups, own, groups) in zip(rows, want, strict=True):
        sums = (sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own))
        assert tuple(found[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == (n_a, n_b, n_groups, len(own), *sums, groups), text
    assert alignment.score_links(stored.limit(0), pairs).count() == 0


def test_few_pieces_are_remembered_within_a_block(paths, monkeypatch):
    monkeypatch.setattr(alignment, "TABLE_PIECES", 100)
    aligner, texts = alignment.Aligner(*paths), [prose(i, 60) for i in range(20)]
    found = [(*aligner.align([text]), len(aligner._codes)) for text in texts]
    names = aligner.pair_names()
    for (counts, groups, links, _, remembered), want in zip(found, plainly(texts, paths), strict=True):
        assert (*counts[0, :3], groups[0]) == (*want[:3], want[4])
        assert sorted((x >> 32, x & 0xFFFFFFFF) for x in names[links].tolist()) == sorted(want[3])
        assert remembered <= 100 + 60


def test_bitmaps_keep_their_documents():
    draw = np.random.default_rng(1)
    sets = [np.sort(draw.choice(alignment.BLOCK_DOCS, n, replace=False)) for n in (1, 0, 255, 256, 257, alignment.BLOCK_DOCS, 3)]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, doc = alignment.unpack_bitmaps(alignment.pack_bitmaps(rows, np.concatenate(sets), len(sets)))
    assert [np.sort(doc[row == i]).tolist() for i in range(len(sets))] == [s.tolist() for s in sets]


def test_blocks_end_with_many_documents(spark, paths):
    rows = [(i, "the cat the the", "s") for i in range(alignment.BLOCK_DOCS + 10)]
    stored = alignment.align_texts(table(spark, rows).coalesce(1), *paths).checkpoint()
    assert stored.select("block").distinct().count() > 1
    assert alignment.count_pairs(stored).selectExpr("max(documents)", "max(links)").first()[:] == (len(rows), 3 * len(rows))


def test_no_documents(spark, no_docs, paths):
    stored = alignment.align_texts(no_docs, *paths).checkpoint()
    assert alignment.score_links(stored, alignment.count_pairs(stored)).collect() == []
