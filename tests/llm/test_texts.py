"""Page texts, personal data, boilerplate, chats, token storage and vector search."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tests.llm.conftest import prose, table

from ledgerlens.llm import boilerplate, chat, pages, personal_data, queries, token_store, topk

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; tail</h1><p>{0}
 more</p><script>var x = "<p>no</p>";</script><aside>Read also</aside><p>Caf&eacute; <b>bold</b>text</p></article>
<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    bodies = [prose(i, 60) for i in range(20)]
    rows = [(i, "u", PAGE.format(b)) for i, b in enumerate(bodies)] + [(50, "u", None), (51, None, ""), (52, "u", "a < b"), (None, "u", "<p>" * 5000)]
    found = {r["page_id"]: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == 24
    for i, b in enumerate(bodies):
        assert found[i]["text"] == f"Head & tail\n{b} more\nCafé boldtext"
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert found[50]["text"] == found[51]["text"] == found[None]["text"] == ""
    assert found[52]["text"] == "a < b"


def test_main_text_after_an_unclosed_head():
    page = PAGE.format(prose(1, 60))
    whole = pages.main_text(page, pages.weights_from({}))
    assert whole and pages.main_text(page.replace("</head>", ""), pages.weights_from({})) == whole


def test_main_text_beside_odd_tags():
    weights, body = pages.weights_from({}), prose(1, 60)
    whole = pages.main_text(PAGE.format(body), weights)
    for icon in ("<svg/>", '<svg class="i" viewBox="0 0 1 1" />', "<svg><path d='M0'/></svg>"):
        assert pages.main_text(PAGE.format(body).replace("<article>", f"{icon}<article>"), weights) == whole
    for tag in ("<p title=it's>", '<p title=5">', "<p title=\"a > b\" id='<i>'>", "<p hidden='' data-x = 'y'>", '<p title="open>'):
        assert pages.main_text(PAGE.format(body).replace("<p>", tag, 1), weights) == whole


def test_main_text_of_deeply_nested_parts():
    page = '<div class="story part">' * 100_000 + prose(2, 50)
    assert pages.main_text(page, pages.weights_from({})) == prose(2, 50)


def test_strict_personal_data(spark, odd_rows):
    # Invented addresses and numbers for this test.
    texts = {
        200: "write to ann.b@mail.example.com, or +1 (555) 010-9999. é 10.0.0.255 999.1.1.1",
        201: "card 4111 1111 1111 1111 and 4111111111111112, a@b a@b.c@d.e",
    }
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, odd_rows + [(i, t, "s") for i, t in texts.items()])).collect()}
    assert found[200]["spans"] == "email:9:31,ip:57:67,phone:36:53"
    assert [found[200][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 0, 1]
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[201])]
    assert found[201]["spans"] == ",".join([*(f"email:{a}:{b}" for a, b in emails), "card:5:24"])
    assert found[100]["spans"] == found[101]["spans"] == found[103]["spans"] == ""


def test_contexts_reveal_loosely_written_numbers(spark):
    # Invented numbers for this test.
    rows = [(i, f"{prose(i, 8)} call me at +1 (555) 010-{1000 + i} today", "s") for i in range(30)]
    rows += [(100, "please call me at 555 010 4242 today", "s"), (101, "the sum was 555 010 4243 coins", "s")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert found[100]["spans"] == "phone:18:30" and found[100]["n_phone"] == 0
    assert found[101]["spans"] == ""


def test_personal_data_equals_a_plain_search(spark):
    """Against Python's own search, match by match, on made-up texts of numbers, signs and addresses."""
    draw = random.Random(8)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "é", "漢字", "😀", "\n", "12", ".", "@", "+", "word"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) if i % 2 else " ".join(draw.choices(parts, k=300)) for i in range(300)]

    def luhn(digits):
        return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in plain.items() for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text


def test_personal_data_of_one_text_with_very_many_addresses(spark):
    # Invented addresses and numbers for this test.
    text = " ".join(f"user{i}@mail.example.com or 555 010 {i:05}" for i in range(20_000))
    (row,) = personal_data.find_personal_data(table(spark, [(1, text, "s")])).collect()
    emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"\S+@\S+", text)]
    assert row["n_email"] == 20_000 and row["base_sha256"] == hashlib.sha256(",".join(emails).encode()).hexdigest()


def test_personal_data_of_nothing(no_docs):
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_lines_of_many_sites_go(spark, odd_docs, no_docs):
    rows = [(i, f"{prose(i, 5)}\n  shared footer \nlocal line {i % 3}\n\nend {i}", f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, "nine sites\nown", f"site{i % 9}") for i in range(90)] + [(300, None, "site1"), (301, "shared footer", None)]
    found = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    sites = {"nine sites": 9, "own": 9, "shared footer": 12}
    for i, text, _ in rows[:60]:
        lines = text.split("\n")
        spread = {k: len({j % 12 for j in range(60) if j % 3 == k}) for k in range(3)}
        assert all(n < boilerplate.MIN_SITES for n in [*spread.values(), sites["own"]])
        assert found[i]["text"] == "\n".join(lines[:1] + lines[2:]) and found[i]["removed"] == 1
    assert found[100]["text"] == "nine sites\nown"
    assert found[300]["text"] is None and found[301]["text"] == ""
    assert boilerplate.remove_boilerplate(odd_docs).count() == odd_docs.count()
    assert boilerplate.remove_boilerplate(no_docs).count() == 0


def test_lines_of_many_sources_go_when_one_source_holds_a_third(spark, tmp_path):
    site = lambda i: "large" if i % 3 == 0 else f"site{i % 20}"
    rows = [(i, f"{prose(i, 5)}\nshared footer" if i < 12 else prose(i, 5), site(i)) for i in range(120)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["text"] for r in queries.texts_without_boilerplate(spark, str(tmp_path)).collect()}
    assert found == {i: prose(i, 5) for i in range(120)}


def test_chats_get_legal_roles(spark):
    # Invented conversations for this test.
    turns = [(1, 1, "user", "hi"), (1, 2, "user", "there"), (1, 3, "assistant", "yes"), (2, 1, "Human", "q"), (2, 2, "gpt", None), (3, 1, None, "x"), (None, 1, "assistant", "y")]
    turns += [(4, i, "user" if i % 2 else "assistant", str(i)) for i in range(1, 401)] + [(1, 1, "user", "hi")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    texts = {r["conv_id"]: r["text"] for r in chat.conversation_texts(chat.repair(frame, partitions=7)).collect()}
    say = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert texts[1] == say("user", "hi\nthere") + say("assistant", "yes")
    assert texts[2] == say("user", "q") + say("assistant", "")
    assert texts[3] == say("user", "x") + say("assistant", "")
    assert texts[None] == say("user", "") + say("assistant", "y")
    assert texts[4] == "".join(say("user" if i % 2 else "assistant", i) for i in range(1, 401))
    assert chat.repair(frame.limit(0)).count() == 0


def test_token_store_gives_back_all_ids(spark, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [r for r in odd_rows if r[0] not in (5, None)] + [(200, "tabs\t and  \n\n spaces 's don't x\0y <|endoftext|> 漢字 ", "s")]
    token_store.write_store(table(spark, rows), path, f"{tmp_path}/store", partitions=5)
    start = 0
    found = {r["doc_id"]: r for r in token_store.read_ids(spark, f"{tmp_path}/store").collect()}
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_store.read_store(spark, f"{tmp_path}/store").collect()}
    for i, text, _ in sorted(rows):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2] if i in (0, 100, 103, 200) else found[i]["ids"]
        assert found[i]["ids"] == ids and found[i]["start"] == start and found[i]["n_tokens"] == len(ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_store_of_nothing(spark, no_docs, tmp_path):
    token_store.write_store(no_docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{tmp_path}/store")
    assert token_store.read_store(spark, f"{tmp_path}/store").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(24)])
    bits = token_store.code_lengths(counts, 10)
    assert bits.max() == 10 and (0.5**bits).sum() == 1


def test_top_k_matches_all_scores(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 16))
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [1.0, float("nan")]), (440, [None, 1.0]), (None, [1.0] * 16), (7, vectors[7].tolist())]
    found = topk.search_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=9).collect()
    whole, expected = np.floor(64 * vectors).astype(int), []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:9]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.search_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_encoder_learns_words_apart_from_the_marks_after_them(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path, learned = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []
    encoder, plain = token_store.TextEncoder(path, 2), Tokenizer.from_file(path)
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    encoder.encode(["a word, a word. a word; a word: a word!"])
    assert sorted(learned) == sorted(["a", " a", " word", *",.;:!"])
    # Texts made up of what tokenizers treat in ways of their own.
    draw, parts = random.Random(1), [" ", "  ", "\n", "\t", "\0", "'s", "'", "a", "Bc", "é", "\u3000", ".", ", ", "3", "the", " of", "日", "<s>", "</s>"]
    for _ in range(100):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(30)]
        ids, ends = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_encoder_forgets_words_after_some_hundred_thousand():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = token_store.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    encoder.encode([" ".join(map(str, range(450_000)))])
    ids, ends = encoder.encode(["a word"])
    assert len(encoder._pieces) < 10 and ids[-1] == 2 and ends.tolist() == [len(ids)]
