"""Quality ranking, near duplicates, benchmark leaks and source mixing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tests.llm.conftest import prose, table

from ledgerlens.llm import decontamination, mixing, near_duplicates, quality
from ledgerlens.llm.components import components
from ledgerlens.llm.words import WordCodes, WordHasher


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_quality_tells_held_out_junk_from_prose(spark):
    junk = lambda i: " ".join(w + "$$$" * (n % 2) + " %%%" for n, w in enumerate(prose(i, 60).split()))
    docs = table(spark, [(i, junk(i) if i % 4 == 0 else prose(i, 60), "s") for i in range(400)] + [(1000, None, "s"), (1001, "", "s")])
    labels = _labels(spark, [(i, int(i % 4 != 0)) for i in range(400)])
    rows = quality.score_documents(docs, labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert len(rows) == 402 and len(held) > 40
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 != 0) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_quality_without_labels_keeps_everything(spark, odd_docs, no_docs):
    none = _labels(spark, [])
    assert quality.keep_accepted(odd_docs, none).count() == odd_docs.count()
    assert quality.score_documents(no_docs, none).count() == 0


def test_components_of_a_long_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}


def _brute_classes(texts):
    sets = {}
    for i, t in texts.items():
        words = t.split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {i}
    label = {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(spark):
    texts = {i: prose(i, 100) for i in range(30)}
    for i in range(30, 60):  # copies with a word changed near one end, copies of one text, and half copies
        words = texts[i % 3].split()
        words[i % 7] = f"changed{i}"
        texts[i] = " ".join(words)
    texts |= {60: texts[7], 61: texts[7].upper(), 62: texts[8][: len(texts[8]) // 2] + prose(62, 50), 63: "", 64: "one two", 65: "one two"}
    docs = table(spark, [(i, t.replace("UPPER", ""), "s") for i, t in texts.items()])
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == _brute_classes({i: t.lower() for i, t in texts.items()})
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))


def test_near_duplicates_that_meet_in_few_bands(spark):
    texts = {}
    for i in range(40):  # pairs that barely reach the threshold, and chains of copies
        words = prose(i, 120).split()
        texts[3 * i] = " ".join(words)
        words[20] = words[60] = "changed"
        texts[3 * i + 1] = " ".join(words)
        words[100] = words[i % 3 * 40] = "again"
        texts[3 * i + 2] = " ".join(words)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert found == _brute_classes(texts)


def _all_pairs_classes(texts):
    """As ``_brute_classes``, for thousands of texts: shingles in many of them are counted by a matrix product."""
    where = defaultdict(list)
    for i, t in enumerate(texts):
        words = t.split()
        for shingle in {tuple(words[k : k + 5]) for k in range(len(words) - 4)}:
            where[shingle].append(i)
    sizes = np.zeros(len(texts))
    common = np.zeros((len(texts), len(texts)), np.float32)
    often = [at for at in where.values() if len(at) > 50]
    held = np.zeros((len(texts), len(often)), np.float32)
    for k, at in enumerate(often):
        held[at, k] = 1
    for at in where.values():
        sizes[at] += 1
        if len(at) <= 50:
            common[np.ix_(at, at)] += 1
    common += held @ held.T
    label = np.arange(len(texts))
    links = np.argwhere(common >= 0.8 * (sizes[:, None] + sizes[None, :] - common))
    while True:
        low = label.copy()
        np.minimum.at(low, links[:, 0], label[links[:, 1]])
        if (low == label).all():
            return dict(enumerate(label.tolist()))
        label = low


def test_near_duplicates_in_a_family_of_thousands(spark):
    template, texts = prose(1, 120).split(), []
    for i in range(2000):  # two near copies of each variant of one template; variants are below the threshold
        words, start = template.copy(), i % 10
        words[start : start + 12] = prose(10_000 + i, 12).split()
        texts.append(" ".join(words))
        words[60 + start] = words[90 + start] = f"changed{i}"
        texts.append(" ".join(words))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert found == _all_pairs_classes(texts)


def test_near_duplicates_close_to_one_member_of_a_large_group(spark):
    template = prose(2, 120).split()

    def variant(*changes):
        words = template.copy()
        for place, word in changes:
            words[place] = word
        return " ".join(words)

    texts = [variant((10 + i % 100, f"own{i}")) for i in range(1000)]
    for i in range(0, 1000, 20):  # shares one member's changed word, and is too far from the others
        place = i % 100
        texts.append(variant((10 + place, f"own{i}"), (10 + (place + 30) % 100, f"more{i}"), (10 + (place + 60) % 100, f"most{i}")))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert found == _all_pairs_classes(texts)


def test_near_duplicates_hold_few_documents_at_a_time():
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(1200))})
    parts = list(near_duplicates._few_docs([rows, rows.slice(0, 0), rows.slice(0, 3)]))
    assert [part.num_rows for part in parts] == [500, 500, 200, 3]
    assert [i for part in parts[:3] for i in part.column("doc_id").to_pylist()] == list(range(1200))


def test_near_duplicates_read_short_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen, first = spark.conf.get(name), [], near_duplicates.word_weights
    monkeypatch.setattr(near_duplicates, "word_weights", lambda hashed: (seen.append(hashed.mapInArrow(_batch_sizes, "n long").agg({"n": "max"}).first()[0]), first(hashed))[1])
    near_duplicates.near_duplicate_classes(table(spark, [(i, f"text {i}", "s") for i in range(20_000)]).coalesce(1))
    assert seen == [near_duplicates.BATCH_ROWS]
    assert spark.conf.get(name) == before


def _batch_sizes(batches):
    import pyarrow as pa

    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})


def test_word_hashes_are_forgotten_in_time():
    hasher, texts = WordHasher(), [" ".join(f"w{i}" for i in range(k, k + 50_000)) for k in range(0, 400_000, 50_000)]
    found = [hasher.hashes([t])[0] for t in texts]
    assert len(hasher._codes) <= 200_000
    assert len(np.unique(np.concatenate(found))) == 400_000
    assert (hasher.hashes([texts[0]])[0] == found[0]).all()


def test_near_duplicates_shuffle_shingles_once_for_both_documents_of_a_pair(spark, capsys):
    pairs = spark.createDataFrame([(1, 2, 1, 2)], "a long, b long, a_group long, b_group long")
    shingles = spark.createDataFrame([(i, b"abcd", b"\0\0\x80?") for i in (1, 2, 3)], "doc_id long, shingles binary, weights binary")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_duplicates._verified(pairs, shingles)
        found.explain()
        assert "ReusedExchange" in capsys.readouterr().out
        assert list(map(tuple, found.collect())) == [(1, 2)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_near_duplicates_join_texts_and_groups_once(spark, monkeypatch):
    seen, first = [], near_duplicates._regrouped
    monkeypatch.setattr(near_duplicates, "_regrouped", lambda rows, joined: (seen.append("bands" in rows.columns), first(rows, joined))[1])
    texts = {i: prose(i // 2, 100) + f" end{i}" for i in range(40)}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert found == {i: i // 2 * 2 for i in texts}
    assert seen.count(True) == 1


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    assert near_duplicates.near_duplicate_classes(odd_docs).count() == odd_docs.count()
    assert near_duplicates.drop_near_duplicates(odd_docs).count() == odd_docs.count() - 2
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_leaks_are_found_whole_and_edited(spark, odd_rows):
    items = {1: prose(901, 40), 2: prose(902, 200), 3: prose(903, 12)}
    edited = items[1].split()
    for i in (7, 15, 30):
        edited[i] = "other"
    del edited[22]
    held = {200: items[1], 201: " ".join(edited), 202: items[2], 203: items[3].upper()}
    rows = odd_rows + [(i, f"{prose(i, 300)} {t} {prose(i + 50, 300)}", "s") for i, t in held.items()]
    docs = table(spark, rows)
    benchmark = spark.createDataFrame([*items.items(), (4, None), (5, "two words"), (None, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {(200, 1), (201, 1), (202, 2), (203, 3)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 4


def test_leaks_with_every_sixth_word_changed(spark, odd_rows):
    items = {first: prose(911 + first, 38) for first in range(6)}
    rows = list(odd_rows)
    for first, text in items.items():
        edited = [f"other{i}" if i % 6 == first else w for i, w in enumerate(text.split())]
        rows.append((1000 + first, f"{prose(first, 100)} {' '.join(edited)} {prose(first + 50, 100)}", "s"))
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table(spark, rows), benchmark).collect()}
    assert found == {(1000 + first, first) for first in range(6)}


def test_edited_leaks_match_a_full_alignment(spark):
    """Against the alignment of every document with every item, without seeds."""
    draw, items, rows = random.Random(5), {i: prose(700 + i, 20 + 7 * i) for i in range(8)}, []
    for i, text in items.items():
        for every in (3, 4, 6):
            for first in range(every):
                rows.append([f"other{k}" if k % every == first else w for k, w in enumerate(text.split())])
        for _ in range(10):  # words changed, dropped and added at random
            kept = [f"other{k}" if draw.random() < 0.2 else w for k, w in enumerate(text.split()) if draw.random() > 0.1]
            rows.append([x for w in kept for x in ([w, "more"] if draw.random() < 0.1 else [w])])
    docs = [(n, f"{prose(n, 30)} {' '.join(words)} {prose(n + 5000, 30)}", "s") for n, words in enumerate(rows)]
    codes = WordCodes()
    coded = lambda text: np.array([codes[w] for w in text.split()])
    expected = set()
    for item, text in items.items():
        scores = decontamination.alignment_scores([coded(text)] * len(docs), [coded(d[1]) for d in docs])
        expected |= {(docs[n][0], item) for n in np.flatnonzero(scores >= decontamination.CONTAMINATED)}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table(spark, docs), benchmark).collect()}
    assert len(expected) > 150 and found <= expected and len(found) >= 0.98 * len(expected)


def test_leaks_without_an_id_or_with_a_shared_one(spark):
    item = prose(900, 40)
    rows = [(None, f"{prose(1, 30)} {item}", "s"), (None, prose(2, 60), "s"), (None, None, "s"), (7, item, "s"), (7, prose(3, 60), "s")]
    benchmark = spark.createDataFrame([(1, item), (None, prose(4, 30))], "item_id long, text string")
    docs = table(spark, rows)
    assert {r["doc_id"] for r in decontamination.find_contamination(docs, benchmark).collect()} == {None, 7}
    kept = decontamination.drop_contaminated(docs, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(0, ""), (0, prose(2, 60)), (7, prose(3, 60))])


def test_leaks_in_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(odd_docs, none).count() == odd_docs.count()
    assert decontamination.find_contamination(no_docs, none).count() == 0


def test_alignment_scores_changed_missing_and_added_words():
    item = np.arange(20)
    passages = [item, np.concatenate(([99] * 5, item[:10], [77], item[10:])), np.delete(item, 4), np.arange(100, 120)]
    assert decontamination.alignment_scores([item] * 4, passages).tolist() == [1.0, 39 / 40, 37 / 40, 0.0]


def test_mix_reaches_targets(spark):
    docs = table(spark, [(i, prose(i, 20 + i % 30), ("a", "b", "c", None)[min(i % 7, 3)]) for i in range(2000)])
    rows = mixing.mix_report(docs).collect()
    taken, target, size = defaultdict(int), {}, Counter()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        s = sources[r["doc_id"]]
        taken[s] += r["taken"]
        target[s], size[s] = r["target"], size[s] + r["size"]
        assert r["taken"] <= 3 * r["size"]
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 50 and target[s] <= 3 * size[s] for s in size)
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == {r["doc_id"]: r["taken"] // r["size"] for r in rows if r["taken"]}


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_report(odd_docs).count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == 0 == mixing.mix_report(no_docs).count()
