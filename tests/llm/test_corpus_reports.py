"""Filter audit, fingerprint components and collocations against brute-force versions.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loginledger.llm import collocations, filter_audit, simhash
from loginledger.llm.phrase_trie import PhraseTrie

SCHEMA = "doc_id long, text string, lang string, part string, n string, id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with more columns, named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, l, "x", "y", 5) for i, t, l in rows], SCHEMA)


def audit_by_hand(rows, labels):
    first, fails = {}, {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails[i] = {letter for letter, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i}.items() if failed}
    report = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, 1):
                failing = {i for i in own if letter in fails[i]}
                gone = failing & left
                report[part, order, step] = [
                    len(left - gone), len(gone), len(failing - left), sum(fails[i] == {letter} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
                left -= gone
                shapley[letter] += len(gone)
        for (p, order, step), counts in report.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return report


def test_filter_audit_matches_every_order_applied_by_hand(spark):
    pick = random.Random(4)
    long = [" ".join(f"w{pick.randrange(50 * (k + 1))}" for _ in range(230)) for k in range(8)]
    texts = [None, "", " \n", "SHOUT", "a #tag", *long, *long[:3], long[4] + " $", long[5].upper(), long[5].upper(), "", "\x0b one\x0ctwo "]
    rows = [(i, t, pick.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    marks = {i: (pick.randrange(2), pick.randrange(2)) for i in range(0, len(texts), 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (6, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(table(spark, rows), labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == audit_by_hand(rows, marks)
    assert len(got) == 600 * len({lang or "" for _, _, lang in rows})
    assert filter_audit.audit_filters(table(spark, []), labels).count() == 0


def test_filter_audit_with_repeated_rows_and_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, "same", "en"), (3, "same", "en"), (3, "same", "en"), (3, "other", "en")]
    report = filter_audit.audit_filters(table(spark, rows), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (report.kept, report.removed, report.unique_fails) == (2, 2, 0)


def fingerprint_by_hand(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(ids, prints):
    label = dict(zip(ids, ids))
    for _ in ids:
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprint_components_match_brute_force(spark):
    pick = random.Random(7)
    base = [f"W{pick.randrange(9000)}" for _ in range(3000)]
    texts = [None, "", "one", "Two  words\n", "É Ü ß\x0bx", "A b c", "a B\tC"]
    for edits in range(18):
        copy = list(base)
        for _ in range(edits % 6):
            copy[pick.randrange(3000)] = "new"
        texts.append(" ".join(copy))
    ids = list(range(len(texts)))
    got = simhash.link_fingerprints(table(spark, [(i, t, "en") for i, t in zip(ids, texts)])).collect()
    prints = [fingerprint_by_hand(t) for t in texts]
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in zip(ids, prints)}
    labels = components_by_hand(ids, prints)
    assert {r.doc_id: r.component_id for r in got} == labels and len(set(labels.values())) < len(texts) - 8
    assert simhash.link_fingerprints(table(spark, [])).count() == 0
    odd = simhash.link_fingerprints(table(spark, [(None, "a b c", "en"), (9, "a b c", "en"), (9, "z", "en")])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in odd) == [("9", 9), ("9", 9), ("None", 9)]


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 40])
def test_all_near_fingerprints_are_connected(spark, monkeypatch, bucket_rows):
    """Also where many fingerprints share a slice of bits and are compared in several tasks."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(simhash, "TILE", 16)
    pick = random.Random(1)
    prints = {pick.getrandbits(64) for _ in range(50)}
    for _ in range(500):
        prints.add(pick.choice(sorted(prints)) ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) ^ pick.choice([0, 1 << pick.randrange(24)]))
    prints = sorted(prints)
    values = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    place = {v: i for i, v in enumerate(values)}
    for r in links:
        assert place[r.a] != place[r.b]

    def groups(pairs):
        a, b = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        moved, to = simhash.spanning_links(a, b, len(values))
        label = np.arange(len(values))
        label[moved] = to
        return label.tolist()

    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2]
    assert groups([(place[r.a], place[r.b]) for r in links]) == groups(near)


def test_trie_keeps_counts_when_it_bursts_and_spills():
    pick, trie, counts, spilled = random.Random(2), PhraseTrie(burst_size=5), Counter(), Counter()
    for _ in range(1500):
        first, length = pick.randrange(6).to_bytes(4, "little"), pick.randrange(1, 5)
        rests = [b"".join(pick.randrange(6).to_bytes(4, "little") for _ in range(length)) for _ in range(pick.randrange(1, 6))]
        trie.add(first, rests)
        counts.update(first + rest for rest in rests)
        if trie.size > 700:
            for subtree in trie.spill(300):
                assert len({p[:4] for p, _ in subtree}) == 1
                spilled.update(dict(subtree))
            assert trie.size <= 300
    for subtree in trie.spill(0):
        spilled.update(dict(subtree))
    assert spilled == counts and trie.size == 0


def collocations_by_hand(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in chosen.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("room", [collocations.ROOM, 60])
def test_collocations_match_brute_force(spark, monkeypatch, room):
    monkeypatch.setattr(collocations, "ROOM", room)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 900)
    pick = random.Random(3)
    vocabulary = ["the", "Of", "é", "日本", "x y", "it's", "<b>", "new", "york", "city"]
    rows = [(0, None, "en"), (1, "", None), (2, " . ,", "en"), (3, "one", "de")]
    for i in range(4, 160):
        words = [pick.choice(vocabulary) for _ in range(pick.randrange(1, 30))]
        words[pick.randrange(len(words))] = pick.choice(["New York City hall again", "a\tb", "a b.\nc,d", "stop!"])
        rows.append((i, " ".join(words), pick.choice(["en", "en", "de", None])))
    for least, top in ((4, 2000), (3, 7)):
        got = collocations.collocations(table(spark, rows), least=least, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == sorted(collocations_by_hand(rows, least, top))
    assert collocations.collocations(table(spark, [])).count() == 0


def test_runs_have_no_more_rows_than_slots(monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 16)
    words = collocations.Words()
    ids = collocations.word_ids(" ".join(f"w{i}" for i in range(500)).encode(), words)
    phrases = [(ids[i:i + length].tobytes(), i + 1) for length in (2, 3) for i in range(400)]
    run = collocations.sorted_run("en", phrases, words, {b"w7": 3})
    assert run.num_rows <= 16
    found = [(p, n) for r in run.to_pylist() for p, n in zip(r["phrases"].split("\n"), r["counts"], strict=True)]
    assert sorted(found) == sorted((" ".join(f"w{i + k}" for k in range(length)), i + 1) for length in (2, 3) for i in range(400))


def test_association_is_exact_beyond_64_bits(spark):
    pick = random.Random(5)
    rows = [(pick.randrange(1, 10 ** 13), 10 ** 15 - pick.randrange(99), pick.randrange(10 ** 12, 10 ** 14), pick.randrange(10 ** 13, 10 ** 14))
            for _ in range(50)] + [(100, 10 ** 15, 100, 100)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select(
        collocations.association(*[F.col(c) for c in "anlr"]).alias("score")).collect()
    assert [r.score for r in got] == [1000 * a * n // (l * r) for a, n, l, r in rows]
