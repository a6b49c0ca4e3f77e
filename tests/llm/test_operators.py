"""Corpus operators against brute-force versions, exact round trips and held-out rows.

All texts, credentials and insults are made up for the tests.
"""

import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loginledger.llm import (byte_bpe, exact_dedup, line_dedup, packing, quality, secret_scan, shingle_join, text_batches,
                             token_cache, token_files, tool_calls, toxicity)
from loginledger.llm.automata import Automaton
from loginledger.llm.components import connected_components
from loginledger.llm.storage import materialise

SCHEMA = "doc_id long, text string, id long, size string"
ODD = [None, "", " ", "one", "a  b\n\n c ", "Ünïcode  text, it's 42!", "x" * 3000, "same text", "same text", "same text "]


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(100_000)}" for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with two more columns, named like ones that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "x") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_exact_duplicates(spark):
    long = "p" * 5000
    texts = [*ODD, long + "a", long + "b", long + "a"]
    ids = [*range(len(texts) - 1), None]
    rows = exact_dedup.exact_duplicates(table(spark, texts, ids), carry=["text", "id"]).collect()
    groups = {}
    for i, t in zip(ids, texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.id) == (max(i for i in own if i is not None), len(own), 7)
    kept = exact_dedup.drop_exact_duplicates(table(spark, ["t", "t"], [3, 3]))
    assert kept.columns == ["doc_id", "text", "id", "size"] and kept.count() == 1
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_texts_without_a_likeness_are_not_stored(spark, monkeypatch):
    stored = []

    def keep(df, name):
        stored.append((name, materialise(df, name)))
        return stored[-1][1]

    monkeypatch.setattr(exact_dedup, "materialise", keep)
    rows = exact_dedup.exact_duplicates(table(spark, ["one", "both", "both", "three"]), carry=["text"]).collect()
    assert sorted((r.text, r.group_size) for r in rows) == [("both", 2), ("both", 2), ("one", 1), ("three", 1)]
    assert {t.count() for name, t in stored if name == "radix"} == {2}


def test_similar_documents_match_brute_force(spark):
    base, texts = words(1, 60), []
    for edits in range(12):
        copy = list(base)
        for place in random.Random(edits).sample(range(60), edits % 5):
            copy[place] = f"edit{edits}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(s, 40)) for s in range(2, 8)] + ["A b c", "a B c", "", None, texts[0].upper()]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = shingle_join.link_similar(table(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_wide_columns_are_compared_through_leaders(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "WIDE", 2)
    test_similar_documents_match_brute_force(spark)


def test_connected_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(links).collect()}
    assert labels == {**{i: 0 for i in range(10)}, 20: 20, 21: 20}


def test_ids_and_bytes_of_whole_texts(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    texts = [*ODD, "word one, two 3 " * 8000]
    for r in byte_bpe.encode_documents(table(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        assert r.ids == " ".join(map(str, encoding.encode_ordinary(text)))


def test_long_white_space_is_encoded_like_short_one(tokenizers):
    encoding = byte_bpe.load_encoding(f"{tokenizers}/byte_bpe_50k.tiktoken")
    for run in (" " * 60_000, "\n" * 60_001, " \n\u3000" * 20_000, "\x1c " * 30_000):
        for text in (run, f"one{run}", f"{run}two", f"one{run}two {run}.", f"one{run}\n"):
            assert byte_bpe.encode_text(encoding, text) == encoding.encode_ordinary(text)
    text = "one" + " " * 1_500_000 + "two"
    assert encoding.decode(byte_bpe.encode_text(encoding, text)) == text


def test_words_are_encoded_like_whole_texts(tokenizers):
    encoder, pick = token_cache.WordEncoder(f"{tokenizers}/byte_bpe_50k.json", max_words=50), random.Random(3)
    marks = [" ", " ", "  ", "\n", "\t", "a", "b1", "é", "'s", "\u3000", ".", "x" * 50, "word"]
    texts = [*ODD, *("".join(pick.choices(marks, k=pick.randrange(15))) for _ in range(3000))]
    for at in range(0, len(texts), 500):
        for text, ids in zip(texts[at:at + 500], encoder.encode(texts[at:at + 500])):
            assert np.frombuffer(ids, dtype="<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once(tokenizers):
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    encoder = token_cache.WordEncoder(f"{tokenizers}/byte_bpe_50k.json")
    encoder.words = Counted()
    encoder.encode(["one two one two"] * 50)
    assert encoder.words.asked == 2


def test_punctuation_and_line_breaks_share_the_ids_of_their_words(tokenizers):
    encoder = token_cache.WordEncoder(f"{tokenizers}/byte_bpe_50k.json")
    texts = ["a Straße, Straße. Straße Straße!?\nчисло; naïve\nà' s_t I'\nll don't don'. ъ\u00a0b ʯ%%%"]
    [ids] = encoder.encode(texts)
    assert np.frombuffer(ids, dtype="<u4").tolist() == encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids
    assert [word for word in encoder.words if "Straße" in word] == ["Straße"]


def test_packing_places_every_piece_once(spark, tokenizers):
    texts = [*ODD, *(" ".join(words(s, s * 9)) for s in range(60))]
    rows = packing.pack_documents(table(spark, texts), os.path.join(tokenizers, "byte_bpe_50k.json"), capacity=256).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1


def test_token_files_round_trip(spark, tokenizers, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(table(spark, ODD), path, f"{scratch}/tokens")
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.id):
        expected = [*library.encode(ODD[r.id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(bytes(r.ids), dtype="<u4").tolist() == expected
        assert (r.start, r.n_tokens) == (start, len(expected))
        start += r.n_tokens


def test_variable_length_codes():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], dtype=np.uint32)
    control, data = token_files.encode_ranks(ranks)
    assert len(control) == 2 and token_files.decode_ranks(control, data, len(ranks)).tolist() == ranks.tolist()


def test_long_numbers_are_no_secrets(spark):
    # Made-up credentials and order numbers.
    pick = random.Random(5)
    key = lambda: "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=24))
    number = lambda: str(pick.randrange(10 ** 15, 10 ** 16))
    texts = [f"token={key()}" for _ in range(60)] + [f"order {number()} was sent" for _ in range(60)]
    model = secret_scan.infer_formats(table(spark, texts))
    assert secret_scan.find_secrets(f"card {number()}", model) == []
    assert [s[2] for s in secret_scan.find_secrets(f"use {key()} here", model)] == ["format"]


def test_secrets_by_rule_and_by_format(spark):
    def key(i):
        return hashlib.sha1(str(i).encode()).hexdigest()[:20].upper() + "-" + str(i)
    texts = [f"some words here api_key = {key(i)} and ordinaryconnectedwords{'abcdefg'[i % 7]} more" for i in range(300)]
    texts += [f"bare {key(1000)} value", "Token: short", None, "AKIA" + "Z" * 12 + " " + "0f" * 16]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert all(rows[i].n_assign == 1 for i in range(300))
    assert re.fullmatch(r"format:5:\d+", rows[300].spans) and rows[300].base_spans == ""
    assert rows[301].spans == rows[302].spans == ""
    assert rows[303].spans == "access:0:16,hex:17:49"
    redacted = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, texts)).collect()}
    assert redacted[303] == "[REDACTED] [REDACTED]" and redacted[302] is None


def test_formats_are_learned_from_rare_credentials(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest()[:20].upper() + "-" + str(i) for i in range(100)]
    texts = [f"ordinaryconnectedwords{'abcdefg'[i % 7]} and more" for i in range(400)]
    texts += [" ".join(f"api_key = {key}" for key in keys[1:]), f"bare {keys[0]} value"]
    model = secret_scan.infer_formats(table(spark, texts), sample_documents=40)
    assert [s[2] for s in secret_scan.find_secrets(texts[401], model)] == ["format"]


def test_automaton_merges_what_repeats():
    model = Automaton(["ab" * n for n in range(1, 40)] * 20)
    assert model.states < 20
    assert model.mean_log_likelihood("abababab", str) > model.mean_log_likelihood("bbbbaaaa", str)


def test_toxicity_on_held_out_rows(spark):
    insults = ["blorgface", "snarfling", "dwebbish"]
    texts = [" ".join([*words(i, 12), *([insults[i % 3]] if i % 4 == 0 else []), *words(-i, 5)]) for i in range(1, 401)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int((i + 1) % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == ((i + 1) % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < 0.5


def test_grammar_tells_denied_and_reported_insults():
    assert toxicity.GRAMMAR.rewrite(["target", "other", "insult"])[-1] == "aimed"
    assert toxicity.GRAMMAR.rewrite(["target", "negation", "insult"])[-1] == "denied"
    assert toxicity.GRAMMAR.rewrite(["report", "target", "insult"])[-1] == "quoted"


def test_quality_counts(spark):
    texts = [*ODD, " ".join(words(1, 10) * 3), "a b\na b\n\nc #$"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.rate_documents(table(spark, texts), labels).collect():
        w = (texts[r.doc_id] or "").split()
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.kept == (not r.base_failed) == (len(w) >= 10 and 100 * len(covered) <= 20 * len(w))


def test_every_trusted_document_is_learned_from(spark):
    labels = spark.range(20_001).selectExpr("id doc_id", "1 quality").union(spark.sql("select 5L, 1 union all select 30000L, 0"))
    assert quality.trusted_ids(labels, "doc_id", "quality").count() == 20_001
    scores = spark.range(20_001).selectExpr("(id * 7919) % 20001 + 0D score")
    assert quality.all_but(scores, 0.005) == 100.0 and quality.all_but(scores.limit(0), 0.005) is None


def test_later_passages_are_deleted(spark):
    passage = " ".join(" ".join(words(s, 12)) + "." for s in range(6))
    texts = [f"First own line. {passage} The end.", f"Other start.\n{passage}\nOther end.", "Clean text. Nothing repeats.", None, ""]
    left = {r.doc_id: r.text for r in line_dedup.delete_repeats(table(spark, texts)).collect()}
    assert left == {0: texts[0], 1: "Other start.\nOther end.", 2: texts[2], 3: None, 4: ""}


def sentence(seed, n):
    return " ".join(words(seed, n)) + "."


def test_texts_are_handed_over_in_small_batches(spark):
    docs = spark.range(3000, numPartitions=1).selectExpr("id AS doc_id", "repeat('long text ', 1000) AS text")
    lengths = text_batches.map_texts(docs, "text", ["doc_id"], {"n": "long"}, lambda texts: (None, [[len(t) for t in texts]]))
    assert lengths.where("n = 10000").count() == 3000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 2 * text_batches.PART_BYTES


def test_passages_may_begin_and_end_inside_lines(spark):
    passage = f"{' '.join(words(1, 15))}. {sentence(2, 12)} {sentence(3, 12)} {' '.join(words(4, 15))}"
    texts = [f"Before {passage} after it.", f"  Something else {passage} ends otherwise."]
    left = {r.doc_id: r.text for r in line_dedup.delete_repeats(table(spark, texts)).collect()}
    assert left == {0: texts[0], 1: "  Something else ends otherwise."}


def test_every_repeated_window_is_deleted(spark):
    pick, texts = random.Random(5), [*ODD, "a " * 40, "a b " * 30]
    for _ in range(60):
        text = [pick.choice("abc") for _ in range(pick.randrange(40))]
        for _ in range(pick.randrange(3)):
            other = (pick.choice(texts) or "").split()
            start = pick.randrange(len(other) + 1)
            text += other[start:start + pick.randrange(25)] + [pick.choice("abc")]
        texts.append(" ".join(text))
    for size in (1, 7, 12):
        seen, expected = set(), {}
        for i, text in enumerate(texts):
            w, gone = (text or "").split(), set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in seen:
                    gone |= set(range(k, k + size))
                seen.add(tuple(w[k:k + size]))
            expected[i] = [x for k, x in enumerate(w) if k not in gone]
        rows = line_dedup.delete_repeats(table(spark, texts), min_words=size).collect()
        assert {r.doc_id: (r.text or "").split() for r in rows} == expected


def test_passages_of_common_lines_are_deleted(spark):
    lines = [sentence(s, 18) for s in range(3)]
    unrelated = " ".join(f"{line} {sentence(10 + i, 9)}" for i, line in enumerate(lines))
    texts = [unrelated, f"One start. {' '.join(lines)} One end.", f"Other opening. {' '.join(lines)} Other end."]
    left = {r.doc_id: r.text for r in line_dedup.delete_repeats(table(spark, texts)).collect()}
    assert left == {0: texts[0], 1: texts[1], 2: "Other opening. Other end."}


def test_passages_of_few_long_lines_are_deleted(spark):
    texts = []
    for side in (0, 1000):
        texts += [" ".join([sentence(side + s, 8), sentence(side + s + 100, 9), sentence(-s, 24), sentence(-s - 100, 31),
                            sentence(side + s + 200, 8), sentence(side + s + 300, 9)]) for s in range(1, 13)]
    rows = line_dedup.delete_repeats(table(spark, texts)).collect()
    assert {r.doc_id: len(r.text.split()) for r in rows} == {i: 89 if i < 12 else 34 for i in range(24)}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', []), (1, 3, "b", "add", '{"x": "1"}', ["a"]),
        (1, 5, "c", "none", "{", ["b", "gone"]), (2, 1, "p", "add", '{"x":1,"y":1}', ["q"]), (2, 2, "q", "add", None, ["p"])],
        "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3")], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)],
                                       "tool string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, parameters).collect()}
    assert rows["a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert rows["a"].problems == [] and rows["b"].problems == ["missing y", "no result", "wrong type of x"]
    assert [rows[c].depth for c in "abcpq"] == [0, 1, 2, None, None]


def test_chains_circles_and_branches_of_calls(spark):
    pick, after = random.Random(5), {}
    after |= {(1, f"c{i}"): [f"c{i - 1}"] for i in range(400)}
    after |= {(2, f"c{i}"): [f"c{pick.randrange(i)}" for _ in range(pick.randrange(4))] if i else [] for i in range(60)}
    after |= {(3, a): list(needs) for a, needs in {"a": "b", "b": "c", "c": "a", "d": "ax", "x": "", "e": "x", "f": "f", "g": "xe"}.items()}
    after |= {(4, a): list(needs) for a, needs in {"a": "bc", "b": "ac", "c": "ab", "d": "a", "e": ""}.items()}
    calls = spark.createDataFrame([(*key, needs) for key, needs in after.items()], "conv_id long, call_id string, after array<string>")
    depth = {}
    for _ in after:
        for (conv, call), needs in after.items():
            known = [depth.get((conv, n)) for n in needs if (conv, n) in after]
            if None not in known:
                depth[conv, call] = max(known, default=-1) + 1
    found = {(r.conv_id, r.call_id): r.depth for r in tool_calls.call_depths(calls).collect()}
    assert found == {key: depth.get(key) for key in after}


def test_arguments_by_json_type_and_malformed_ones(spark):
    given = ['{"v": 1.5}', '{"v": 2}', '{"v": "s"}', '{"v": [1]}', '{"v": {"k": 1}}', '{"v": true}', '{"v": ', "plain"]
    kinds = ["number", "integer", "string", "array", "object", "boolean", "number", "string"]
    calls = spark.createDataFrame([(1, i, f"c{i}", f"t{i}", g, []) for i, g in enumerate(given)],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    parameters = spark.createDataFrame([(f"t{i}", "v", kind, True) for i, kind in enumerate(kinds)],
                                       "tool string, parameter string, type string, required boolean")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    rows = sorted(tool_calls.link_tool_calls(calls, results, parameters).collect(), key=lambda r: r.turn)
    assert [r.problems for r in rows] == [["no result"]] * 6 + [["arguments are no JSON object", "no result"]] * 2
    assert [json.loads(r.json)["arguments"] for r in rows[-2:]] == given[-2:]


def test_turns_beside_tool_calls_are_kept(spark):
    calls = spark.createDataFrame([(1, 1, "a", "add", "{}", [])],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, 3, "a", "late"), (1, 2, "a", "3"), (1, 4, "b", "lost"), (1, 5, None, "odd")],
                                    "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    messages = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, None, None, None)],
                                     "conv_id long, turn long, role string, content string")
    rows = {(r.turn, r.call_id, r.json, *r.problems) for r in tool_calls.link_tool_calls(calls, results, parameters, messages).collect()}
    assert rows == {(1, "a", '{"arguments":{},"id":"a","name":"add","result":"3"}', "unknown tool"),
                    (3, "a", '{"content":"late","role":"tool"}', "call has a result"),
                    (4, "b", '{"content":"lost","role":"tool"}', "no call"), (5, None, '{"content":"odd","role":"tool"}', "no call"),
                    (0, None, '{"content":"Be brief.","role":"system"}'), (None, None, '{"content":null,"role":null}')}


def test_parity_sketches_never_part_similar_sets():
    rng = np.random.default_rng(3)
    for n in (1, 7, 60, 64, 65, 500, 3000):
        for missing in (0, n // 8, n // 4):
            a = rng.integers(0, 2**63, n, dtype=np.uint64)
            b = a[missing:]
            assert shingle_join.may_be_similar(
                shingle_join.parity_sketch(a), len(a), shingle_join.parity_sketch(b), len(b))
    a, b = (rng.integers(0, 2**63, 1000, dtype=np.uint64) for _ in range(2))
    assert not shingle_join.may_be_similar(shingle_join.parity_sketch(a), 1000, shingle_join.parity_sketch(b), 1000)
