"""Corpus operators against brute-force versions over small texts made up for the tests."""

import hashlib
import os
import random
import string
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from visage.llm import class_lm, decontaminate, language, multiset_hash, packing, phrases, secrets, simhash
from visage.operators.groups import connected_components

SCHEMA = "doc_id long, text string, lang string, item_id long, gram long, n long"


def table(spark, texts, lang="en"):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeüß", k=rng.randint(1, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=40))
    made += [f"{made[3]} {shared} {made[4]}", f"x {shared}", shared.upper(), made[7], made[7], "ab " * 200]
    return [*made, None, "", " \n\t ", "...", "one"]


def test_contamination_marks_every_word_of_copied_windows(spark, texts):
    items = [(1, texts[41]), (2, "one"), (3, None), (4, ""), (None, texts[5]), (10, texts[41]), (2, "one")]
    found = decontaminate.contamination(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}

    def words(text):
        return [w for w in re.split(decontaminate.BETWEEN_WORDS, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]

    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            of = words(passage)
            size = min(13, len(of))
            windows = {tuple(of[k : k + size]) for k in range(len(of) - size + 1)} if of else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(item)
        assert (rows[i]["n_words"], rows[i]["n_hit"]) == (len(own), len(hit))
        assert set(rows[i]["items"]) == ids - {None}
        assert rows[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_fingerprints_and_groups(spark, texts):
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = []
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert rows[i]["bits"] % 2**64 == prints[-1]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_dense_buckets_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    bits = {0}
    while len(bits) < 300:  # a chain of fingerprints, each two bits from an earlier one
        bits.add(int(rng.choice(list(bits))) ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))))
    entries = spark.createDataFrame(list(enumerate(sorted(bits))), "doc_id long, bits long")
    groups = connected_components(simhash.fingerprint_links(entries)).collect()
    assert len(groups) == 300 and {r["component"] for r in groups} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 5), (3, 9), (9, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 9: 3}


def test_repeated_strings_are_removed_exactly(spark, texts):
    rows = {r["doc_id"]: r for r in phrases.without_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone.update(range(s, s + 100))
            seen.add(data[s : s + 100])
        assert bytes(rows[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_packing_keeps_every_id_once(spark, texts):
    from tokenizers import Tokenizer

    docs = [*texts, "long words and  spaces\n\n " * 1500, "<|endoftext|> ² x\x1c y", "a  <|endoftext|><|endoftext|>  b <|endoftext"]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*encoder.encode(t or "", add_special_tokens=False).ids, 1] for t in docs]
    rows = packing.pack_documents(table(spark, docs)).collect()
    for doc, own in enumerate(ids):
        pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc)
        assert sum(n for _, n, _ in pieces) == len(own)
        for start, n, crc in pieces:
            assert zlib.crc32(np.array(own[start : start + n], "<u4").tobytes()) == crc
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_pack_plan_places_every_length():
    rng = random.Random(2)
    histogram = {rng.randint(1, 64): rng.randint(1, 500) for _ in range(40)}
    plan = packing.plan_packs(histogram, 64)
    assert all(sum(lengths) <= 64 for _, lengths in plan)
    placed = {n: sum(count * lengths.count(n) for count, lengths in plan) for n in histogram}
    assert placed == histogram


def test_language_on_held_out_texts(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "sf0.01", "documents.parquet"))
    model = language.train(docs.where(~language.held_out()))
    test = docs.where(language.held_out())
    right = language.identify(test, model).join(test, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.95 * test.count()
    assert model.predict(None) == model.predict("12 %") == ("und", 0.0)
    assert language.train(docs.limit(0)).predict("a") == ("und", 0.0)


def test_rare_language_is_learned_beside_a_hot_one(spark):
    letters = "abcdefghijklmnopqrst"  # 160,000 made-up words, each more frequent than any of the rare language
    hot = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters)
    rare = "ыщё жюя эъь"  # made up too
    docs = [(1, hot, "en"), (2, hot, "en"), (3, rare, "xx"), (4, "жюя", None), (5, "щёжъ", None), (5, "abcd", None), (6, None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ["en", "xx"]
    found = sorted((r["doc_id"], r["lang_pred"]) for r in language.identify(docs, model).collect())
    assert found == [(1, "en"), (2, "en"), (3, "xx"), (4, "xx"), (5, "en"), (5, "xx"), (6, "und")]
    kept = sorted((r["doc_id"], r["lang"]) for r in language.keep_identified(docs, model).collect())
    assert kept == found[:-1]


def test_class_model_beats_word_frequencies(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "sf0.01", "documents.parquet"))
    model, counts = class_lm.train(docs.where(~class_lm.held_out()))
    scores = class_lm.score(docs.where(class_lm.held_out()), model, counts).selectExpr("sum(score) > sum(base_score)", "count(*)")
    better, n = scores.first()
    assert better and n > 100
    empty = class_lm.score(table(spark, [None, ""]), model, counts).collect()
    assert [r["n_tokens"] for r in empty] == [1, 1]


def test_words_are_classed_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "CLUSTERED_WORDS", 30)
    monkeypatch.setattr(class_lm, "HEAD_WORDS", 60)
    rng = random.Random(4)  # made-up sentences: things after "the", deeds after "we", all with one ending

    def pick(kind):
        return f"{kind}{rng.randint(0, 4) if rng.random() < 0.6 else rng.randint(5, 150)}ing"

    docs = [" ".join(f"the {pick('thing')} we {pick('deed')}" for _ in range(20)) for _ in range(300)]
    docs += ["the thing7ing we deed7ing", "rare1 rare2 rare3 the", None]
    model, words = class_lm.train(table(spark, docs))
    rows = {bytes(r["word"]): (r["n"], r["class"]) for r in words.collect()}
    counted = Counter(w for d in docs for w in class_lm.tokens(d))
    assert {w: n for w, (n, _) in rows.items()} == counted
    kinds = [Counter(c for w, (n, c) in rows.items() if w.startswith(kind) and n > 5) for kind in (b"thing", b"deed")]
    assert not kinds[0].keys() & kinds[1].keys()

    def classes(text):
        return [rows[w][1] if w in rows else model.item_class[model.items(w)] for w in class_lm.tokens(text)]

    size = class_lm.CLASSES
    steps, in_class = np.full((size, size), 0.5), np.full(size, 0.5)
    for own in map(classes, docs):
        np.add.at(steps, ([own[-1], *own[:-1]], own), 1)
    for n, c in rows.values():
        in_class[c] += n + 0.5
    steps /= steps.sum(axis=1, keepdims=True)
    tests = [*docs[:3], *docs[-3:], "new1 new2 rare1 the rare3 new3"]
    found = {r["doc_id"]: r["score"] for r in class_lm.score(table(spark, tests), model, words).collect()}
    for i, text in enumerate(tests):
        own = classes(text)
        inside = [(rows.get(w, (0, 0))[0] + 0.5) / in_class[c] for w, c in zip(class_lm.tokens(text), own, strict=True)]
        assert found[i] == pytest.approx(np.log10(steps[[own[-1], *own[:-1]], own] * inside).sum())


def test_secret_patterns_and_redaction(spark):
    key = hashlib.md5(b"made up").hexdigest()  # credentials in this test are made up
    text = f"ü api_key = '{key[:12]}' and AKIA{'Z' * 12} or {key} but token: short, paſſword=abcdefghij"
    spans = secrets.base_spans(text)
    assert [k for k, _, _ in spans] == ["assign", "access", "hex"]
    assert text[slice(*spans[0][1:])] == f"api_key = '{key[:12]}"
    clean = secrets.redact(table(spark, [text, None, ""]), secrets.CharacterNetwork()).collect()
    assert key not in clean[0]["text"] and "short" in clean[0]["text"] and clean[1]["text"] is None


def test_network_learns_to_tell_keys_from_numbers():
    rng = random.Random(3)
    rows = []
    for i in range(600):  # made-up tokens: keys after an equals sign, numbers after a space
        chars = "0123456789abcdefXYZ" if i % 2 else "0123456789"
        rows.append(secrets.encode(("key=" if i % 2 else "no. ") + "".join(rng.choices(chars, k=24)), 4, 28))
    labels = np.arange(600) % 2
    network = secrets.CharacterNetwork().fit(np.array(rows), labels.astype(float))
    found = network.probability(np.array(rows)) >= network.threshold
    assert found[labels == 1].mean() > 0.95 and found[labels == 0].mean() < 0.05


def test_network_finds_keys_that_no_pattern_knows(spark):
    rng = random.Random(8)  # all keys, names and numbers in this test are made up

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 11))) for _ in range(n))

    def key(least=14):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(least, 40)))

    def number():
        return "".join(rng.choices(string.digits, k=16))

    texts = [f"{prose(40)} {number()} {prose(9)}" + (f' token = "{key()}" {prose(5)}' if i % 4 == 0 else "") for i in range(1200)]
    network = secrets.train(table(spark, texts))
    names = ["Authorization: Bearer ", "encryption_key=", "login_pw: ", "webhook = ", ""]
    hidden = [(f"{prose(6)} {names[i % 5]}", key(), f" {prose(6)}") for i in range(400)]
    found = {r["doc_id"]: r["spans"] for r in secrets.scan(table(spark, ["".join(h) for h in hidden]), network).collect()}
    hit = [any(s["start"] <= len(h[0]) and s["stop"] >= len(h[0] + h[1]) for s in found[i]) for i, h in enumerate(hidden)]
    assert sum(hit) >= 0.9 * len(hidden)
    clean = [f"{prose(60)} {number()} name: {prose(1)} {prose(20)}" for _ in range(400)]
    assert sum(len(r["spans"]) for r in secrets.scan(table(spark, clean), network).collect()) <= 4


def test_candidates_beside_findings():
    known = [("assign", 5, 30), ("hex", 12, 20), ("hex", 40, 50)]
    assert secrets._outside([(0, 5), (4, 6), (22, 28), (30, 40), (45, 60), (50, 52)], known) == [(0, 5), (30, 40), (50, 52)]


def test_multiset_hash_ignores_order_and_adds_up(spark):
    a, b = "first line here\nsecond one", "third line there"
    rows = multiset_hash.fingerprints(table(spark, [f"{a}\n{b}", f"{b}\n{a}", a, b, None, ""]))
    rows = {r["doc_id"]: (r["whole"], r["signs"]) for r in rows.collect()}
    assert rows[0] == rows[1] != rows[2] and rows[4] == rows[5]
    assert [(x + y) % 2**48 for x, y in zip(rows[2][0], rows[3][0], strict=True)] == rows[0][0]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(table(spark, ["x"]), benchmark).first()["n_hit"] == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert phrases.without_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert multiset_hash.fingerprints(none).count() == 0
    assert secrets.scan(none, secrets.train(none)).count() == 0
    model, counts = class_lm.train(none)
    assert class_lm.score(none, model, counts).count() == 0
