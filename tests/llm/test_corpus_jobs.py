"""Corpus jobs on small rows with known answers; all texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, chat, exact_dedup, language_id, near_dedup, packing, queries, repeats, token_files, toxicity, vector_search

SCHEMA = "doc_id long, text string, kept string, group_size int"  # the last two clash with result columns
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(40_000))
TEXTS = [
    (1, "One  two\tthree four five six seven eight"), (2, "One two three four five six seven eight"), (3, None), (4, ""), (5, "   "),
    (6, "Don't stop <|endoftext|> ÀÉ ΣΑΣ 日本 🎉 12.5!! a\x1cb"), (7, LONG), (8, LONG + " end"), (9, "word"), (9, "word"), (None, "no id here"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    json = queries.word_tokenizer()
    return json, Tokenizer.from_str(json)


def ids_of(tokenizer, text):
    return tokenizer[1].encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_exact_copies_within_and_across_deliveries(spark, docs, empty):
    index = exact_dedup.DigestIndex(spark, buckets=4)
    first = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(docs).collect()}
    assert {(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True), (9, 9, 2, True)} <= first
    again = index.add(spark.createDataFrame([(0, "word", "", 0), (20, "new", "", 0)], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in again} == {(0, 9, False), (20, 20, True)}
    assert index.add(empty).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 8, 9]


def test_packing_covers_every_id_once(docs, empty, tokenizer):
    rows = packing.write_buckets(packing.pack(docs, tokenizer[0], end_id=1, longest=256)).collect()
    found = collections.defaultdict(list)
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 and len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, r.ids))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in TEXTS:
        if doc_id != 9:
            joined = b"".join(i for _, i in sorted(found[doc_id]))
            assert joined == np.array([*ids_of(tokenizer, text), 1], "<u4").tobytes()
    assert packing.pack(empty, tokenizer[0], end_id=1).count() == 0


def test_bpe_equals_the_library(docs, empty, tokenizer):
    rows = bpe.decode_documents(bpe.encode_documents(docs, tokenizer[0]), tokenizer[0]).collect()
    texts = dict(TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = ids_of(tokenizer, texts[r.doc_id])
        assert r.ids == ids and r.text == tokenizer[1].decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, tokenizer[0]).count() == 0
    assert sorted(bpe.round_trip_documents(docs, tokenizer[0]).collect(), key=repr) == sorted(rows, key=repr)


def test_bpe_remembers_a_bounded_number_of_words(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_WORDS", 100, raising=False)
    monkeypatch.setattr(bpe, "CHUNKS_AT_ONCE", 50, raising=False)
    model = bpe.BpeModel(tokenizer[0])
    words = [f"w{k}" for k in range(2000)]
    ids, counts = model.encode_chunks(words)
    expected = [ids_of(tokenizer, word) for word in words]
    assert ids.tolist() == [i for found in expected for i in found] and counts.tolist() == [*map(len, expected)]
    assert len(model._remembered) <= 250


def test_bpe_on_random_words(tokenizer):
    model, pick = bpe.BpeModel(tokenizer[0]), random.Random(3)
    for _ in range(3000):
        word = "".join(pick.choice("aeinrstohlé'1.") for _ in range(pick.randint(1, 14)))
        assert model.encode(word) == ids_of(tokenizer, word), word


def test_token_files_read_back_and_pick_documents(docs, empty, tokenizer):
    manifest = token_files.write_token_files(docs, tokenizer[0], end_id=2)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    at = 0
    for r in rows:
        expected = [*ids_of(tokenizer, dict(TEXTS)[r.doc_id]), 2]
        assert r.start == at and zlib.crc32(r.ids) == crc(expected)
        at += len(expected)
    assert {r.doc_id for r in token_files.read_token_files(manifest, wanted=[6, 8, 77]).collect()} == {6, 8}
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer[0], end_id=2)).count() == 0


def test_near_duplicates_against_all_pairs(spark, docs, empty):
    pick = random.Random(5)
    rows, words = [], [f"t{i}" for i in range(400)]
    for family in range(12):
        base = [pick.choice(words) for _ in range(pick.choice((6, 40, 200)))]
        for _ in range(6):
            changed = [pick.choice(words) if pick.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(changed), "", 0))
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t, *_ in rows}
    parent = {i: i for i in sets}
    for _ in sets:  # smallest label spreads along links
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if got == parent:
            break
    assert got == parent
    odd = [(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()]
    assert {(1, 4, 1), (2, 4, 1), (3, 0, 3), (4, 0, 4), (9, 1, 9)} <= set(odd) and (8, 7) in {(i, c) for i, _, c in odd}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_original_with_thousands_of_copies_unlike_each_other(spark):
    pick = random.Random(8)
    original = [f"o{i}" for i in range(200)]
    rows = [(4000, " ".join(original), "", 0)]
    for i in range(4000):  # four edits far apart: 0.82 like the original, about 0.69 like each other
        copy = list(original)
        for at in range(4):
            copy[at * 50 + pick.randrange(5, 45)] = f"e{i}x{at}"
        rows.append((i, " ".join(copy), "", 0))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert {r.component_id for r in got.select("component_id").distinct().collect()} == {0}


def test_seemingly_sure_pairs_hide_no_link(spark):
    pick = random.Random(6)
    original = [f"o{i}" for i in range(200)]
    rows = [(400, " ".join(original), "", 0)]
    for i in range(400):  # two edits: 0.90 like the original, about 0.82 like each other
        copy = list(original)
        for at in range(2):
            copy[at * 100 + pick.randrange(5, 95)] = f"e{i}x{at}"
        rows.append((i, " ".join(copy), "", 0))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=90)
    assert {r.component_id for r in got.collect()} == {0}


def test_link_whose_signatures_agree_little(spark):
    pick, texts = random.Random(2), []
    for _ in range(20_000):  # 24 shingles, and the first 18 of them
        words = [f"{pick.getrandbits(40):x}" for _ in range(28)]
        texts += [" ".join(words), " ".join(words[:22])]
    sets = near_dedup.Shingler().sets(pa.array(texts))
    rows = near_dedup.signatures(sets)
    same = rows[::2] == rows[1::2]
    rooted = same.reshape(len(same), near_dedup.TREES, near_dedup.ROOT).all(axis=2).any(axis=1)
    links = [100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y)) for x, y in zip(sets[::2], sets[1::2])]
    k = int(np.flatnonzero(rooted & links & (same.mean(axis=1) < 0.57))[0])
    got = near_dedup.near_duplicates(spark.createDataFrame([(i, texts[2 * k + i], "", 0) for i in range(2)], SCHEMA))
    assert [r.component_id for r in got.collect()] == [0, 0]


def test_sketches_never_rule_out_a_link():
    pick = np.random.default_rng(4)
    for size in (1, 7, 100, 3000, 20_000):
        for _ in range(20):
            a = np.unique(pick.integers(0, 2**63, size, dtype=np.uint64))
            b = np.unique(np.concatenate([a[size // 7 :], pick.integers(0, 2**63, size // 7, dtype=np.uint64)]))
            common = len(np.intersect1d(a, b))
            bits = [np.frombuffer(x, np.uint64).reshape(1, -1) for x in near_dedup.sketches([a, b])]
            left = near_dedup.spare(*bits, np.array([len(a)]), np.array([len(b)]), 75)[0]
            assert left >= 0 or 100 * common < 75 * (len(a) + len(b) - common)


def test_repeats_against_a_plain_search(spark, docs, empty):
    pick = random.Random(9)
    phrases = ["".join(pick.choice("abcdé ") for _ in range(pick.choice((30, 49, 50, 51, 90)))) for _ in range(12)]
    rows = [(i, "".join(pick.choice(phrases) + pick.choice(("", "x", "yz")) for _ in range(pick.randint(0, 6))), "", 0) for i in range(60)]
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = set()
    for i, text, *_ in rows:
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        assert got[i] == bytes(b for p, b in enumerate(data) if p not in gone), i
        seen.update(strings)
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(TEXTS)
    assert repeats.remove_repeats(empty).count() == 0


def test_only_cut_characters_go_with_a_repeat(spark):
    passage = "".join(chr(97 + i * i % 26) for i in range(49))
    rows = [(1, "clean \ufffd text", "", 0), (2, passage + "é", "", 0), (3, f"\ufffdà{passage}è end\ufffd", "", 0)]  # é and è share their first byte
    left = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {1: "clean \ufffd text", 2: passage + "é", 3: "\ufffdà end\ufffd"}


def test_chat_round_trip_and_turn_order(spark):
    tricky = "<|end|> <\\|end|> <|turn|>user<|says|> \\"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (None, 0, None, "x"), (1, 2, "assistant", "again")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\nassistant\nagain\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256((tricky + "again").encode()).hexdigest() and got[1].loss_chars == len(tricky) + 5
    assert not got[1].in_order and not got[2].in_order and got[None].n_turns == 1


def test_languages_and_toxicity_on_held_out_documents(spark, data_dir, docs, empty):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in queries.documents(spark, folder).select("doc_id", "lang").collect()}
    held_out = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    filters = language_id.LanguageFilters.build(["a"], [np.arange(5, dtype=np.uint64)], 1 << 10)
    assert {r.doc_id: r.lang_pred for r in language_id.identify(docs, filters).collect()}[3] == "und"
    classes = toxicity._classes()
    insults, clean = ["blorgface", "snurfhead", "grumbletwit"] * 3, ["morning", "table", "window", "letter", "garden", "silver", "number"] * 5
    model = toxicity.fit_machine(insults, clean, [*insults[:3], *clean[:7]], classes)
    margins = model.margins(["blorgface", "b.l.o.r.g.f.a.c.e", "blorgxface", "table", "to"], classes)
    assert (margins[:3] > 0).all() and (margins[3:] < 0).all()
    rows = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, model).collect()}
    assert rows[3] == rows[4] == 0 and toxicity.score_documents(empty, model).count() == 0


def test_search_equals_brute_force_with_ties(spark):
    pick = np.random.default_rng(1)
    data = [(i, pick.integers(-300, 300, 8).tolist()) for i in range(900)] + [(i, [7] * 8) for i in range(900, 1100)] + [(2000, None), (None, [1] * 8)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, shard_rows=300).collect()}
    rows = [(i, np.array(v)) for i, v in data if i is not None and v is not None]
    expected = set()
    for q, x in rows:
        if q % 50 == 0:
            best = sorted((-int(v @ x), i) for i, v in rows if i != q)[:5]
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_nearest_vectors_broadcast_neither_queries_nor_shards(spark, capsys):
    vectors = spark.range(600).selectExpr("id AS vec_id", "array(id % 7, id % 11) AS vector")
    vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, shard_rows=100).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_names_with_equal_high_bits_sort_like_a_stable_sort():
    random = np.random.default_rng(3)
    for size in range(60):
        names = random.integers(0, 20, size, dtype=np.uint64)
        names[: size // 9] += np.uint64(2**63)  # a wide range: the others differ in low bits only
        assert (repeats.stable_order(names) == np.argsort(names, kind="stable")).all()


def test_cutting_repeats_leaves_other_columns_alone(spark):
    rows = spark.sql("SELECT id doc_id, repeat('the same words ', 9) text, timestamp'2024-01-01 00:00:00.123456' seen, timestamp_ntz'1969-01-01 00:00:00.000001' local, map(7, id) m, struct(id, null as n) s, cast(id as decimal(20,3)) d, id % 2 = 0 even FROM range(4)")
    rows = rows.withColumn("s", rows["s"].dropFields("n"))
    left = repeats.without_repeats(rows)
    assert left.columns == rows.columns and [f.dataType for f in left.schema] == [f.dataType for f in rows.schema]
    assert left.drop("text").orderBy("doc_id").collect() == rows.drop("text").orderBy("doc_id").collect()


def test_a_hundred_languages(spark):
    letters = [chr(0x4E00 + 100 * k) for k in range(100)]
    rows = [(4 * k + j, f"{x}{chr(ord(x) + 1)}{x} " * 5, f"lang{k:02}") for k, x in enumerate(letters) for j in range(4)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(known, language_id.train(known, cells=1 << 16)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}


def test_toxicity_learns_from_labelled_sentences(spark, empty):
    pick = random.Random(5)
    calm = [f"{a}{b}" for a in ("mor", "tab", "win", "let", "gar", "sil") for b in ("ning", "ble", "dow", "ter", "den", "ver")]
    sentence = lambda: " ".join(pick.choices(calm, k=8)) + ". "
    insult = lambda: pick.choice(["snurfhead", "blorgface", "s.n.u.r.f.h.e.a.d", "snurfxhead", "Blorgface"])
    rows = [(k, sentence() * 2 + (f"You {insult()}! " if k % 3 == 0 else "") + sentence(), int(k % 3 == 0)) for k in range(400)] + [(500, None, 1), (501, "", 0), (502, "x", None)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [toxicity.train(known.where("doc_id % 5 != 0"), known.select("doc_id", "toxic").repartition(n)) for n in (1, 5)]
    assert (models[0].weights == models[1].weights).all() and models[0].threshold == models[1].threshold
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(known, models[0]).collect()}
    held_out = [(found[i], toxic) for i, text, toxic in rows if i < 400 and i % 5 == 0]
    assert all(p == t for p, t in held_out) and found[500] == found[501] == 0
    kept = toxicity.drop_toxic(known, models[0])
    assert kept.columns == known.columns and {r.doc_id for r in kept.collect()} == {i for i, p in found.items() if not p}
    nothing = toxicity.train(empty, known.select("doc_id", "toxic"))
    assert {r.predicted for r in toxicity.score_documents(known, nothing).collect()} == {0}
    assert toxicity.drop_toxic(empty, models[0]).count() == 0


def test_every_character_is_encoded_like_the_library(tokenizer):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"{c} a{c}b" for c in characters[k : k + 64]) for k in range(0, len(characters), 64)]
    model = bpe.BpeModel(tokenizer[0])
    for text, expected in zip(texts, tokenizer[1].encode_batch(texts, add_special_tokens=False)):
        assert model.encode(text) == expected.ids, ascii(text[:20])
        assert model.encode_chunks(re.split("[ \t-\r]+", text))[0].tolist() == expected.ids, ascii(text[:20])
