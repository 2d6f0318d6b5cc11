"""Resampling, filter audit and mixing against plain Python; all texts are made up for the tests."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import filter_audit, mixing, resampling
from starmart.llm.prefix_sums import with_sum_before

SCHEMA = "doc_id long, text string, lang string, source string, score string, taken int"  # the last two clash with result columns
WORDS = "alpha Beta GAMMA delta7 épée 日本 x-y don't $5 a|b".split()


def made_up_rows():
    """Short, long, empty, null and repeated texts; a third of all rows share one text and source."""
    rng = random.Random(4)
    rows = [(0, None, "en", "web", "s", 1), (1, "", None, None, "s", 1), (2, " \t\n", "en", "", "s", 1), (3, "SHOUTING " * 4000, "de", "web", "s", 1)]
    rows += [(k, "the same old text " * 60, rng.choice(["en", "de", None]), "web", "s", 1) for k in range(4, 40)]
    rows += [(k, " ".join(rng.choices(WORDS, k=rng.randint(0, 300))), rng.choice(["en", "fr", None]), rng.choice(["web", "books", "wiki", "Ωmega", None]), "s", 1) for k in range(40, 110)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def runs_of(text, longest):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return words, [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_plain_python(spark, docs, longest):
    target = ["Alpha beta! alpha", None, "épée 日本 日本", ""]
    found = resampling.importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=97)
    bucket = lambda run: zlib.crc32(run.encode()) % 97
    own, other = collections.Counter(), collections.Counter()
    for row in made_up_rows():
        own.update(map(bucket, runs_of(row[1], longest)[1]))
    for text in target:
        other.update(map(bucket, runs_of(text, longest)[1]))
    gain = [math.floor(1000 * math.log((other[b] + 1) * (own.total() + 97) / ((own[b] + 1) * (other.total() + 97)))) for b in range(97)]
    expected, eligible = {}, []
    for doc_id, text, *_ in made_up_rows():
        words, runs = runs_of(text, longest)
        weight = sum(gain[bucket(r)] for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[doc_id] = (len(runs), weight, score)
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    drawn = {d: k + 1 for k, (_, d) in enumerate(sorted(eligible)[: 30 * len(eligible) // 100])}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {d: (*x, drawn.get(d)) for d, x in expected.items()}
    kept = resampling.drawn_documents(docs, found)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(drawn)


def test_sample_of_nothing_and_repeated_ids(spark, docs, empty):
    target = docs.select("text")
    assert resampling.importance_sample(empty, target).count() == 0
    assert resampling.importance_sample(docs, empty).where("rank is not null").count() > 0
    twice = spark.createDataFrame([(7, "a b " * 20)] * 10 + [(None, "a b " * 20)] * 10, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.importance_sample(twice, target, percent=50).collect()]
    assert sorted(filter(None, ranks)) == list(range(1, 11)) and len(ranks) == 20


def test_filter_audit_equals_plain_python(spark, docs):
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 100)] + [(5000, 1, 1)]
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    known, seen, facts = {d: (q, t) for d, q, t in labels}, set(), collections.defaultdict(list)
    for doc_id, text, lang, *_ in made_up_rows():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        facts[lang or ""].append(({k for k, v in fails.items() if v}, *known.get(doc_id, (None, None))))
    expected = {}
    for part, rows in facts.items():
        total = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            for step, letter in enumerate(order):
                before = set(order[:step])
                gone = [r for r in rows if r[0] & before]
                here = [r for r in rows if letter in r[0] and not r[0] & before]
                total[letter] += len(here)
                alone = sum(r[0] == {letter} for r in rows)
                expected[part, "".join(order), step + 1] = [len(rows) - len(gone) - len(here), len(here), sum(letter in r[0] for r in gone), alone, sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()} == expected


def test_filter_audit_with_own_filters_and_without_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(empty, labels).count() == 0
    short = filter_audit.filter_interactions(docs, labels, {"x": docs["text"].isNull()}, copies="y")
    assert {(r.filter_order, r.step) for r in short.collect()} == {("xy", 1), ("xy", 2), ("yx", 1), ("yx", 2)}


def filled(sizes, weights, total, most):
    """Share by weight, stop at the most, share the excess again until none is above."""
    targets, open_ones = dict.fromkeys(sizes, 0.0), set(sizes)
    while True:
        left = total - sum(targets[s] for s in sizes if s not in open_ones)
        over = set()
        for s in open_ones:
            targets[s] = left * weights[s] / sum(weights[x] for x in open_ones)
            over |= {s} if targets[s] > most * sizes[s] else set()
        if not over:
            return targets
        for s in over:
            targets[s] = float(most * sizes[s])
        open_ones -= over


@pytest.mark.parametrize("weights", [(5, 2, 1), (1, 50), (1, 1, 40, 3, 700)])
def test_mix_reaches_every_target(docs, weights):
    rows = mixing.mix_sources(docs, weights).collect()
    sizes = collections.Counter()
    for _, text, _, source, *_ in made_up_rows():
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = filled(dict(sizes), {s: weights[k % len(weights)] for k, s in enumerate(names)}, sizes.total(), 3)
    taken = collections.Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert len(rows) == len(made_up_rows()) and all(taken[s] == round(targets[s]) for s in names)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(2), weights).collect()))


def test_mixed_documents_repeat_whole_epochs(docs, empty):
    mix = mixing.mix_sources(docs, (1, 50))
    words = collections.Counter()
    for r in mixing.mixed_documents(docs, mix).collect():
        words[r.doc_id] += r.words
    assert words == {r.doc_id: r.taken for r in mix.collect() if r.taken}
    assert mixing.mix_sources(empty).count() == 0
    assert {r.taken for r in mixing.mix_sources(docs.where("doc_id < 3")).collect()} == {0}


def test_sums_before_each_row(spark):
    rows = [(k % 2, k * 7919 % 1000, k % 5) for k in range(1000)]
    df = spark.createDataFrame(rows, "g int, k int, n long")
    for group in (None, "g"):
        expected, total = set(), collections.Counter()
        for g, k, n in sorted(rows, key=lambda r: r[1]):
            expected.add((g, k, n, total[g if group else 0]))
            total[g if group else 0] += n
        assert {tuple(r) for r in with_sum_before(df, "before", "n", [F.col("k")], group).collect()} == expected
