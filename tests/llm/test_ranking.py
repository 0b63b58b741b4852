"""Word search, the Merkle manifest and the quality classifier against plain Python versions.

All rows are made up for the tests. They hold nulls, empty and repeated texts, ties and columns named
like results.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import classifier, merkle, queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, tree string, terms string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "The", "a-b", "É", "é", "x1", *("".join(rng.choices("abcdé日", k=rng.randint(1, 4))) for _ in range(80))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " \n", "the", "the", *[text(rng.randint(1, 60)) for _ in range(290)], "rare " + text(3000), "rare", "rare", "rare"]
    out = [(i, t, (None, "en", "en", "en", "de")[i % 5], f"s{i % 3}", len(t or "") or None, "s", "t", "u") for i, t in enumerate(texts)]
    return out + [out[7], out[7], (None, *out[9][1:]), (None, "rare", *out[9][2:])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ranked(rows, items, k):
    """The best documents of every item, by scoring all of them."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [collections.Counter(terms(r[1])) for r in rows]
    sizes = [c.total() for c in counts]
    n, total = sum(s > 0 for s in sizes), max(1, sum(sizes))
    spread = collections.Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) for t in set(terms(text))}
        damping = [50 + 50 * s * n // total for s in sizes]
        scores = [sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c) for c, m in zip(counts, damping)]
        best = sorted((-s, r[0] is None, r[0] or 0) for s, r in zip(scores, rows) if s > 0)[:k]
        out += [(item, i, None if null else doc, -s) for i, (s, null, doc) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("k", [5, 400])
def test_search_finds_what_scoring_all_documents_finds(spark, docs, rows, monkeypatch, k):
    monkeypatch.setattr(search, "BUCKET", 16)
    items = [(1, rows[20][1]), (2, "rare the THE"), (3, None), (4, "unseen"), (5, "rare"), (5, "rare"), (6, rows[40][1] + " é")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("query", F.lit("x"))
    for size in (search.BLOCK_CHARS, 100):  # one block of items, then several
        monkeypatch.setattr(search, "BLOCK_CHARS", size)
        found = [tuple(r) for r in search.rank(docs, table, k).collect()]
        assert collections.Counter(found) == collections.Counter(ranked(rows, items, k))


def test_search_of_empty_tables_finds_nothing(docs, spark):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.rank(docs.limit(0), items).count() == 0
    assert search.rank(docs, items.limit(0)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    doc, body, lang, source, n = row[:5]
    return sha(*map(text, (doc, source, lang, None if n is None else n + more, body)))


def climbed(nodes, fan_out):
    """A tree's digest, and of each leaf the siblings (before, behind) on every level."""
    steps, level = [[] for _ in nodes], [(n, [i]) for i, n in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
        for run in runs:
            for i, (_, leaves) in enumerate(run):
                for x in leaves:
                    steps[x].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1 :])))
        level = [(sha(*(n for n, _ in run)), [x for _, leaves in run for x in leaves]) for run in runs]
    return level[0][0], steps


@pytest.mark.parametrize("fan_out, levels", [(2, 7), (2, 2), (3, 1)])
def test_manifest_equals_trees_built_one_by_one(docs, rows, monkeypatch, fan_out, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    fields = merkle.leaf_digest(*[F.col(c) for c in queries.DOCUMENT_FIELDS])
    built = merkle.build_manifest(docs, fields, F.col("lang"), F.col("doc_id"), [F.col("doc_id")], fan_out)
    found = built.withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps"))).collect()
    trees = []
    for lang in (None, "de", "en"):
        leaves = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((leaves, *climbed([leaf(r) for r in leaves], fan_out)))
    root, above = climbed([t[1] for t in trees], fan_out)
    want = [(r[0], leaf(r), tree[1], s + up) for tree, up in zip(trees, above) for r, s in zip(tree[0], tree[2])]
    got = [(r.row.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.steps]) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {(r.root, r.folded) for r in found} == {(root, root)}


def test_manifest_shows_which_copies_changed(docs, rows):
    copies = docs.withColumn("copied", F.when(F.col("doc_id") == 8, F.lit("changed")).otherwise(F.col("text")))
    checked = queries.verify_documents(copies, {"text": "copied"}).collect()
    assert len(checked) == len(rows) and {r.doc_id for r in checked if not r.verified} == {8}
    assert queries.verify_documents(copies.limit(0), {"text": "copied"}).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Ordinary texts, and three made-up kinds of poor ones."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9))) for _ in range(900)]

    def text(kind):
        w = rng.choices(vocabulary, k=rng.randint(20, 300))
        if kind == 1:
            return " ".join(w).upper() + "!!!"
        if kind == 2:
            return " | ".join(w) + " ### $$$"
        if kind == 3:
            return " ".join([w[0]] * 50 + [w[1]] * 50)
        return ". ".join(" ".join(w[i : i + 9]).capitalize() for i in range(0, len(w), 9)) + "."

    data = [(i, text(i % 15), int(i % 15 not in (1, 2, 3)), "x") for i in range(600)]
    return spark.createDataFrame(data, "doc_id long, text string, label int, stats string").repartition(4)


def test_classifier_tells_held_out_texts_apart(labelled):
    measured = classifier.measure_texts(labelled, keep=("doc_id", "label"))
    model = classifier.train(measured.where("doc_id % 4 <> 2"))
    scored = classifier.score_texts(measured.where("doc_id % 4 = 2"), model).collect()
    right = [(r.score >= 0.7) == (r.label == 1) for r in scored]
    assert len(right) == 150 and np.mean(right) > 0.97


def test_classifier_scores_every_row(labelled, docs, rows):
    model = classifier.train(classifier.measure_texts(labelled, keep=("label",)))
    scores = classifier.score_texts(classifier.measure_texts(docs), model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (0, 1, 2)}) == 1  # null and empty texts
    assert classifier.score_texts(classifier.measure_texts(docs.limit(0)), model).count() == 0
    with pytest.raises(ValueError):
        classifier.train(classifier.measure_texts(labelled.where("label = 1"), keep=("label",)))


def test_statistics_equal_plain_counts():
    texts = ["", "One two two. Three!\nfour\nfour", "  ", "É é 12"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for text, stats in zip(texts, classifier.measure(data, offsets)):
        w, usual = text.split(), classifier.USUAL_WORDS
        lines = [x for x in text.split("\n") if x.strip()]
        share = lambda part, each: math.log((part + each * usual) / (len(w) + usual) + 0.02)
        assert stats[0] == pytest.approx(share(len(re.findall("[A-Z]", text)), 0.15))
        assert stats[4] == pytest.approx(share(len(re.findall("[0-9]", text)), 0.02))
        assert stats[5] == pytest.approx(share(sum(a == b for a, b in zip(w, w[1:])), 0.005))
        assert stats[6] == pytest.approx(math.log((len(set(w)) + usual) / (len(w) + usual) ** 0.9))
        assert stats[7] == pytest.approx(math.log((len("".join(w)) + 5 * usual) / (len(w) + usual)))
        assert stats[8] == pytest.approx(math.log((len(w) + usual) / (len(lines) + 1)))
        assert stats[9] == pytest.approx(math.log((len(lines) - len(set(lines))) / (len(lines) + 3) + 0.05))
