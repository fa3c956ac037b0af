"""Search, mixing and the filter audit against plain Python, on rows made up for the tests."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dbfleet.llm import filter_audit, lexical_search, mixing

ODD = [None, "", " ", "\x00", "one", "Two TWO words#", "ß ﬁ 😀 É", "x" * 50_000, "tick " * 9_000, "a b", "b a", "A, b!", "a b"]


def _texts(n, seed=1):
    r = random.Random(seed)
    return [" ".join(f"w{int(r.paretovariate(0.6)) % 400}" for _ in range(r.choice([3, 12, 60, 300]))) for _ in range(n)]


def _ranked(docs, items, k):
    word = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bag = lambda t: collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(t or ""))
    bags = [(i, bag(t)) for i, t in docs]
    n, words = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = collections.Counter(w for _, b in bags for w in b)
    rows = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 75 + (25 * b.total() * n) // words
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                                * (10**9 * b[w] // (1000 * b[w] + 12 * m)) for w, times in bag(text).items()), i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(rows)


def test_search_equals_scoring_every_document(docs, spark):
    texts = ODD + _texts(150) + _texts(40, 2) * 3
    items = [(i, t) for i, t in enumerate([*_texts(12, 3), "A b b", "nowhere", "", None])]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = lexical_search.search_documents(docs(texts), table.union(table.limit(3)), 7)
    assert sorted(map(tuple, got.collect())) == _ranked(list(enumerate(texts)), items, 7)


def test_search_in_blocks_of_queries_gives_the_same(docs, spark, monkeypatch):
    items = spark.createDataFrame(list(enumerate(_texts(9, 5))), "item_id int, text string")
    whole = sorted(lexical_search.search_documents(docs(_texts(60)), items, 5).collect())
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 200)
    monkeypatch.setattr(lexical_search, "STEP", 50)
    assert sorted(lexical_search.search_documents(docs(_texts(60)), items, 5).collect()) == whole


def test_search_of_empty_tables_and_repeated_or_missing_ids(docs, spark):
    items = spark.createDataFrame([(1, "a b"), (None, "b")], "item_id int, text string")
    assert lexical_search.search_documents(docs([]), items).count() == 0
    assert lexical_search.search_documents(docs(ODD), items.limit(0)).count() == 0
    got = lexical_search.search_documents(docs(["a b", "a b", "c", "b a", "c c"], [4, 4, 9, None, 8]), items).collect()
    assert sorted(((r.item_id or 0, r["rank"], r.doc_id) for r in got), key=str) == [
        (0, 1, 4), (0, 2, 4), (0, 3, None), (1, 1, 4), (1, 2, 4), (1, 3, None)]


def test_budgets_are_met_to_the_word():
    r = np.random.default_rng(3)
    sizes = np.arange(1, 400)
    counts = r.integers(1, 2000, 399)
    for budget in (0, 1, 977, 1_234_567, int((sizes * counts).sum()) - 1):
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (sizes * taken).sum() == budget
    # No sum of these is exact; 70,000 and 140,000 are the choices.
    assert mixing.fit_budget(np.array([70_000]), np.array([5]), 100_000).tolist() == [1]


def test_mixes_follow_the_weights(spark):
    texts = [(i, t, s) for i, (t, s) in enumerate(itertools.product(_texts(90), ["a", "b", "C", None]))]
    texts += [(9000 + i, t, "tiny") for i, t in enumerate(["one two", "three", "", None])] + [(9100, None, "void")] * 2
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    rows = mixing.mix_sources(docs, 3).collect()
    source = {i: s for i, _, s in texts}
    size = {i: len((t or "").split()) for i, t, _ in texts}
    assert len(rows) == len(texts) and all(r["size"] == size[r.doc_id] and 0 <= r.copies <= 3 for r in rows)
    # C, a, b, tiny, void and NULL weigh 1, 2, 3, 1, 2, 3; tiny is full at 9 words, void at 0.
    total = sum(size.values())
    share = {"C": 1, "a": 2, "b": 3, None: 3}
    want = {s: (total - 9) * w / 9 for s, w in share.items()} | {"tiny": 9, "void": 0}
    for s, target in want.items():
        own = [r for r in rows if source[r.doc_id] == s]
        assert {round(r.target, 6) for r in own} == {round(target, 6)} and len({r.source_size for r in own}) == 1
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= 1
    again = mixing.mix_sources(docs.repartition(7), 3).collect()
    assert sorted(rows) == sorted(again)
    some = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert {source[r.doc_id] for r in mixing.mix_sources(docs, some).where("copies > 0").collect()} == {"a"}
    assert mixing.mix_sources(docs.limit(0), 3).count() == 0


def _audited(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, t, _ in docs:
        first[t or ""] = min(i, first.get(t or "", i))
    parts = collections.defaultdict(list)
    for i, t, s in docs:
        t = t or ""
        words = re.findall("[^\x20\x09-\x0D]+", t)
        parts[s or ""].append(((len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                                100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search("[#$%&*|]", t)),
                                i > first[t]), *marks.get(i, (False, False))))
    rows = []
    for part, every in parts.items():
        removals, steps = collections.Counter(), []
        for order in itertools.permutations(range(5)):
            left, gone = every, []
            for step, f in enumerate(order):
                out, left = [d for d in left if d[0][f]], [d for d in left if not d[0][f]]
                removals[f] += len(out)
                steps.append((f, part, "".join("ABCDE"[x] for x in order), step + 1, len(left), len(out),
                              sum(d[0][f] for d in gone), sum(d[0][f] and sum(d[0]) == 1 for d in every),
                              sum(d[1] for d in out), sum(d[2] for d in out)))
                gone += out
        rows += [(*s[1:], removals[s[0]]) for s in steps]
    return sorted(rows)


def test_the_audit_equals_running_every_order(spark):
    texts = ODD + _texts(60) + [t.upper() for t in _texts(20)] + _texts(30) + [t + " $" for t in _texts(20, 8)]
    docs = [(i, t, ["x", "y", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(docs), 3)] + [(5000, 1, 1)]
    got = filter_audit.audit_text_filters(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string").withColumn("cell", F.lit("x")),
        spark.createDataFrame([*labels, (None, 1, 1), labels[0]], "doc_id bigint, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == _audited(docs, labels)


@pytest.mark.parametrize("ids, kept", [([1, 1, 2], 2), ([None, None, 2], 3)])
def test_rows_that_repeat_the_first_id_or_have_none_are_no_copies(spark, ids, kept):
    docs = spark.createDataFrame([(i, "same", "s") for i in ids], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit_text_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [r.kept for r in rows] == [kept]
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0
