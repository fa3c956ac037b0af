"""Text operators against brute-force versions on rows made up for the tests.

All texts, credentials, addresses and numbers below are invented.
"""

import os
import random
import re
import struct

import pytest
import sentencepiece
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dbfleet.llm import (decontaminate, near_duplicates, passages, personal_data, quality, secrets, sentencepieces,
                         shards, toxicity)

ODD = [None, "", " ", "one", "Two words", "a b c d", "A B c d", "ß ﬁ 😀 \x00 ▁ x", "x" * 50_000, "tick " * 9_000]


def _words(seed, n, of=4000):
    r = random.Random(seed)
    return [f"w{r.randrange(of)}" for _ in range(n)]


def _components(texts, n, percent):
    sets = []
    for t in texts:
        ws = (t or "").encode().lower().split()
        sets.append({tuple(ws[i:i + n]) for i in range(max(1, len(ws) - n + 1))} if ws else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_equal_all_pairs(docs, n, percent):
    texts = list(ODD)
    for seed, size in ((1, 12), (2, 40), (3, 300)):
        base = _words(seed, size)
        for k in range(14):
            copy = list(base)
            for at in random.Random(100 * seed + k).sample(range(size), k // 2):
                copy[at] = f"new{k}-{at}"
            texts.append(" ".join(copy))
    got = near_duplicates.near_duplicate_groups(docs(texts), n, percent).collect()
    assert sorted(map(tuple, got)) == _components(texts, n, percent)


def test_near_duplicates_of_an_empty_table_and_repeated_ids(docs):
    assert near_duplicates.near_duplicate_groups(docs([])).collect() == []
    got = near_duplicates.near_duplicate_groups(docs(["a b", "a b", None], [3, 3, 3])).collect()
    assert sorted(map(tuple, got)) == [(3, 0, 3), (3, 1, 3), (3, 1, 3)]


def test_near_duplicates_hand_texts_to_python_in_small_batches(docs, spark, monkeypatch):
    name, seen, stored = "spark.sql.execution.arrow.maxRecordsPerBatch", [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, label: seen.append(int(spark.conf.get(name))) or stored(df, label))
    usual = spark.conf.get(name)
    near_duplicates.near_duplicate_groups(docs(["a b", "a b", None])).collect()
    assert seen and 0 < max(seen) <= 1_000 and spark.conf.get(name) == usual


def test_repeated_passages(docs):
    shared = _words(9, 60)
    texts = [" ".join(_words(20 + i, 80, 10**6) + shared[:50 + i] + _words(40 + i, 70, 10**6)) for i in range(5)]
    texts += [" ".join(_words(90, 200, 10**6))] * 2 + [" ".join(_words(91, 300, 10**6)), *ODD[:8]]
    rows = passages.repeated_passages(docs(texts)).collect()
    assert {x for r in rows for x in (r.doc_id, r.other_id)} == {0, 1, 2, 3, 4, 5, 6}
    for r in rows:
        own, other = texts[r.doc_id].split()[r.start:r.end], texts[r.other_id].split()[r.other_start:r.other_end]
        assert own == other and len(own) >= 50
    assert passages.repeated_passages(docs([])).collect() == []


def test_passages_side_by_side_are_found_where_the_other_text_holds_them_apart(docs):
    one, two = _words(1, 100, 10**6), _words(2, 100, 10**6)
    texts = [" ".join(one + two), *(" ".join(one + _words(i, 300, 10**6) + two) for i in range(3, 15))]
    rows = passages.repeated_passages(docs(texts)).where("doc_id = 0").collect()
    assert {(r.start, r.end) for r in rows} == {(0, 100), (100, 200)}


def test_passages_around_a_common_sentence_are_found(docs):
    common, new = _words(1, 45, 10**6), lambda i, n: _words(100 + i, n, 10**6)
    texts = [" ".join(new(i, 60) + common + new(1000 + i, 60)) for i in range(60)]
    texts += [" ".join(new(2000 + i, 60) + common + new(3000 + i // 2, 9) + new(4000 + i, 60)) for i in range(20)]
    rows = passages.repeated_passages(docs(texts)).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in rows} == {frozenset((i, i + 1)) for i in range(60, 80, 2)}
    assert {(r.start, r.end) for r in rows} == {(60, 114)}


def test_longer_passages_are_found_around_one_that_many_texts_hold(docs):
    common, more, new = _words(1, 60, 10**6), _words(2, 15, 10**6), lambda i: _words(100 + i, 70, 10**6)
    texts = [" ".join(new(i) + common + more * (i in (7, 23)) + new(1000 + i)) for i in range(30)]
    rows = passages.repeated_passages(docs(texts)).collect()
    assert {i for r in rows for i in (r.doc_id, r.other_id)} == set(range(30))
    assert {frozenset((r.doc_id, r.other_id)) for r in rows if r.end - r.start == 75} == {frozenset((7, 23))}


def test_all_texts_that_share_a_passage_with_few_others_are_paired(docs):
    common = _words(1, 70, 10**6)
    texts = [" ".join(_words(100 + i, 80, 10**6) + common + _words(200 + i, 80, 10**6)) for i in range(5)]
    rows = passages.repeated_passages(docs(texts)).collect()
    assert {frozenset((r.doc_id, r.other_id)) for r in rows} == {frozenset((i, j)) for i in range(5) for j in range(i)}


def test_texts_are_sent_again_only_if_they_are_compared_again(docs, monkeypatch):
    common, new = _words(1, 60, 10**6), lambda i, n: _words(100 + i, n, 10**6)
    texts = [" ".join(new(i, 70) + common + new(4000 + i, 1) + new(1000 + i // 2 if i < 10 else 2000 + i, 7)
                      + new(3000 + i, 70)) for i in range(60)]
    sent, stored = [], passages.Steps.stored

    def counted(self, df, label):
        table = stored(self, df, label)
        if label == "runs":
            sent.append(table.count())
        return table

    monkeypatch.setattr(passages.Steps, "stored", counted)
    passages.repeated_passages(docs(texts)).collect()
    assert sent[0] == 60 and sent[1:] and max(sent[1:]) <= 10


def test_compact_windows_hold_every_subsequence_once():
    import numpy as np
    hashes = np.random.default_rng(3).integers(0, 1 << 60, 60, dtype=np.uint64)
    found = list(passages.compact_windows(hashes, 9))
    for i in range(60):
        for j in range(i + 8, 60):
            holding = [c for a, c, b in found if a <= i <= c <= j <= b]
            assert holding == [i + int(hashes[i:j + 1].argmin())]


def test_benchmark_passages_equal_a_plain_search(docs, spark):
    items = [" ".join(_words(1, 30)), "Short item", None, "", "solo", " ".join(_words(1, 30)[5:17])]
    texts = [*ODD, " ".join(_words(1, 30)).upper(), "a short ITEM, solo!", " ".join(_words(5, 50) + _words(1, 30)[8:19]),
             " ".join(_words(1, 30)[:9])]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s or "")
    windows = {}
    for i, item in enumerate(items):
        ws = word.findall(low(item))
        n = min(10, len(ws))
        for k in range(len(ws) - n + 1 if n else 0):
            windows.setdefault(tuple(ws[k:k + n]), set()).add(str(i))
    want = []
    for i, text in enumerate(texts):
        ws, hit, held, longest = word.findall(low(text)), set(), set(), 0
        for window, ids in windows.items():
            for k in range(len(ws) - len(window) + 1):
                if tuple(ws[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= ids
                    longest = max(longest, len(window))
        want.append((i, len(ws), len(hit), len(held), sorted(held), bool(hit), longest))
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert sorted(map(tuple, decontaminate.benchmark_passages(docs(texts), table).collect())) == want
    assert decontaminate.benchmark_passages(docs(texts), table.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_passages(docs([]), table).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs):
    rows = shards.assign_shards(docs(["ä", None] * 500), [1.0, 2.0, 0.0]).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in (0, 1, 2)}
    assert slots == {s: list(range(len(x))) for s, x in slots.items()} and not slots[2]
    assert len(slots[1]) > 1.6 * len(slots[0])
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and {r.size for r in rows} == {8, 10}
    assert shards.assign_shards(docs([]), [1.0]).count() == 0


def test_secrets_and_redaction(docs):
    texts = [*ODD, 'my token = "abcdef123" end', "password: abc", "PASSWD=Secret=abcdefg", f"é AKIA{'A1' * 8} {'0af' * 9}",
             "-----BEGIN RSA PRIVATE KEY-----", "apikey:123456 api_key:654321"]
    found = secrets.redact_secrets(docs(texts)).orderBy("doc_id")
    assert [r.text for r in found.collect()] == [
        *ODD, 'my [secret]" end', "password: abc", "[secret]", "é [secret] [secret]",
        "[secret]", "[secret] [secret]"]
    assert found.columns == docs([]).columns and secrets.find_secrets(docs([])).count() == 0


def test_a_rule_without_trigrams_searches_everything():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("(ab|c)d[0-9]+") == []
    assert secrets.trigram_query("(?i)(ABC|defg)[0-9]+") == [
        frozenset({frozenset({"abc"}), frozenset({"def", "efg"})})]


def test_personal_data_spans(docs):
    texts = [*ODD, "é a.b@mail.example.com_x@y.org", "1.2.3.4 1.2.3.999 01.2.3.4.5.6.7.8", "card 4111 1111-1111 1111.",
             "4111111111111112", "+1 (555) 010-9999, +12"]
    rows = personal_data.find_personal_data(docs(texts)).orderBy("doc_id").collect()
    got = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if s.checked] for r in rows]
    assert got == [[] for _ in ODD] + [
        [("email", "a.b@mail.example.com"), ("email", "_x@y.org")], [("ip", "1.2.3.4"), ("ip", "01.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4111 1111-1111 1111")], [], [("phone", "+1 (555) 010-9999")]]


def test_pieces_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), sentencepieces.read_model(path)
    texts = [*ODD, " leading", "trailing  ", "end ", "a   b\n\n c\t", "<s> </s> <0x0A>", "don't STOP-believing 12345 日本語"]
    encoded = sentencepieces.encode_texts(docs(texts), model)
    for row in sentencepieces.decode_ids(encoded, model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids) and row.decoded == library.decode(ids)
    both = sentencepieces.encode_texts(docs(texts), model, decoded="back")
    assert {r.doc_id: r.back for r in both.collect()} == {
        r.doc_id: r.decoded for r in sentencepieces.decode_ids(encoded, model).collect()}


def test_quality_and_toxicity_on_held_out_documents(docs, spark):
    good = [" ".join(_words(i, 60)) for i in range(150)]
    bad = ["!!! ".join(_words(i, 60)).upper() for i in range(150, 300)]
    rude = [x + " blockhead nitwit" for x in good[:75]]
    texts = good + bad + rude + [None, ""]
    table = docs(texts)
    label = spark.createDataFrame([(i, int(i < 150 or i >= 300), int(i >= 300)) for i in range(0, 375, 2)] + [(None, 1, None)],
                                  "doc_id bigint, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, quality.fit_ranking(table, label)).collect()}
    assert all((scores[i] >= quality.CUT) == (i < 150) for i in range(1, 300, 2)) and len(scores) == len(texts)
    graded = toxicity.grade_toxicity(table, toxicity.fit_severity(table, label)).collect()
    assert {r.doc_id for r in graded if r.toxic} == set(range(300, 375))
    none = label.limit(0)
    assert toxicity.drop_toxic(table, toxicity.fit_severity(table, none)).count() == len(texts)
    assert quality.score_quality(table, quality.fit_ranking(table, none)).where(F.col("score").isNull()).count() == 0


def test_quality_threshold_counts_all_labels(spark):
    table = spark.range(20_000).selectExpr("id as doc_id", "regexp_replace(sha2(string(id), 256), '[0-3]', ' ') as text")
    label = table.selectExpr("doc_id", "int(doc_id % 10 = 0) as quality")
    good = quality.score_quality(table, quality.fit_ranking(table, label)).where(F.col("score") >= quality.CUT).count()
    assert abs(good - 2_000) < 100


def test_personal_data_trees_count_all_examples(spark):
    # Of the spans that look right 10,000 pass and 1,200 do not, too many for the precision.
    examples = spark.range(50_000).selectExpr("string(id) as found", "'' as before", "'' as after", "id < 10000 as passes",
                                              "double(id < 11200) as x")
    assert personal_data.fit_trees(VectorAssembler(inputCols=["x"], outputCol="vector").transform(examples)) is None
