"""Benchmark passages in documents against a brute-force search."""

import random
import re

from schoolreach.llm import decontamination as d


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items, n=10):
    out = {}
    for doc, text in documents:
        own, hit, ids = plain_words(text), set(), set()
        for item, passage in items:
            theirs = plain_words(passage)
            k = min(n, len(theirs))
            known = {tuple(theirs[i:i + k]) for i in range(len(theirs) - k + 1)} if k else set()
            starts = [i for i in range(len(own) - k + 1) if k and tuple(own[i:i + k]) in known]
            hit.update(j for i in starts for j in range(i, i + k))
            if starts and item is not None:
                ids.add(str(item))
        out[doc] = (len(own), len(hit), sorted(ids))
    return out


def test_contamination_equals_brute_force(spark):
    chance = random.Random(4)

    def text(n, many=3000):
        return " ".join(f"w{chance.randrange(many)}" for _ in range(n))

    items = [(i, text(30)) for i in range(8)] + [
        (20, text(10)), (21, text(9)), (22, "one Word"), (23, "É x"), (24, ""), (25, None), (None, text(12)), (26, "b b b b b b b b b b b")]
    items += [(30, items[0][1]), (9, items[8][1])]
    documents = [(0, None), (1, ""), (2, "ONE wOrd, one-word"), (3, "é x É  X"), (4, "b " * 40), (5, text(4000, 20))]
    for i in range(6, 60):
        parts = []
        for _ in range(chance.randrange(4)):
            words = chance.choice(items)[1] or ""
            words = words.split()
            start = chance.randrange(len(words) + 1)
            parts += [text(chance.randrange(15)), " ,".join(words[start:start + chance.randrange(1, 31)]).upper()]
        documents.append((i, "\n".join(parts)))
    docs = spark.createDataFrame([(*r, 1, "x") for r in documents], "doc_id long, text string, start int, items string")
    bench = spark.createDataFrame([(*r, 2) for r in items], "item_id int, text string, doc_id int")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in d.contamination(docs, bench).collect()}
    expected = brute(documents, items)
    assert found == expected
    clean = {r["doc_id"] for r in d.without_benchmark_passages(docs, bench).collect()}
    assert clean == {i for i, (_, n, _) in expected.items() if not n}


def test_large_benchmarks_are_not_broadcast(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"x {text} y"), (2, "x y z " * 9), (None, text)], "doc_id long, text string")
    bench = spark.createDataFrame([("a", text)], "item_id string, text string")
    monkeypatch.setattr(d, "BROADCAST_FINGERPRINTS", 0)
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in d.contamination(docs, bench).collect()}
    assert found == {1: (40, ["a"]), 2: (0, []), None: (40, ["a"])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in d.contamination(docs, bench).collect()] == [(1, 2, 0, [])]
    assert d.contamination(docs.limit(0), bench).count() == 0


def test_only_rows_with_passages_go(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, passage), (None, "clean"), (None, None), (1, f"x {passage}"), (1, "clean too"), (2, ""), (2, ""), (3, passage), (3, passage)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    bench = spark.createDataFrame([(None, passage), (1, None)], "item_id long, text string")
    kept = d.without_benchmark_passages(docs, bench)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, ""), (0, "clean"), (1, "clean too"), (2, ""), (2, "")]
