"""Suffix arrays and the removal of repeated passages against brute force."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from schoolreach.llm import repeated_passages
from schoolreach.llm.suffix_array import suffix_array


@given(st.binary(min_size=1, max_size=300) | st.text("ab", min_size=1, max_size=300).map(str.encode))
def test_order_of_suffixes(data):
    found = suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(found) == list(range(len(data)))
    starts = [data[i:i + 50] for i in found]
    assert starts == sorted(starts)


def brute(documents, n=50):
    first = {}
    for doc, text in documents:
        data, doc = (text or "").encode(), -1 if doc is None else doc
        for i in range(len(data) - n + 1):
            first[data[i:i + n]] = min(doc, first.get(data[i:i + n], doc))
    out = []
    for doc, text in documents:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - n + 1):
            if first[data[i:i + n]] < (-1 if doc is None else doc):
                gone.update(range(i, i + n))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out, key=repr)


def test_removal_equals_brute_force(spark):
    chance = random.Random(6)

    def text(n):
        return "".join(chance.choice("abcdeé ") for _ in range(n))

    passages = [text(chance.randrange(30, 400)) for _ in range(12)] + ["a" * 300, "ab" * 200]
    documents = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 51), (None, passages[0]), (5, "y" * 5000), (6, "y" * 500)]
    for i in range(7, 90):
        parts = []
        for _ in range(chance.randrange(5)):
            passage = chance.choice(passages)
            start = chance.randrange(len(passage))
            parts += [text(chance.randrange(60)), passage[start:start + chance.randrange(20, 300)]]
        documents.append((chance.randrange(7, 1000), "".join(parts)))
    documents += [documents[20], documents[21]]
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, chunk int").repartition(5)
    found = repeated_passages.remove_repeats(rows).collect()
    assert sorted(((*tuple(r)[:4], bytes(r["kept"])) for r in found), key=repr) == brute(documents)


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 100)
    documents = [(i, f"{i % 3}" * 60 + "shared passage of some length, in every one of the documents") for i in range(30)]
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    assert repeated_passages.shard_count(repeated_passages._chunks(rows)) == 36
    found = repeated_passages.remove_repeats(rows).collect()
    assert sorted((*tuple(r)[:4], bytes(r["kept"])) for r in found) == sorted(brute(documents))
