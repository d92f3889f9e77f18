"""SimHash groups against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from schoolreach.llm import simhash
from schoolreach.llm.components import connected_components


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, near):
    left, out = set(nodes), {}
    for first in sorted(nodes):
        if first in left:
            left.discard(first)
            queue = [first]
            while queue:
                node = queue.pop()
                out[node] = first
                found = {x for x in left if near(node, x)}
                left -= found
                queue += found
    return out


def distance(a, b):
    return (a ^ b).bit_count()


@pytest.mark.parametrize("most", [1, 2, 3, 4])
def test_masks_cover_all_pairs_within_the_distance(most):
    masks, chance = simhash.covering_masks(most), random.Random(most)
    for _ in range(3000):
        flips = sum(1 << b for b in chance.sample(range(64), most))
        assert any(not flips & m for m in masks)
    assert all(m.bit_count() >= 28 for m in masks)


@pytest.mark.parametrize("block", [5, 4096])
def test_links_connect_what_all_pairs_connect(spark, block):
    chance = random.Random(3)
    values = {0}
    for _ in range(25):
        value = chance.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= sum(1 << b for b in chance.sample(range(64), chance.randrange(1, 6)))
    values |= {1 << b | 1 << (b + 1) % 64 for b in range(40)}
    rows = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(rows, 3, block)
    pairs = [(r["a"] % 2**64, r["b"] % 2**64) for r in links.collect()]
    assert all(distance(a, b) <= 3 for a, b in pairs)
    linked = {frozenset(p) for p in pairs}
    expected = plain_components(values, lambda a, b: distance(a, b) <= 3)
    assert plain_components(values, lambda a, b: frozenset((a, b)) in linked) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(149, 200), (7, 7), (3, 4), (4, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in [*range(100, 150), 200]}


def test_documents_group_as_by_brute_force(spark):
    chance = random.Random(9)
    texts = ["", None, " \t", "One", "one", "a b", "É é X", "É é x", "x" * 3000]
    for _ in range(12):
        words = [f"w{chance.randrange(500)}" for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[chance.randrange(300)] = "new"
    rows = [(i, t, 7, 1) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component long, fingerprint int"))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = plain_components(prints, lambda a, b: distance(prints[a], prints[b]) <= 3)
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found.collect()} == {
        i: (prints[i], expected[i]) for i in prints}


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, None)], "doc_id long, text string")
    found = sorted(simhash.near_duplicates(rows).select("doc_id", "component_id").collect(), key=repr)
    assert [tuple(r) for r in found] == [(1, 1), (1, 1), (None, None)]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0
    assert simhash.first_of_each_group(rows).count() == 2


def test_one_row_of_each_group_stays(spark):
    """Null and repeated ids, two texts under one id, and rows that are repeated whole."""
    one, other, third = "a b c d e f g", "h i j k l m n o", "p q r s t u v w"
    rows = [(5, one), (None, one), (7, one), (7, other), (7, other), (None, third), (None, third), (9, None), (8, ""), (None, None), (5, one)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, third), (5, one), (7, other), (8, "")]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0
