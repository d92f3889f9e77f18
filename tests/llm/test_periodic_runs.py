"""Periodic runs against a search through all periods."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolreach.llm import periodic_runs as pr


def brute_runs(words, least):
    """Every maximal run, by trying each period at each place and keeping the shortest period of a stretch."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                found.setdefault((i, j + p - i), p)
            i = max(j, i) + 1
    return sorted((s, length, p) for (s, length), p in found.items() if length >= max(least, 2 * p))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_runs_equal_a_search_through_all_periods(letters):
    found = [tuple(r) for r in pr.runs_of_letters(np.array(letters, int), 2).tolist()]
    assert found == sorted(brute_runs(letters, 2), key=lambda r: (r[0], r[2]))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=30))
def test_lyndon_array(letters):
    def is_lyndon(w):
        return all(w < w[i:] for i in range(1, len(w)))

    longest = [max(k for k in range(1, len(letters) - i + 1) if is_lyndon(letters[i:i + k])) for i in range(len(letters))]
    assert pr.lyndon_array(np.array(letters, int)).tolist() == longest


def made_up_texts():
    chance = random.Random(3)
    texts = ["", None, " \t\n", "a " * 40, "a b " * 5 + "a", "é ü " * 30, "x y " * 13, "one two three", "a " * 11, "a " * 12]
    for _ in range(150):
        words = [chance.choice("abcdefgh") for _ in range(chance.randrange(60))]
        part = words[chance.randrange(len(words) + 1):][:9]
        texts.append(chance.choice(" \n").join(words + part * chance.randrange(5) + words[:20] + part * chance.randrange(4)))
    return texts + texts[-5:]


def test_documents(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    details = {r["doc_id"]: r for r in pr.periodic_runs(rows.repartition(3)).collect()}
    reports = {r["doc_id"]: r for r in pr.run_report(rows).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = sorted(brute_runs(words, 12), key=lambda r: (r[0], r[2]))
        cut = {k for s, length, p in runs for k in range(s + p, s + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in cut)
        assert [tuple(r) for r in details[i]["runs"]] == runs and details[i]["collapsed"] == collapsed
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        r = reports[i]
        assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (len(runs), *shown)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
    assert pr.run_report(rows.limit(0)).count() == 0


def test_long_periodic_text():
    words = [b"w%d" % (i % 7000) for i in range(60_000)]
    text, runs = pr.runs_of_texts([[b"a"], words, [b"b"] * 3])
    assert text.tolist() == [1] and runs.tolist() == [[0, 60_000, 7000]]
