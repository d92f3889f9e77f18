"""The classifier on held-out rows, and the rules and the language model against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from schoolreach.llm import quality

# Made-up texts for the tests, odd on purpose.
ODD = ["", None, " \n\t", "a", "é" * 40, "word " * 50, "x\ny\nx\n \n \nx", "1 2 3 #$ %& <|> 🙂 日本", "a b c d e f g h i a b c d e f g h",
       "one two three four five six seven eight nine " * 3, "q" * 100_000]


def prose(chance, n):
    return " ".join(chance.choice(["the", "a", "of"]) if chance.random() < 0.3 else
                    "".join(chance.choice(["ta", "re", "on", "is", "ve"]) for _ in range(chance.randrange(1, 4))) for _ in range(n))


def test_linear_time_sum_equals_the_sum_over_pairs():
    chance = np.random.default_rng(2)
    model = quality.Model(0.3, chance.normal(size=50), chance.normal(size=(50, 4)))
    slots, values = np.array([3, 9, 20, 41]), chance.normal(size=4)
    pairs = sum(model.vectors[slots[i]] @ model.vectors[slots[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert model.margin(slots, values) == pytest.approx(0.3 + model.weights[slots] @ values + pairs)


def test_accuracy_on_rows_never_learnt_from(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert len(rows) > 50
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) > 0.95


def test_scores_of_odd_rows(spark):
    documents = spark.createDataFrame([(i, t, 0.5 if i % 2 else None, "x") for i, t in enumerate(ODD)],
                                      "doc_id long, text string, rating double, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD))] + [(3, 1), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality.learn(documents, labels, ("rating",))
    scores = [r[0] for r in documents.select(quality.quality_score(model, metadata=("rating",))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    empty = quality.learn(documents, labels.limit(0))
    assert {r[0] for r in documents.select(quality.quality_score(empty)).collect()} == {0.5}
    assert quality.good_documents(documents.limit(0), labels).columns == documents.columns


def plain_rules(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
    found = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {j for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    full = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines[i] in [lines[j] for j in full if j < i] for i in full), len(hit))
