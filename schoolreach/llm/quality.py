"""Quality scores by a factorisation machine over words and the structure of a text."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD_SLOTS = 1 << 16
STEPS = 8
RANK = 8
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FOLDS = 5

# Byte classes whose shares describe a text.
CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)),
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:!?'\"()-",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\n\r\x0b\x0c",
}
TABLE = np.array([[b in chars for chars in CLASSES.values()] for b in range(256)], np.float64)
STATISTICS = [*CLASSES, "repeated words", "repeated pairs", "repeated lines", "word length", "length"]
SLOTS = WORD_SLOTS + len(STATISTICS) * STEPS


def statistics(text: str, words: np.ndarray) -> np.ndarray:
    """The structure of ``text``, each figure from 0 to 1. ``words``: hashes of its words in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ TABLE / max(1, len(data))
    pairs = words[:-1].astype(np.uint64) << np.uint64(32) | words[1:]
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = [1 - len(set(x.tolist()) if len(x) < 64 else np.unique(x)) / max(1, len(x)) for x in (words, pairs)]
    return np.array([*shares, *repeated, 1 - len(set(lines)) / max(1, len(lines)),
                     min(1.0, len(data) / max(1, len(words)) / 20), min(1.0, np.log1p(len(words)) / 12)])


def features(text: str, more: tuple[float, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values: hashed words of unit length in all, and each figure spread over two of its steps."""
    words = np.array([zlib.crc32(w) for w in text.encode().lower().split()], np.uint32)
    slots, counts = np.unique(words % WORD_SLOTS, return_counts=True)
    values = np.sqrt(counts)
    values /= max(1e-9, np.sqrt(counts.sum()))
    figures = np.sqrt(np.clip([*statistics(text, words), *more], 0, 1)) * (STEPS - 1)
    low = np.minimum(figures.astype(int), STEPS - 2)
    first = WORD_SLOTS + np.arange(len(figures)) * STEPS + low
    return np.concatenate([slots, first, first + 1]), np.concatenate([values, low + 1 - figures, figures - low])


class Model(NamedTuple):
    """A bias, a weight for each slot, and a vector for each slot whose products weigh pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        """All pairs in linear time: half the square of the sum less the sum of the squares."""
        own = self.vectors[slots] * values[:, None]
        return self.bias + self.weights[slots] @ values + (own.sum(axis=0) ** 2 - (own ** 2).sum(axis=0)).sum() / 2

    def score(self, text: str | None, more: tuple[float, ...] = ()) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text or "", more)), -30, 30))))


def fit(rows: Iterable[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, slots: int = SLOTS, rank: int = RANK,
        passes: int = 6, rate: float = 0.1, decay: float = 1e-5, batch: int = 64) -> Model:
    """Logistic loss by AdaGrad over small batches. Without rows, every score is one half."""
    rows, chance = list(rows), np.random.default_rng(7)
    bias, weights, vectors = 0.0, np.zeros(slots, np.float32), chance.normal(0, 0.01, (slots, rank)).astype(np.float32)
    if not rows:
        return Model(bias, weights, vectors * 0)
    seen_bias, seen_weights, seen_vectors = 1.0, np.ones(slots, np.float32), np.ones((slots, rank), np.float32)
    for _ in range(passes):
        order = chance.permutation(len(rows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            sizes = [len(rows[i][0]) for i in chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            at, inverse = np.unique(np.concatenate([rows[i][0] for i in chosen]), return_inverse=True)
            x = np.concatenate([rows[i][1] for i in chosen])[:, None]
            starts = np.cumsum([0, *sizes[:-1]])
            v = vectors[at][inverse]
            total = np.add.reduceat(v * x, starts)
            pairs = (total ** 2 - np.add.reduceat((v * x) ** 2, starts)).sum(axis=1) / 2
            margin = bias + np.add.reduceat(weights[at][inverse] * x[:, 0], starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen])[row, None]
            slope = np.concatenate([error * x, error * x * (total[row] - v * x)], axis=1)
            # Sum the slopes of each slot.
            by_slot = np.argsort(inverse, kind="stable")
            slope = np.add.reduceat(slope[by_slot], np.searchsorted(inverse[by_slot], np.arange(len(at))))
            slope[:, 0] += decay * weights[at]
            slope[:, 1:] += decay * vectors[at]
            seen_weights[at] += slope[:, 0] ** 2
            seen_vectors[at] += slope[:, 1:] ** 2
            weights[at] -= rate * slope[:, 0] / np.sqrt(seen_weights[at])
            vectors[at] -= rate * slope[:, 1:] / np.sqrt(seen_vectors[at])
            step = float(error[starts].sum())
            seen_bias += step ** 2
            bias -= rate * step / seen_bias ** 0.5
    return Model(bias, weights, vectors)


def learn(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), rows: int = TRAINING_ROWS) -> Model:
    """A model of ``labels`` (doc_id, quality 0 or 1) over the texts of ``documents``.

    Learns from at most ``rows`` labelled documents, those with the least hashes of
    their ids. ``metadata`` names numeric columns of ``documents``, from 0 to 1, to
    use beside the text; null counts as 0. Rows without a label or an id don't count.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows))
    texts = documents.select("doc_id", "text", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata])
                             .cast("array<double>").alias("_more"))

    @F.pandas_udf("slots array<int>, amounts array<float>")
    def described(text: pd.Series, more: pd.Series) -> pd.DataFrame:
        found = [features(t or "", tuple(m)) for t, m in zip(text, more)]
        return pd.DataFrame({"slots": [s for s, _ in found], "amounts": [v for _, v in found]})

    table = texts.join(chosen, F.col("doc_id") == F.col("_id")).select(
        "_id", "_label", described("text", "_more").alias("x")).select("_id", "_label", "x.*").toArrow().combine_chunks()
    slots, amounts = (table.column(c).combine_chunks() for c in ("slots", "amounts"))
    order = np.lexsort((table.column("_label").to_numpy(), table.column("_id").to_numpy()))
    found = [(slots[i].values.to_numpy(), amounts[i].values.to_numpy()) for i in order.tolist()]
    return fit(found, table.column("_label").to_numpy()[order], SLOTS + len(metadata) * STEPS)


def quality_score(model: Model, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """Score from 0 to 1 of each text; null counts as empty. The model's size is fixed, whatever the corpus."""

    @F.pandas_udf("double")
    def score(texts: pd.Series, more: pd.Series) -> pd.Series:
        return pd.Series([model.score(t, tuple(m)) for t, m in zip(texts, more)], dtype="float64")

    return score(F.col(text), F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata]).cast("array<double>"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn(documents, labels.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score below the threshold."""
    return documents.where(quality_score(learn(documents, labels.where(~held_out()))) >= THRESHOLD)
