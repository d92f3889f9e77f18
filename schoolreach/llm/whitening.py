"""Whitened embeddings: leading principal components scaled to unit variance.

Spark sums the covariance. Its size depends on the number of dimensions alone,
so the driver finds the leading components from it, and tasks project the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .store import stored

STEPS = 256
COMPONENTS = 4
# Eigenvalues nearer than this part of the matrix norm get vectors made orthogonal to each other.
CLUSTER = 1e-3


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and subdiagonal of the tridiagonal form of a symmetric matrix, and the reflections that lead to it."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
        inner = a[k + 1:, k + 1:]
        w = inner @ v
        w -= (v @ w) * v
        inner -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of a tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for i, d in enumerate(diagonal):
        pivot = d - at - (off[i - 1] ** 2 / pivot if i else 0.0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues in falling order, by bisection until no double lies between the bounds."""
    n = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - radius).min()), np.full(k, (diagonal + radius).max())
    high = high + np.spacing(np.abs(high)) * 4
    rank = n - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        reached = eigenvalues_below(diagonal, off, middle) >= rank
        high, low = np.where(reached, middle, high), np.where(reached, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; pivots below ``least`` count as that."""
    n = len(diagonal)
    rows = [[float(d), float(off[i]) if i < n - 1 else 0.0, 0.0] for i, d in enumerate(diagonal)]
    x = [float(v) for v in right]
    for i in range(n - 1):
        below = [float(off[i]), rows[i + 1][0], rows[i + 1][1]]
        if abs(below[0]) > abs(rows[i][0]):
            rows[i], below = below, rows[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        rows[i][0] = rows[i][0] if abs(rows[i][0]) > least else least
        part = below[0] / rows[i][0]
        rows[i + 1] = [below[1] - part * rows[i][1], below[2] - part * rows[i][2], 0.0]
        x[i + 1] -= part * x[i]
    rows[-1][0] = rows[-1][0] if abs(rows[-1][0]) > least else least
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                x[i] -= rows[i][step] * x[i + step]
        x[i] /= rows[i][0]
    return np.array(x)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, reflections: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvectors (as rows) for ``values``, by inverse iteration.

    Vectors of a cluster of near-equal values are made orthogonal to each other
    in every iteration. Last, the reflections lead back to the full matrix.
    """
    n = len(diagonal)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    chance = np.random.default_rng(0)
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        near = [v for v, e in zip(found, values) if abs(e - value) <= CLUSTER * norm]
        x = chance.standard_normal(n)
        for _ in range(6):
            x = _solve(diagonal - value, off, x / np.linalg.norm(x), np.finfo(float).eps * norm)
            for _ in range(2):
                for other in near:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    out = np.array(found).reshape(len(values), n)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        out[:, k + 1:] -= 2 * np.outer(out[:, k + 1:] @ v, v)
    return out


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as rows."""
    diagonal, off, reflections = householder(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    return values, eigenvectors(diagonal, off, values, reflections)


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors, components as rows, their eigenvalues, and all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    variance: float

    def scaled(self) -> np.ndarray:
        """Components over the root of their eigenvalue; not a number where there is no variance."""
        flat = self.values <= self.variance * 1e-13
        return self.components / np.sqrt(np.where(flat, np.nan, self.values))[:, None]


def steps(vector: str) -> Column:
    """A vector's entries as whole numbers of 1/256; null if the vector or an entry is null or not finite."""
    c = F.col(vector)
    usable = F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(c, lambda v: F.floor(v.cast("double") * STEPS)))


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), d)


def _product_sums(vectors: DataFrame, means: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum over all ``vectors`` (column x) of the outer product of each centred vector with itself.

    ``weights``: rows to project the centred vectors on first. Each task sends one
    half matrix, so what is shuffled and collected does not grow with the rows.
    """
    d = len(means)
    size = d if weights is None else len(weights)
    first, second = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), d) - means
            centred = centred if weights is None else centred @ weights.T
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(total[first, second])], names=["i", "j", "v"])

    parts = vectors.select("x").mapInArrow(products, "i long, j long, v double")
    out = np.zeros((size, size))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v
    return out


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of distinct ``vectors`` (column x, long arrays of one length), and its measured error.

    The error is the largest absolute entry of the whitened vectors' covariance
    minus the identity. None if there are no vectors.
    """
    d = vectors.select(F.size("x")).first()
    if not d or not d[0]:
        return None
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(d[0])]).first()
    means = np.array([s / n for s in sums])
    covariance = _product_sums(vectors, means) / n
    fitted = Whitening(n, sums, *reversed(leading_components(covariance, min(k, d[0]))), float(np.trace(covariance)))
    weights = fitted.scaled()
    weights = weights[~np.isnan(weights).any(axis=1)]
    error = np.abs(_product_sums(vectors, means, weights) / n - np.eye(len(weights))).max() if len(weights) else math.nan
    return fitted, float(error)


def _exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over dimensions of (n x - sum) squared, null where it exceeds a long."""
    top = np.abs(x).max(initial=0).item() * n + max(map(abs, sums))
    if top ** 2 * x.shape[1] < 2 ** 63:
        away = x * n - np.array(sums)
        return pa.array((away * away).sum(axis=1))
    found = (sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist())
    return pa.array([v if v < 2 ** 63 else None for v in found], pa.int64())


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``embeddings`` on its ``k`` leading components.

    Vectors count in whole steps of 1/256. Rows whose vector is null or empty, has
    null or non-finite entries, or is not of the commonest length (the greater of
    equals) are left out. Mean, covariance and components come from each distinct
    vector once, so repeated rows have no weight; they are returned each, and
    null ids stay. One row per row and component: ``id_col``, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact squared distance from
    the mean, times n squared; null beyond a long), whitened, explained (the component's part of all
    variance) and identity_error. Without variance along a component, whitened is
    null; without any, explained and identity_error too. No usable rows: no rows.
    """
    placed = embeddings.select(F.col(id_col), steps(vector_col).alias("x")).where(F.size("x") > 0)
    schema = T.StructType([placed.schema[0], *T.DataType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double")])
    common = placed.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    d = common["d"]
    placed = placed.where(F.size("x") == d)
    fitted, error = fit_whitening(stored(placed.select("x").distinct(), "vectors"), k)
    weights, means = fitted.scaled().T, np.array([s / fitted.n for s in fitted.sums])
    explained = fitted.values / fitted.variance if fitted.variance else np.full(len(fitted.values), np.nan)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(explained)
        for batch in batches:
            x = _matrix(batch.column(1), d)
            rows = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fitted.n)), _exact_deviations(x, fitted.n, fitted.sums).take(rows),
                pa.array(((x - means) @ weights).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array(np.full(len(rows), error), from_pandas=True)], names=schema.names)

    return placed.mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components, scaled to unit variance."""
    return whiten(read_table(spark, folder, "embeddings"))
