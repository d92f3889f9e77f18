"""Whitening against plain numpy over the same vectors."""

import numpy as np
import pytest

from schoolreach.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", i) for i, v in enumerate(vectors)], SCHEMA)


def plain(vectors, k):
    """Distinct vectors in steps of 1/256: their number, sums, covariance and leading eigenpairs."""
    x = np.unique(np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int), axis=0)
    centred = x - x.sum(axis=0) / len(x)
    covariance = centred.T @ centred / len(x)
    values, components = np.linalg.eigh(covariance)
    return x, values[::-1][:k], components.T[::-1][:k], np.trace(covariance)


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3.0, 1.0, 3.0, 0.0]), np.zeros((4, 4)), np.ones((6, 6)), np.array([[2.0]]), np.array([[1.0, 2.0], [2.0, 1.0]]),
    np.cov(np.random.default_rng(2).standard_normal((30, 200))), np.eye(12) + 1e-9 * np.ones((12, 12)),
])
def test_leading_components_of_odd_matrices(matrix):
    k = min(4, len(matrix))
    values, vectors = whitening.leading_components(matrix, k)
    scale = max(1.0, np.abs(matrix).max()) * len(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-14 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * scale)


def test_rows_equal_plain_whitening(spark):
    chance = np.random.default_rng(4)
    vectors = (chance.standard_normal((300, 9)) * np.linspace(0.1, 2, 9)).astype(np.float32).tolist()
    odd = [None, [None] + vectors[0][1:], [float("nan")] * 9, [float("inf")] + vectors[0][1:], [], [1.0, 2.0]]
    rows = vectors + vectors[:50] + [vectors[7]] * 40 + odd
    found = whitening.whiten(table(spark, rows).repartition(5)).collect()
    x, values, components, variance = plain(vectors, 4)
    assert len(found) == 4 * (len(rows) - len(odd)) and {r["n"] for r in found} == {len(x)}
    signs = {}
    for r in found:
        own = np.floor(np.array(rows[r["vec_id"]], float) * 256).astype(int)
        assert r["deviation"] == sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(own, x.sum(axis=0)))
        k = r["component"] - 1
        expected = (own - x.mean(axis=0)) @ components[k] / np.sqrt(values[k])
        sign = signs.setdefault(k, 1 if abs(expected - r["whitened"]) < abs(expected + r["whitened"]) else -1)
        assert abs(sign * expected - r["whitened"]) < 1e-9
        assert abs(r["explained"] - values[k] / variance) < 1e-12 and r["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    found = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(found) == 6 and {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in found} == {
        (1, 0, None, None, None)}
    line = whitening.whiten(table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert {r["component"] for r in line if r["whitened"] is None} == {2}
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert whitening.whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    found = whitening.whiten(table(spark, [[3e9, 0.0], [0.0, 1.0], [1.0, 1.0]])).collect()
    assert {r["vec_id"]: r["deviation"] is None for r in found} == {0: True, 1: True, 2: True}


def test_embeddings_of_the_sample_tables(spark, data_dir):
    found = whitening.whitened_embeddings(spark, str(data_dir / "sf0.001"))
    assert found.count() == 4 * spark.read.parquet(str(data_dir / "sf0.001/embeddings.parquet")).where("embedding is not null").count()
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-9
