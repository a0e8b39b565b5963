"""Whitened vectors against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, i int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 0)
                                  for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    odd = [None, [], [1.0], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [3e38] * 12]
    got = whitening.whiten(table(spark, [*vectors, vectors[0], *odd]), components=5).toPandas()
    vectors = np.vstack([vectors, vectors[:1]])
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions[:, :5] / np.sqrt(values[:5])
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape == (301, 5)
    np.testing.assert_allclose(wide * np.sign((wide * want).sum(axis=0)), want, atol=1e-8)
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), values[:5] / values.sum(), rtol=1e-10)
    assert list(got.groupby("vec_id")["deviation"].first()) == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-10


def test_vectors_without_variance(spark):
    """A direction without variance has no component."""
    flat = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    got = whitening.whiten(table(spark, flat)).toPandas()
    assert set(got["component"]) == {1} and abs(got["explained"].iloc[0] - 1) < 1e-9
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        assert whitening.whiten(table(spark, vectors)).count() == 0


@pytest.mark.parametrize("gap", [0.9, 0.999])
def test_search_with_corrections(gap):
    """A space far larger than what the search holds, with wide and with narrow gaps and with a tied pair."""
    rng = np.random.default_rng(2)
    values = gap ** np.arange(400.0)
    values[3] = values[2]
    q = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    matrix = (q * values) @ q.T
    calls = []

    def product(v):
        calls.append(v.shape[1])
        return matrix @ v

    found, vectors = whitening.leading_components(product, 400, 10)
    np.testing.assert_allclose(found, values[:10], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(10), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12


def test_deviations_beyond_64_bits():
    x = np.array([[2**44, 0], [0, 0], [3, 4]])
    assert whitening._deviations(x, 3, x.sum(axis=0))[0] is None
    assert whitening._deviations(x[2:], 1, np.array([0, 0])) == [25]
