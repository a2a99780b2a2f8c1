"""Whitening against numpy's eigendecomposition over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from closebook.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors: np.ndarray, components: int):
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return centred @ axes / np.sqrt(values), np.square(len(x) * x - x.sum(axis=0)).sum(axis=1), values / np.square(centred).sum() * len(x)


@pytest.mark.parametrize("dimensions, components", [(40, 6), (5, 32)])
def test_components(spark, dimensions, components):
    source = np.random.default_rng(2)
    vectors = source.standard_normal((300, dimensions)) * np.linspace(1, 4, dimensions) + 3
    rows = whitening.whiten(table(spark, vectors.tolist()), components).toPandas().sort_values(["vec_id", "component"])
    white, deviation, explained = expected(vectors, components)
    count = min(components, dimensions)
    assert rows.component.tolist() == list(range(1, count + 1)) * 300
    found = rows.whitened.to_numpy().reshape(300, count)
    signs = np.sign((found * white).sum(axis=0))
    assert np.abs(found * signs - white).max() < 1e-8
    assert rows.deviation.tolist() == np.repeat(deviation, count).tolist()
    assert np.allclose(rows.explained.to_numpy()[:count], explained, rtol=1e-10)
    assert set(rows.n) == {300} and rows.identity_error.max() < 1e-10


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [5.0, 5.0], [5.0, 5.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = whitening.whiten(table(spark, good + odd)).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3} and {r.n for r in rows} == {4}


def test_without_variance(spark):
    """Equal vectors have no components, and one direction of variance has one."""
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    line = whitening.whiten(table(spark, [[float(i), 2.0, 0.0] for i in range(4)])).collect()
    assert [r.component for r in line] == [1] * 4


def test_steep_and_flat_spectra():
    """Eigenvalues over many orders of magnitude, repeated ones and null ones are all found."""
    source = np.random.default_rng(3)
    axes = np.linalg.qr(source.standard_normal((90, 90)))[0]
    for values in (10.0 ** np.linspace(6, -4, 90), np.r_[np.full(30, 2.0), np.ones(60)], np.r_[np.arange(20.0, 0, -1), np.zeros(70)]):
        matrix = axes * values @ axes.T
        found, vectors = whitening.leading_components(lambda block: matrix @ block, 90, 20)
        assert np.allclose(found, values[:20], rtol=1e-9)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * values[0]
