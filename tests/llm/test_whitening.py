"""Whitened embeddings against NumPy's eigenvectors, in exact whole numbers where they count."""

from __future__ import annotations

import math

import numpy as np
import pytest

from haulbill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def _expected(vectors: dict[int, list[float]], wanted: int):
    x = np.array([[math.floor(1024 * c) + 100_000 for c in np.float32(v).astype(float)] for v in vectors.values()], object)
    sums = x.sum(axis=0)
    away = x * len(x) - sums
    covariance = (away.T @ away / len(x) ** 3).astype(float)
    values, found = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:wanted]
    white = (away / len(x)).astype(float) @ found[:, order] / np.sqrt(values[order])
    return dict(zip(vectors, (away**2).sum(axis=1), strict=True)), dict(zip(vectors, white, strict=True)), values[order] / np.trace(covariance)


def test_rows_equal_plain_eigenvectors(spark):
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.standard_normal((12, 12)))[0]
    vectors = {i: ((random.standard_normal(12) * np.arange(1, 13)) @ turn).tolist() for i in range(300)}
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [math.nan] * 12), (904, [math.inf] + [0.0] * 11), (905, [1.0] * 5)]
    rows = [(i, v, None, "clash") for i, v in [*vectors.items(), *odd]]
    found = whitening.whitening_report(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    deviations, white, shares = _expected(vectors, 8)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(300) for c in range(1, 9)]
    signs = {c: np.sign(next(r.whitened for r in found if r.vec_id == 0 and r.component == c) * white[0][c - 1]) for c in range(1, 9)}
    for r in found:
        assert r.n == 300 and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9
        assert r.whitened == pytest.approx(signs[r.component] * white[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-12)


def test_directions_without_variance_and_empty_tables(spark):
    assert whitening.whitening_report(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)
    assert whitening.whitening_report(same).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, ""), (2, [2.0, 2.0], 0, "")], SCHEMA)
    assert [(r.vec_id, r.component) for r in whitening.whitening_report(line).orderBy("vec_id").collect()] == [(1, 1), (1, 1), (2, 1)]


def test_components_of_repeated_and_close_eigenvalues():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.standard_normal((40, 40)))[0]
    for values in (np.r_[[7.0] * 20, [3.0] * 20], np.linspace(1, 1 + 1e-9, 40), np.geomspace(1, 1e-12, 40), np.zeros(40)):
        a = turn @ np.diag(values) @ turn.T
        a = (a + a.T) / 2
        found, vectors = whitening.components(a, 8)
        assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-13 * 40)
        assert np.abs(a @ vectors - vectors * found).max() < 1e-13 and np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13


def test_large_whole_numbers_stay_exact():
    y = np.array([[2.0**30, -3.0], [1.0 - 2.0**30, 5.0], [7.0, 2.0**29 + 1]])
    exact = y.astype(int).astype(object)
    assert (whitening._products(y) == exact.T @ exact).all()
