"""Whitening against a plain eigenvalue decomposition.  All vectors are made up for these tests."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from velolake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string, place int"


def frame_of(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_polynomial_matches_known_roots(spark):
    basis = np.array([[1, 2, 0, 1], [0, 1, 3, 1], [2, 0, 1, 0], [1, 1, 1, 4]], object)
    matrix = basis.T @ basis
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[0] == 1 and found[1] == -np.trace(matrix)
    assert found[-1] == round(np.linalg.det(basis.astype(float))) ** 2
    np.testing.assert_allclose(np.array(found, float), np.poly(matrix.astype(float)), rtol=1e-9)


def test_repeated_and_close_roots_are_told_apart():
    # (x - 7)^2 (x - 5) (x - 4) x, and two roots that differ by one part in 10^20
    coefficients = [round(c) for c in np.poly([7, 7, 5, 4, 0])]
    assert whitening.largest_roots(coefficients, 4) == [(7, 2), (5, 1), (4, 1)]
    assert whitening.largest_roots(coefficients, 1) == [(7, 2)]
    big = 10**20
    close = whitening.largest_roots([1, -(2 * big + 1), big * (big + 1)], 2)
    assert close == [(Decimal(big + 1), 1), (Decimal(big), 1)]


def test_sums_are_exact_for_large_numbers():
    x = np.array([[2**40 + 1, 3], [2**40 - 1, -(2**39)]])
    assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0.5]) @ rng.normal(size=(6, 6)) + 7
    good = [*good.astype(np.float32).tolist(), *good[:3].astype(np.float32).tolist()]
    odd = [None, [], [1.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]
    found = whitening.whitened(frame_of(spark, good + odd), wanted=4)
    assert found.columns == ["vec_id", "embedding", "place", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = sorted(found.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(303)) and {r.n for r in rows} == {303}
    x = np.floor(np.array(good) * 64).astype(int)
    assert [int(r.deviation) for r in rows] == ((303 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 303)
    wanted = centred @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    w = np.array([r.whitened for r in rows])
    np.testing.assert_allclose(w * np.sign((w * wanted).sum(axis=0)), wanted, atol=1e-10)
    np.testing.assert_allclose(rows[0].explained, values[:1:-1] / values.sum(), rtol=1e-12)
    assert rows[0].identity_error < 1e-12


def test_equal_variances_and_missing_ones(spark):
    """A cross in the first three of five directions: three equal variances, two that are zero."""
    cross = [[sign * 2.0 * (i == j) for j in range(5)] for i in range(3) for sign in (1, -1)]
    rows = whitening.whitened(frame_of(spark, cross)).collect()
    assert all(len(r.whitened) == 3 and r.identity_error < 1e-12 for r in rows)
    assert rows[0].explained == pytest.approx([1 / 3] * 3)


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[1.0, 2.0]], 1), ([[1.0, 2.0]] * 4, 4)])
def test_no_variance(spark, vectors, rows):
    found = whitening.whitened(frame_of(spark, vectors)).collect()
    assert len(found) == rows and all(r.whitened == [] and r.identity_error is None and r.deviation == 0 for r in found)
