"""Whitening against a dense eigensolver, on small made-up vectors and matrices."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.whitening import (
    eigenvalues_above, fit_whitening, identity_error, largest_eigenpairs, usable_vectors,
)


def matrix_with(values, seed=0) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    made = turn @ np.diag(values) @ turn.T
    return (made + made.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1.0, 71), np.geomspace(1, 1e9, 50), np.r_[np.full(20, 5.0), np.arange(40)], np.r_[np.zeros(30), 1e-3, 2.0, 2.0, 7.0],
    np.full(40, 3.0), np.r_[np.linspace(1, 1.001, 60), 50], [4.0], np.zeros(5)])
def test_finds_the_largest_eigenpairs(values):
    matrix = matrix_with(values)
    found, vectors = largest_eigenpairs(matrix)
    expected = np.sort(values)[::-1][:32]
    expected = expected[expected > 1e-12 * max(values)]
    np.testing.assert_allclose(found, expected, rtol=0, atol=1e-12 * max(max(values), 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(max(values), 1))


def test_counts_eigenvalues_by_inertia():
    matrix = matrix_with(np.arange(33.0))
    assert [eigenvalues_above(matrix, x) for x in (-1, 0.5, 16.5, 31.5, 40)] == [33, 32, 16, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitens_vectors_far_from_zero(spark):
    rng = np.random.default_rng(1)
    made = np.round(rng.standard_normal((500, 40)) @ rng.standard_normal((40, 40)) * 20) + 1e6
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "id long, v array<double>").repartition(5)
    whiten = fit_whitening(rows, "v")
    centred = made - made.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(made))
    expected = centred @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    out = rows.select("id", whiten(F.col("v")).alias("w"))
    got = np.array([r.w for r in out.orderBy("id").collect()])
    np.testing.assert_allclose(np.abs(got), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose(whiten.explained, values[::-1][:32] / values.sum(), rtol=1e-10)
    assert whiten.fitted.n == 500 and whiten.fitted.sums.tolist() == made.sum(axis=0).tolist()
    assert identity_error(out, "w") < 1e-9


def test_leaves_out_unusable_vectors(spark):
    rows = spark.createDataFrame([
        (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (6, []), (7, [1.0]), (8, [3.0, 3.0]), (8, [3.0, 3.0])],
        "id long, v array<double>")
    assert sorted(r.id for r in usable_vectors(rows, "v").collect()) == [1, 8, 8]


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 5.0], [2.0, 5.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    whiten = fit_whitening(usable_vectors(rows, "v"), "v")
    assert len(whiten.variances) == components
    assert [len(r.w) for r in rows.select(whiten(F.col("v")).alias("w")).collect()] == [components] * len(vectors)
