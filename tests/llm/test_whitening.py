"""Whitening against a plain eigenvalue solver, and eigenvectors with close and equal eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glowcart.llm.whitening import eigenvectors, fixed_point, whiten


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 2 - 1e-9, 1, 1e-5, 0], [1, 1 - 1e-13, 1 - 2e-13, 0.5, 1e-12], [0, 0, 0, 0, 0]])
def test_eigenvectors_of_known_matrices(values):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.standard_normal((5, 5)))[0]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-15, rtol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15


def test_equals_plain_solver(spark):
    rng = np.random.default_rng(4)
    entries = rng.standard_normal((700, 12)) * np.linspace(1, 0.2, 12)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(entries)], "vec_id long, embedding array<double>").repartition(5)
    got = whiten(rows.select("vec_id", fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"))).toPandas()
    whole = np.floor(entries * 1024).astype(np.int64) + 100_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 700 * 8 and set(got.n) == {700}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = centred @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(table * np.sign((table * plain).sum(axis=0)), plain, atol=1e-9)
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, values[:8] / values.sum())
    exact = [sum((700 * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(axis=0), strict=True)) for row in whole]
    assert got[got.component == 3].sort_values("vec_id").deviation.tolist() == exact
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.25], 7), (1, [0.5, 0.25], 8), (2, None, 9), (3, [nan, 1.0], 1), (4, [None, 1.0], 2), (5, [inf, 1.0], 3), (6, [1.0], 4), (None, [1.5, 0.25], 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").select("vec_id", "component", fixed_point(F.col("embedding"), 4, 10).alias("vector"))
    got = sorted(((r.vec_id or 0, r.component, r.n, r.deviation, r.whitened and round(abs(r.whitened), 6), r.explained) for r in whiten(vectors).collect()), key=str)
    # The second entry doesn't vary.
    assert got == [(0, 1, 3, 64, 1.414214, 1.0), (0, 2, 3, 64, None, 0.0), (1, 1, 3, 16, 0.707107, 1.0), (1, 1, 3, 16, 0.707107, 1.0), (1, 2, 3, 16, None, 0.0), (1, 2, 3, 16, None, 0.0)]
    assert whiten(vectors.limit(0)).count() == 0
    alone = whiten(vectors.limit(1)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(1, 0, None, None, None)] * 2
