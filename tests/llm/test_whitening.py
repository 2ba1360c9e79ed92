"""Whitened vectors against numpy's eigenvectors, on small invented rows."""

import numpy as np
import pytest

from hrforge.llm import whitening


@pytest.mark.parametrize("kind", ["random", "equal", "split", "wide", "zero", "one"])
def test_eigenvectors_of_hard_matrices(kind):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {"random": rng.uniform(0, 9, 40), "equal": np.repeat([5.0, 5.0, 2.0, 1.0], 10), "split": np.arange(40.0), "wide": 10.0 ** -np.arange(40), "zero": np.zeros(40), "one": np.ones(1)}[kind]
    matrix = np.diag(values) if kind in ("split", "one") else (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    diagonal, off, reflections = whitening.tridiagonal(matrix)
    found = whitening.leading_eigenvalues(diagonal, off, min(16, len(values)))
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:16]).max() <= 1e-13 * scale
    if kind != "zero":
        vectors = whitening.eigenvectors(diagonal, off, found, reflections)
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-10
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * 0.2).astype(np.float32)
    rows = [*vectors.tolist(), vectors[0].tolist(), None, [], [None] * 20, [float("nan"), *[1.0] * 19], [float("inf")] * 20, [0.5, 0.25], [0.5, 0.5]]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, steps string")
    out = whitening.whiten(spark, frame).toPandas()
    assert set(out["vec_id"]) == {*range(301), 306, 307}
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ basis[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    out = out.sort_values(["vec_id", "component"])
    first = out[out["vec_id"] < 300]
    got = first["whitened"].to_numpy().reshape(300, 16)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8 and np.abs(np.cov(got.T, bias=True) - np.eye(16)).max() < 1e-9
    assert np.allclose(first["explained"].to_numpy()[:16], values[::-1][:16] / values.sum(), rtol=1e-10)
    assert first["deviation"].to_list()[::16] == [int(((300 * v - x.sum(axis=0)) ** 2).sum()) for v in x]
    assert set(first["n"]) == {300} and first["identity_error"].max() < 1e-9
    assert out[out["vec_id"] == 300]["whitened"].to_list() == got[0].tolist()
    assert out[out["vec_id"] > 300][["vec_id", "component", "n"]].values.tolist() == [[306, 1, 2], [307, 1, 2]]


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(spark, frame).count() == 0
    assert whitening.whiten(spark, frame.where("false")).count() == 0
