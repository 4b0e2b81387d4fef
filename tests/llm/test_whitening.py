"""Whitening against numpy's eigenvectors and exact integer sums; all vectors are made up."""

import math

import numpy as np
import pytest

from tillstar.llm.whitening import leading_eigenpairs, positive_eigenvalues, run_whitened_embeddings, whitened_vectors


@pytest.mark.parametrize("seed", range(20))
def test_pivots_count_positive_eigenvalues(seed):
    rng = np.random.default_rng(seed)
    a = rng.standard_normal((17, 17))
    a = (a + a.T) * (rng.random((17, 17)) < 0.3 if seed % 2 else 1)
    a = np.triu(a, seed % 3 == 0) + np.triu(a, 1).T
    values = np.linalg.eigvalsh(a)
    if np.abs(values).min() > 1e-9:
        assert positive_eigenvalues(a) == (values > 0).sum()


@pytest.mark.parametrize("spectrum", [range(1, 41), [5.0] * 6 + [1.0] * 10, [1e6, 1 + 1e-9, 1, 1e-3, 0, 0], [2.0 ** -i for i in range(30)], [0.0] * 4])
def test_eigenpairs_of_known_spectra(spectrum):
    spectrum = np.sort(np.array(spectrum, float))[::-1]
    axes, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))
    matrix = (axes * spectrum) @ axes.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 32)
    kept = min(32, int((spectrum > 1e-9).sum()))
    assert len(values) == kept
    scale = spectrum[0] if len(spectrum) else 1
    assert np.allclose(values, spectrum[:kept], atol=1e-12 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(kept), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-12 * max(scale, 1e-300)


def test_components_of_all_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((900, 40)) * np.linspace(0.5, 0.01, 40) + 0.3).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)]
    bad = [None, [None] + [0.1] * 39, [math.nan] * 40, [math.inf] + [0.0] * 39, [0.5] * 3, []]
    rows += [(5000 + i, v, None) for i, v in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = run_whitened_embeddings(spark, str(tmp_path))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = got.collect()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    expected = centred @ vectors / np.sqrt(values)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(900) for c in range(1, 33)]
    whitened = np.zeros((900, 32))
    for r in got:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / n), rel=1e-9)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened * signs, expected, atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.1])], [(1, [0.5, 0.1]), (None, [0.5, 0.1])], [(1, None)]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitened_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v").collect() == []
