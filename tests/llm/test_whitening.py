"""Whitened vectors against a full eigendecomposition in memory."""

import numpy as np
import pytest

from tickerlake.llm.whitening import Spectrum, secular_gaps, whiten


def scatter(rows):
    return (rows - rows.mean(0)).T @ (rows - rows.mean(0))


@pytest.mark.parametrize("size, count", [(1, 9), (2, 1), (5, 3), (12, 200), (40, 90)])
def test_spectrum_follows_every_vector_and_joins(size, count):
    r = np.random.default_rng(size)
    rows = np.floor(r.normal(size=(count, size)) * np.linspace(1, 300, size))
    rows[count // 2 :: 7] = rows[0]
    whole, halves = Spectrum(size), [Spectrum(size), Spectrum(size)]
    for i, row in enumerate(rows):
        whole.add(row)
        halves[i % 2].add(row)
    expected = scatter(rows)
    for s in (whole, halves[0].join(halves[1])):
        assert s.count == count and np.allclose(s.mean, rows.mean(0))
        assert np.allclose(s.basis.T @ s.basis, np.eye(size), atol=1e-10)
        assert np.allclose(s.basis * s.values @ s.basis.T, expected, atol=1e-9 * max(1, np.abs(expected).max()))


def test_any_order_of_vectors_gives_the_same_scatter():
    r = np.random.default_rng(9)
    rows = np.floor(40 * r.normal(size=(30, 20)))
    for _ in range(50):
        spectra = [Spectrum(20) for _ in range(4)]
        for i, row in enumerate(r.permutation(rows)):
            spectra[i % 4].add(row)
        s = spectra[0].join(spectra[1]).join(spectra[2].join(spectra[3]))
        assert np.allclose(s.basis * s.values @ s.basis.T, scatter(rows), atol=1e-6)


def test_secular_roots_are_eigenvalues():
    r = np.random.default_rng(1)
    for size in (1, 2, 3, 30):
        poles = np.cumsum(r.choice([1e-9, 1e-3, 1, 50], size))
        part = r.choice([1e-6, 0.1, 3], size)
        roots = poles - np.diag(secular_gaps(poles, part**2))
        assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(part, part)), rtol=1e-9, atol=1e-12)


def test_components_equal_a_full_decomposition(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.1, 0.01] @ np.linalg.qr(r.normal(size=(6, 6)))[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(500 + i, vectors[i % 2].tolist(), "clash") for i in range(50)]
    odd = [(900, None, ""), (901, [], ""), (902, [float("nan")] * 6, ""), (903, [None] * 6, ""), (904, [float("inf")] * 6, "")]
    apart = [(950, [1.0, 2.0], ""), (951, [1.0, 3.0], ""), (952, [7.0], ""), (953, [7.0], "")]
    frame = spark.createDataFrame(rows + odd + apart, "vec_id long, embedding array<double>, n string")
    got = {r.vec_id: r for r in whiten(frame.repartition(5)).collect()}
    assert set(got) == {i for i, *_ in rows + apart}

    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    once = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    expected = ((x - once.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    found = np.array([got[i].whitened for i, *_ in rows])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9) and np.allclose(np.abs((found * expected).sum(0)), (expected**2).sum(0))
    one = got[0]
    assert one.n == len(once) and one.identity_error < 1e-9 and np.allclose(one.explained, values[::-1][:4] / values.sum())
    for (i, *_), row in zip(rows, x.tolist()):
        assert got[i].deviation == sum((len(once) * a - s) ** 2 for a, s in zip(row, once.sum(0).tolist()))
    assert np.allclose(np.abs(got[950].whitened[0]), 1) and got[950].whitened[1] is None
    assert (got[952].n, got[952].deviation, got[952].whitened, got[952].explained) == (1, 0, [None], [0.0])


def test_no_vectors_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    huge = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 0.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whiten(huge).collect()] == [None, None]
