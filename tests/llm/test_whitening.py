"""Whitening against plain formulas over all vectors."""

import numpy as np
import pytest

from contrail.llm.queries import whitened_components
from contrail.llm.whitening import complete_vectors, fit_whitening, spectral_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 1], [1, 0, 0, 0], [0, 0], [1e6, 1, 1e-3], [5, 4, 3, 2, 1, 1, 1, 0], [7], range(60)])
def test_components_are_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))[0]
    a = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    found, vectors = spectral_components((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values), rtol=0)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(1, max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = (rng.integers(-90, 90, (300, 5)) @ rng.integers(-2, 3, (5, 5)) + 1_000_000).tolist()
    rows = [(i, v, "x") for i, v in enumerate(x)] + [(900 + i, x[0], "x") for i in range(200)]  # copies count once
    odd = [(-1, None, "x"), (-2, [1.0, None, 1.0, 1.0, 1.0], "x"), (-3, [float("nan")] * 5, "x"), (-4, [float("-inf")] * 5, "x"), (-5, [], "x"), (-6, [1.0], "x")]
    rows = [(i, v and [None if c is None else float(c) for c in v], t) for i, v, t in rows + odd]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA), components=3).toPandas()
    fit = np.unique(np.array(x), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 500 * 3 and set(found.n) == {n} and found.identity_error.max() < 1e-10
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id", ignore_index=True)
        points = np.array([v for i, v, _ in rows[:500]])
        expected = (points - sums / n) @ vectors[:, -component] / np.sqrt(variances[-component])
        assert np.allclose(own.whitened, expected) or np.allclose(own.whitened, -expected)
        assert own.deviation.tolist() == [int(((n * p.astype(int) - sums) ** 2).sum()) for p in points]
        assert np.allclose(own.explained, variances[-component] / variances.sum())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert whitened_components(docs).count() == 0 and whitened_components(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [2.0, 3.0], "x") for i in range(3)], SCHEMA)
    assert whitened_components(same).count() == 0
    model, _ = fit_whitening(complete_vectors(same))
    assert [r.whitened for r in whitened_vectors(complete_vectors(same), model).collect()] == [[]] * 3
