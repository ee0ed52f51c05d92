"""Whitened vectors against numpy over all rows, on small made-up vectors with many copies."""

import numpy as np
import pytest

from cerrado.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    made = np.random.default_rng(3)
    points = np.float32(made.normal(size=(400, 5)) @ made.normal(size=(5, 5)))
    points[100:300] = points[7]                     # a group of copies with half of all rows
    return points


@pytest.mark.parametrize("by_count", [False, True])
def test_components_are_white(spark, vectors, by_count):
    odd = [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 0.0, 0.0, 0.0]), (904, [float("nan")] * 5)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, n int").repartition(7)
    found = whitening.whiten_vectors(table, components=3, by_count=by_count).collect()
    assert len(found) == 3 * 401

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = {c + 1: (x - sums / n) @ axes[:, c] / np.sqrt(values[c]) for c in range(3)}
    for component in (1, 2, 3):
        part = [r for r in found if r.component == component]
        sign = np.sign(sum(r.whitened * white[component][r.vec_id] for r in part))
        for r in part:
            assert r.whitened == pytest.approx(sign * white[component][r.vec_id], abs=1e-7)
            assert (r.n, r.deviation) == (n, sum(int(d) ** 2 for d in n * x[r.vec_id] - sums))
            assert r.explained == pytest.approx(values[component - 1] / values.sum())
            assert r.identity_error < 1e-9


def test_vectors_without_variance_and_no_vectors(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.component): abs(round(r.whitened, 9)) for r in whitening.whiten_vectors(rows).collect()}
    assert found == {(i, c): 2.0 - c for i in range(6) for c in (1, 2)}
    assert {r.whitened for r in whitening.whiten_vectors(rows.limit(1)).collect()} == {0.0}
    assert whitening.whiten_vectors(rows.limit(0)).count() == 0
