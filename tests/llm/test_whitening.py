"""Whitening against numpy's own decompositions."""

import numpy as np
import pytest

from haulage.llm import whitening
from haulage.llm.bidiagonal import right_singular

VECTORS = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize("rank", [0, 1, 5, 40])
def test_singular_values_and_vectors(rank):
    rng = np.random.default_rng(rank)
    m = np.linalg.qr(np.vstack([rng.normal(size=(rank, 40)), np.zeros((40, 40))]), mode="r")
    values, vectors = right_singular(m, 32)
    want = np.linalg.svd(m, compute_uv=False)[: min(rank, 32)] ** 2
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(m.T @ m @ vectors - vectors * values).max(initial=0) < 1e-12 * max(1, *want, 0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-10


def test_equal_and_graded_values():
    values, vectors = right_singular(np.eye(6), 6)
    assert np.allclose(values, 1) and np.allclose(vectors.T @ vectors, np.eye(6))
    graded = np.diag(10.0 ** -np.arange(8)) @ np.random.default_rng(1).normal(size=(8, 8))
    assert np.allclose(right_singular(graded, 8)[0], np.linalg.svd(graded, compute_uv=False) ** 2, rtol=1e-9)


def test_rows_far_from_zero_become_white(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(3)
    x = np.floor(64 * rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12))).astype(int) + 1_000_000
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [None] * 12), (902, [1, 2]), (903, [])]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(7), 5).toPandas()
    centred = x - x.sum(0) / 500
    e, v = np.linalg.eigh(centred.T @ centred / 500)
    e, v = e[::-1], v[:, ::-1]
    w = np.zeros((500, 5))
    w[got.vec_id, got.component - 1] = got.whitened
    want = centred @ v[:, :5] / np.sqrt(e[:5])
    assert np.abs(np.abs(w) - np.abs(want)).max() < 1e-9 and len(got) == 2_500
    assert np.abs((w * want).sum(0)).min() > 499.99
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9 and set(got.n) == {500}
    assert np.allclose(got.sort_values(["vec_id", "component"]).explained[:5], e[:5] / e.sum())
    exact = {k: int(sum((500 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0)))) for k, row in enumerate(x)}
    assert all(exact[k] == d for k, d in zip(got.vec_id, got.deviation))


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], VECTORS)).count() == 0
    got = whitening.whiten(spark.createDataFrame([(1, [5, 4]), (1, [7, 4]), (None, [9, 4])], VECTORS)).collect()
    assert sorted(abs(round(r.whitened, 6)) for r in got) == [0.0, 1.224745, 1.224745]


def test_numbers_above_64_bits_fail(spark):
    with pytest.raises(Exception, match="64 bits"):
        whitening.whiten(spark.createDataFrame([(k, [k << 60]) for k in range(3)], VECTORS)).count()
