"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from haulage.llm import near_vectors
from haulage.llm.near_vectors import CoverTree, linked_pairs

VECTORS = "vec_id bigint, embedding array<float>, label int"


def _groups(rng: np.random.Generator, n: int, size: int) -> np.ndarray:
    """Invented vectors: many alone, some in groups of near copies, with links that form chains."""
    heads = rng.normal(size=(n // 3, size))
    around = heads[rng.integers(0, 12, n - len(heads))]
    return np.concatenate([heads, around + rng.normal(size=around.shape) * np.linalg.norm(around, axis=1)[:, None] * rng.choice([0, 0.06, 0.1], (len(around), 1)) / np.sqrt(size)])


def test_trees_walked_together_find_all_pairs():
    rng = np.random.default_rng(1)
    x = _groups(rng, 400, 16)
    x /= np.linalg.norm(x, axis=1)[:, None]
    a, b = x[::2], x[1::2]
    left, right = linked_pairs(CoverTree(a), CoverTree(b), 0.98)
    assert set(zip(left, right)) == set(zip(*np.nonzero(a @ b.T >= 0.98))) and len(left) > 100
    for centres, radius, _ in CoverTree(a).levels[1:]:
        assert len(centres) == len(set(centres))


@pytest.mark.parametrize("block", [20, 2048])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "CELL", 2 * block)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(block)
    x = _groups(rng, 300, 8).astype(np.float32)
    label = rng.choice([1, 1, 2], 300)
    rows = [(k, v.tolist(), int(n)) for k, (v, n) in enumerate(zip(x, label))]
    rows += [(1000, rows[0][1], None), (1001, None, 1), (1002, [0.0] * 8, 1), (1003, [float("nan")] * 8, 1), (1004, [None] * 8, 1), (1005, [], 1), (1006, [1.0], 1)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()}
    assert len(got) == len(rows)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (u @ u.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    first = np.arange(300)
    while True:
        new = np.minimum(first, np.where(near, first, 300).min(1))
        if (new == first).all():
            break
        first = new
    for k in range(300):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (near[k].sum(), first[k], first[k] == k)
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in range(1000, 1007))


def test_copies_at_any_scale_and_no_rows(spark):
    rows = [(k, [3.0 * 10.0 ** (k * 12), -0.0, 4.0 * 10.0 ** (k * 12)], 1) for k in range(3)] + [(7, [3.0, 0.0, 4.0], 1)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, got)) == [(0, 3, 0, True), (1, 3, 0, False), (2, 3, 0, False), (7, 3, 0, False)]
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
