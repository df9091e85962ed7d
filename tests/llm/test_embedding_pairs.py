"""Near vectors against all cosines in double precision."""

import math

import numpy as np
import pytest

from tallyhouse.llm import embedding_pairs
from tests.llm.test_jaccard_join import _groups


def _vectors(rng):
    clusters = rng.normal(size=(25, 16))
    rows = [c + rng.normal(size=16) * s for c in clusters for s in (0, 0, 0.05, 0.1, 0.2, 0.25, 0.3)]
    rows += [clusters[0] + rng.normal(size=16) * 0.15 for _ in range(80)]
    rows = [list(map(float, np.float32(r))) for r in rows]
    return rows + [[2 * x for x in rows[0]], None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16,
                   [math.inf] + [0.0] * 15, rows[3][:8], rows[3][:8], [1e-30] * 16, [1e30] * 16]


def _usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_links_equal_all_cosines(spark, monkeypatch):
    vectors = _vectors(np.random.default_rng(7))
    # Stored as 32-bit numbers, as embeddings are.
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<float>, block string, id int")
    links = []
    for i, v in enumerate(vectors):
        for j, w in enumerate(vectors[:i]):
            if _usable(v) and _usable(w) and len(v) == len(w):
                a, b = np.float64(np.float32(v)), np.float64(np.float32(w))
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.95:
                    links.append((i, j))
    group = _groups(range(len(vectors)), links)
    expected = {i: (sum(i in link for link in links), group[i]) for i in range(len(vectors))}
    for block in (8192, 40):
        monkeypatch.setattr(embedding_pairs, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_pairs.near_vectors(frame).collect()}
        assert got == expected
    assert embedding_pairs.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("few", [1 << 22, 1])
def test_short_vectors_never_lose_a_link(monkeypatch, few):
    monkeypatch.setattr(embedding_pairs, "FEW", few)
    rng = np.random.default_rng(9)
    points = rng.normal(size=(300, 64))
    # Pairs with cosines just above and just below the limit.
    other = rng.normal(size=(300, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    other -= np.einsum("ij,ij->i", points, other)[:, None] * points
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosines = 0.95 + np.where(np.arange(300) % 2, 1e-9, -1e-9)
    near = cosines[:, None] * points + np.sqrt(1 - cosines ** 2)[:, None] * other
    short = [embedding_pairs.shortened(v) for v in (points, near)]
    assert short[0].shape == (300, 17) and np.allclose(np.linalg.norm(short[0], axis=1), 1)
    assert (short[0] @ short[1].T >= points @ near.T - 1e-12).all()
    trees = [embedding_pairs.cover_tree(v) for v in short]
    found = {(i, j) for rows, columns, linked in embedding_pairs.linked_pairs(points, trees[0], near, trees[1])
             for i, j in zip(rows[linked.nonzero()[0]].tolist(), columns[linked.nonzero()[1]].tolist())}
    assert found == {(i, i) for i in range(1, 300, 2)}


def test_levels_are_nested_and_cover():
    points = np.random.default_rng(8).normal(size=(400, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = embedding_pairs.cover_tree(points)
    for level, radius in enumerate(embedding_pairs.RADII):
        centres = tree[level]
        assert (np.linalg.norm(points - points[centres], axis=1) <= radius + 1e-9).all()
        assert (centres[centres] == centres).all()
        if level:
            assert (tree[level - 1][centres] == tree[level - 1]).all()
