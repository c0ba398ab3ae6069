"""Clusters equal those of a full search on small tables of made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from adlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"


def plain(vectors: dict[int, list[int]], k: int, rounds: int):
    """Cluster and squared distance of each vector, by comparing everything."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for v in vectors.values() if nearest(v)[1] == n] for n in range(len(centres))]
        moved = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
        centres = moved
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("spread, count", [(0.05, 300), (2.0, 300), (0.0, 40)])
def test_equals_a_full_search(spark, spread, count):
    draw = np.random.default_rng(7)
    middles = draw.normal(size=(5, 4))
    points = (middles[draw.integers(5, size=count)] + spread * draw.normal(size=(count, 4))).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    whole = {i: [int(np.floor(x)) for x in p.astype(float) * 16] for i, p in enumerate(points)}
    want, centres = plain(whole, 6, 4)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=6, rounds=4, dimensions=4, scale=16).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    for r in found:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_ties_and_far_apart_centroids():
    centres = np.array([[0, 0], [10, 0], [5, 40], [1000, 0], [10, 0]])
    search = centroids.Search(centres)
    points = np.array([[5, 0], [10, 0], [5, 20], [999, 1], [-3, 7], [500, 0]])
    for one in range(5):
        for other in range(5):
            guess = np.full(len(points), one), np.full(len(points), other)
            if one != other:
                best, second, upper, lower = search.nearest(points, *guess)
                squares = ((points[:, None] - centres[None]) ** 2).sum(2)
                assert best.tolist() == squares.argmin(1).tolist()
                assert np.allclose(np.sort(squares, 1)[:, 1], lower**2) and np.allclose(squares.min(1), upper**2)


def test_bounds_spare_settled_vectors():
    draw = np.random.default_rng(1)
    centres = np.array([[0, 0], [1000, 0], [0, 1000]])
    points = centres[draw.integers(3, size=500)] + draw.integers(-50, 50, size=(500, 2))
    zeros = np.zeros(500)
    state, searched = centroids.Search(centres).update(points, (zeros.astype(int), zeros.astype(int) + 1, zeros, zeros))
    assert searched == 500
    moved = centroids.Search(centres + 3, centres)
    after, searched = moved.update(points, state)
    assert searched == 0 and (after[0] == state[0]).all()


def test_unusable_vectors_and_small_tables(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]), (7, [0.5, 1.0]), (8, [])]
    vectors = spark.createDataFrame([(*r, "own", 3) for r in rows], SCHEMA + ", cluster string, id int")
    found = centroids.cluster_vectors(vectors, dimensions=2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [(1, 0, 0), (7, 0, 0)]
    assert centroids.cluster_vectors(vectors.limit(0), dimensions=2).count() == 0
