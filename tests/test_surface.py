"""Two-dimensional densities against the sum over all rows."""

from __future__ import annotations

import numpy as np

from adlens.operators import surface


def exact(x: np.ndarray, y: np.ndarray, grid: list) -> np.ndarray:
    cov = np.cov(x, y) * len(x) ** (-1 / 3)
    away = np.array([(r.x_value, r.y_value) for r in grid])[:, None] - np.stack([x, y], 1)[None]
    power = np.einsum("gni,ij,gnj->gn", away, np.linalg.inv(cov), away)
    return np.exp(-power / 2).mean(1) / (2 * np.pi * np.sqrt(np.linalg.det(cov)))


def test_close_to_the_sum_over_all_rows(spark):
    draw = np.random.default_rng(3)
    a = np.round(draw.exponential(4, 700))  # whole numbers with a long tail
    values = {"a": a, "b": 0.2 * a + draw.normal(0, 0.05, 700), "c": draw.normal(0, 1, 700), "d": np.where(a > 9, 1e7, 1e7 + 3)}
    rows = list(zip(*(v.tolist() for v in values.values())))
    rows += [(None, 1.0, 1.0, 1.0), (1.0, float("nan"), None, None), (None,) * 4]
    found: dict = {}
    for r in surface.pair_density(spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3), "abcd", 40).collect():
        found.setdefault((r.x, r.y), []).append(r)
    assert len(found) == 6
    for (x, y), grid in found.items():
        both = [(r["abcd".index(x)], r["abcd".index(y)]) for r in rows]
        left, right = np.array([p for p in both if None not in p and p[0] == p[0] and p[1] == p[1]]).T
        assert {(r.x_point, r.y_point) for r in grid} == {(i, j) for i in range(40) for j in range(40)} and grid[0].n == len(left)
        want = exact(left, right, grid)
        assert np.abs(np.array([r.density for r in grid]) - want).max() <= 0.01 * want.max()
        edge = 3 * len(left) ** (-1 / 6) * left.std(ddof=1)
        assert np.isclose(min(r.x_value for r in grid), left.min() - edge) and np.isclose(max(r.x_value for r in grid), left.max() + edge)


def test_pairs_without_a_surface(spark):
    rows = [(float(k), 2.0 * k, 5.0, None if k else 1.0, float(k * k % 7)) for k in range(9)]
    found = surface.pair_density(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), "abcde", 5)
    assert {(r.x, r.y) for r in found.collect()} == {("a", "e"), ("b", "e")}
    assert surface.pair_density(spark.createDataFrame([], "a double, b double"), "ab").isEmpty()
