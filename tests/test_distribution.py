"""Distribution operators against brute-force numpy on made-up values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from adlens.operators import distribution, profile


def test_histogram_counts_sum_and_edges(spark):
    vals = [0.0, 1.0, 2.5, 10.0, 10.0, -3.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "Spent double")
    h = distribution.histogram(df, "Spent", 5).orderBy("bin").collect()
    assert len(h) == 5
    assert sum(r["rows"] for r in h) == 6
    assert h[0]["lo"] == -3.0 and h[-1]["hi"] == 10.0
    assert h[-1]["rows"] == 2
    width = 13.0 / 5
    assert math.isclose(sum(r["density"] * width for r in h), 1.0)


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "Spent double")
    h = distribution.histogram(df, "Spent", 50).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["rows"], r["density"]) for r in h] == [(0, 2.0, 2.0, 2, None)]
    empty = spark.createDataFrame([(None,)], "Spent double")
    assert distribution.histogram(empty, "Spent", 50).count() == 0


def test_correlation_laws(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    rows = [(float(a), float(2 * a + rng.normal()), 1.0, None if i % 7 == 0 else float(-a))
            for i, a in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = {(r["x"], r["y"]): r for r in distribution.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(m) == 16
    assert m[("a", "a")]["r"] == 1.0
    assert m[("c", "c")]["r"] is None and m[("a", "c")]["r"] is None
    assert m[("a", "b")]["r"] == m[("b", "a")]["r"]
    assert math.isclose(m[("a", "b")]["r"], np.corrcoef(x, [r[1] for r in rows])[0, 1], rel_tol=1e-9)
    assert math.isclose(m[("a", "d")]["r"], -1.0, rel_tol=1e-12)
    assert m[("a", "d")]["n"] == sum(1 for r in rows if r[3] is not None)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    v = np.concatenate([rng.normal(10, 2, 300), [40.0, -20.0]])
    df = spark.createDataFrame([(i, float(a)) for i, a in enumerate(v)], "ad_id long, m double")
    b = distribution.box_stats(df, ["m"]).first()
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = v[(v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)]
    assert np.allclose([b["q1"], b["median"], b["q3"]], [q1, med, q3])
    assert b["lower_whisker"] == inside.min() and b["upper_whisker"] == inside.max()
    assert b["outliers"] == len(v) - len(inside)
    out = distribution.iqr_outliers(df, ["m"]).collect()
    assert len(out) == b["outliers"]


def test_pair_bins_sum_to_usable_rows(spark):
    rows = [(float(i), float(i % 5), None if i % 4 == 0 else float(i * i)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cells = distribution.pair_bins(df, ["a", "b", "c"], 20).collect()
    per_pair = {}
    for r in cells:
        per_pair[(r["x"], r["y"])] = per_pair.get((r["x"], r["y"]), 0) + r["rows"]
        assert 0 <= r["x_bin"] < 20 and 0 <= r["y_bin"] < 20
    assert per_pair == {("a", "b"): 60, ("a", "c"): 45, ("b", "c"): 45}


def test_kde_close_to_brute_force(spark):
    rng = np.random.default_rng(11)
    g1 = np.concatenate([rng.normal(0, 1, 400), rng.normal(6, 0.5, 100), [40.0]])
    g2 = rng.exponential(2.0, 250)
    rows = [("s1", float(v)) for v in g1] + [("s2", float(v)) for v in g2] + [("s3", 1.0), ("s4", 2.0), ("s4", 2.0)]
    df = spark.createDataFrame(rows, "series string, value double")
    got = distribution.gaussian_kde(df, ["series"]).collect()
    by = {}
    for r in got:
        by.setdefault(r["series"], []).append(r)
    assert set(by) == {"s1", "s2"}
    for name, vals in (("s1", g1), ("s2", g2)):
        n = len(vals)
        h = vals.std(ddof=1) * n ** (-0.2)
        xs = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        pts = sorted(by[name], key=lambda r: r["point"])
        assert [r["point"] for r in pts] == list(range(200))
        assert np.allclose([r["x"] for r in pts], xs, rtol=0, atol=1e-9 * max(1.0, abs(xs).max()))
        err = np.abs(np.array([r["density"] for r in pts]) - dens).max()
        assert err <= 0.01 * dens.max()


def test_factor_sweep_counts(spark):
    from tests.fixtures import ads_small

    sweep = profile.factor_sweep(ads_small(spark))
    one = sweep.where((F.col("grouping") == "gender") & (F.col("metric") == "Clicks")).collect()
    assert sum(r["rows"] for r in one) == 8
    spent = {r["level_1"]: r for r in sweep.where((F.col("grouping") == "age")
                                                 & (F.col("metric") == "Spent")).collect()}
    assert spent[None]["n"] == 0 and spent[None]["mean"] is None
    assert spent["45-49"]["total"] == 4.0 and spent["45-49"]["mean"] == 2.0


def test_kde_keeps_series_with_null_key(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(3, 1, 300), [60.0]])
    rows = [(None, float(v)) for v in vals] + [("b", float(v)) for v in rng.normal(0, 1, 50)]
    df = spark.createDataFrame(rows, "series string, value double")
    got = [r for r in distribution.gaussian_kde(df, ["series"]).collect() if r["series"] is None]
    assert sorted(r["point"] for r in got) == list(range(200))
    n = len(vals)
    h = vals.std(ddof=1) * n ** (-0.2)
    xs = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    pts = sorted(got, key=lambda r: r["point"])
    assert np.abs(np.array([r["density"] for r in pts]) - dens).max() <= 0.01 * dens.max()
