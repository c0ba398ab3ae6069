"""One-sided tests: null rules, symmetry and a brute-force statistic."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from adlens.operators import hypothesis


def _levels(spark):
    # Made-up levels: n = 0 (only nulls), 1, 2, 30, and a zero-variance pair.
    rng = np.random.default_rng(2)
    rows = [("empty", None), ("one", 1.0), ("two", 1.0), ("two", 3.0)]
    rows += [("big", float(v)) for v in rng.normal(2.0, 1.0, 30)]
    rows += [("flat", 5.0), ("flat", 5.0), ("flat2", 5.0), ("flat2", 5.0)]
    return spark.createDataFrame(rows, "age string, v double")


def test_null_rules_and_symmetry(spark):
    df = _levels(spark)
    res = hypothesis.t_test_pairs(df, "age", {"V": F.col("v")})
    got = {(r["level_a"], r["level_b"]): r for r in res.collect()}
    assert len(got) == 6 * 5
    assert got[("one", "big")]["t"] is None and got[("one", "big")]["p"] is None
    assert got[("empty", "two")]["n_a"] == 0 and got[("empty", "two")]["p"] is None
    assert got[("flat", "flat2")]["t"] is None
    assert got[("flat", "big")]["t"] is not None
    for (a, b), r in got.items():
        if r["p"] is not None:
            assert abs(r["p"] + got[(b, a)]["p"] - 1.0) < 1e-9
            assert r["not_rejected"] == (r["p"] > 0.05)
        assert r["dof"] == r["n_a"] + r["n_b"] - 2


def test_statistic_matches_formula(spark):
    df = _levels(spark)
    r = hypothesis.t_test_pairs(df, "age", {"V": F.col("v")}).where(
        (F.col("level_a") == "big") & (F.col("level_b") == "two")).first()
    big = [x["v"] for x in df.where("age = 'big'").collect()]
    two = [1.0, 3.0]
    t = (np.mean(big) - np.mean(two)) / math.sqrt(np.var(big, ddof=1) / 30 + np.var(two, ddof=1) / 2)
    assert math.isclose(r["t"], t, rel_tol=1e-12)


def test_battery_rows_and_verdict(spark):
    from tests.fixtures import ads_small

    rows = hypothesis.age_test_battery(ads_small(spark)).collect()
    for r in rows:
        assert r["level_a"] == "30-34" and r["level_b"] in ("35-39", "40-44", "45-49")
        assert r["verdict"] in (None, "rejected", "not rejected")
