"""Column functions: Student-t tail, exact quantiles, hashing, binning, text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions.columns import canonical_age, canonical_gender, md5_bucket, utc_date
from adlens.functions.stats import bin_index, linear_quantiles, student_t_upper_tail


@pytest.mark.parametrize("t,dof,p,tol", [
    (1.812461, 10, 0.050000, 1e-6),
    (2.0, 10, 0.036694, 1e-6),
    (6.0, 200, 4.56e-9, 1e-11),
    (0.0, 7, 0.5, 1e-12),
    (1.0, 1, 0.25, 1e-9),
])
def test_t_tail_known_values(spark, t, dof, p, tol):
    got = spark.range(1).select(student_t_upper_tail(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    assert abs(got - p) < tol


def test_t_tail_of_large_values_is_positive(spark):
    got = spark.range(1).select(student_t_upper_tail(F.lit(20.0), F.lit(100_000)).alias("p")).first()["p"]
    assert 2.7e-89 < got < 6e-89  # the normal tail is 2.75e-89, t's is a little heavier


def test_t_tail_is_symmetric(spark):
    row = spark.range(1).select(student_t_upper_tail(F.lit(1.3), F.lit(12)).alias("a"),
                                student_t_upper_tail(F.lit(-1.3), F.lit(12)).alias("b")).first()
    assert abs(row["a"] + row["b"] - 1.0) < 1e-12


def test_t_tail_null_input(spark):
    got = spark.range(1).select(student_t_upper_tail(F.lit(None).cast("double"), F.lit(5)).alias("p")).first()
    assert got["p"] is None


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_linear_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    values = [("a", float(x)) for x in rng.integers(0, 40, 1500)]
    values += [("b", float(x)) for x in rng.normal(size=700)]
    values += [("c", 5.0), (None, 1.0), (None, 2.0), ("d", None)]
    df = spark.createDataFrame(values, "g string, v double")
    got = {r["g"]: r for r in linear_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75},
                                               accuracy=accuracy).collect()}
    for g in ("a", "b", "c", None):
        xs = np.array([v for k, v in values if k == g and v is not None])
        want = np.quantile(xs, [0.25, 0.5, 0.75])
        row = got[g]
        assert row["n"] == len(xs)
        assert np.allclose([row["q1"], row["med"], row["q3"]], want, rtol=0, atol=1e-12)
    assert "d" not in got


def test_md5_split_count(spark):
    kept = spark.range(20000).where(md5_bucket("id", 0) < 80).count()
    assert kept == 16056


def test_bin_index_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (9.99,), (10.0,)], "v double")
    got = [r["b"] for r in df.select(bin_index(F.col("v"), F.lit(0.0), F.lit(1.0), 10).alias("b")).collect()]
    assert got == [0, 0, 9, 9]
    flat = df.select(bin_index(F.col("v"), F.lit(3.0), F.lit(0.0), 10).alias("b")).collect()
    assert {r["b"] for r in flat} == {0}


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 2026-03-01 00:30 UTC is still 2026-02-28 in Los Angeles.
        df = spark.range(1).select(F.timestamp_micros(F.lit(1772325000 * 1_000_000)).alias("ts"))
        row = df.select(utc_date("ts").alias("u"), F.to_date("ts").alias("local")).first()
        assert str(row["u"]) == "2026-03-01"
        assert str(row["local"]) == "2026-02-28"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_canonical_audience_text_is_idempotent(spark):
    raw = [" 30-34", "35-39 ", "45-49\t", "40–44", "30-34", "m", " Male", "Female", "f", "F", "x"]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    once = df.select(canonical_age("t").alias("a"), canonical_gender("t").alias("g"))
    twice = once.select(canonical_age("a").alias("a2"), canonical_gender("g").alias("g2"), "a", "g")
    for r in twice.collect():
        assert r["a"] == r["a2"] and r["g"] == r["g2"]
    ages = [r["a"] for r in once.collect()][:5]
    assert ages == ["30-34", "35-39", "45-49", "40-44", "30-34"]
    genders = [r["g"] for r in once.collect()][5:]
    assert genders == ["M", "M", "F", "F", "F", "x"]
