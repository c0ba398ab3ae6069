"""Data-quality checks on hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adlens.operators import quality
from tests.fixtures import ads_small


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_missing_counts_nan_only_for_floats(spark):
    # Made-up rows: text 'NaN' and '' are values, not missing.
    df = spark.createDataFrame([(1, float("nan"), "NaN"), (None, 1.0, ""), (3, None, None)],
                               "a int, b double, c string")
    got = _as_dict(quality.missing_counts(df), "column_name", "missing")
    assert got == {"a": 1, "b": 2, "c": 1}


def test_duplicate_rows(spark):
    r = quality.duplicate_rows(ads_small(spark)).first()
    assert (r["rows"], r["distinct_rows"], r["excess_rows"]) == (8, 7, 1)


def test_nan_rows_are_duplicates_of_each_other(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (1, None), (1, None)], "k int, v double")
    r = quality.duplicate_rows(df).first()
    assert r["distinct_rows"] == 2


def test_zero_spend_rules(spark):
    got = _as_dict(quality.zero_spend_rules(ads_small(spark)), "rule", "violations")
    assert got == {"any": 2, "Impressions": 2, "Clicks": 0, "Total_Conversion": 1, "Approved_Conversion": 1}
    assert got["any"] <= sum(v for k, v in got.items() if k != "any")


def test_funnel_rules_and_rows(spark):
    ads = ads_small(spark)
    got = _as_dict(quality.funnel_rules(ads), "rule", "violations")
    assert got["Clicks>Impressions"] == 1
    assert got["Total_Conversion>Clicks"] == 1
    assert got["Approved_Conversion>Total_Conversion"] == 1
    rows = quality.funnel_violation_rows(ads).collect()
    assert sorted((r["rule"], r["ad_id"]) for r in rows) == [
        ("Approved_Conversion>Total_Conversion", 4), ("Clicks>Impressions", 3)]


def test_repeated_rows_and_dependency(spark):
    ads = ads_small(spark)
    rep = quality.repeated_key_rows(ads).collect()
    assert sorted(r["fb_campaign_id"] for r in rep) == [101, 101, 104, 104, 104]
    dep = {r["fb_campaign_id"]: r for r in quality.dependency_check(ads).collect()}
    assert dep[104]["rows"] == 3 and dep[104]["ages"] == 2 and dep[104]["genders"] == 2
    assert not dep[104]["consistent"] and dep[101]["consistent"]
    assert None not in dep


def test_top_outliers_ties_and_limit(spark):
    df = spark.createDataFrame([(i, 5, 5, 5.0, 5, 5) for i in range(30, 0, -1)],
                               "ad_id long, Impressions long, Clicks long, Spent double, "
                               "Total_Conversion long, Approved_Conversion long")
    top = quality.top_outliers(df, 20).where(F.col("metric") == "Spent").orderBy("rank").collect()
    assert [r["ad_id"] for r in top] == list(range(1, 21))
    assert [r["rank"] for r in top] == list(range(1, 21))


def test_sanity_report_bounds(spark):
    rep = quality.sanity_report(ads_small(spark)).collect()
    assert len(rep) == 11 + 1 + 1 + 5 + 6
    for r in rep:
        assert 0 <= r["violations"] <= r["checked_rows"] == 8
    got = {r["check"]: r["violations"] for r in rep}
    assert got["missing:Spent"] == 1 and got["duplicate_rows"] == 1 and got["repeated_audience_rows"] == 5
    assert not math.isnan(float(got["zero_spend_any"]))


def test_repeated_keys_are_joined_once_each(spark, monkeypatch):
    joined = []

    def kept(frame, name):
        joined.append(frame)
        return frame

    monkeypatch.setattr(quality, "stored", kept)
    rows = spark.range(90).select((F.col("id") % 30).alias("k"), "id").unionByName(spark.createDataFrame([(77, 1), (None, 2), (None, 3)], "k long, id long"))
    assert quality.repeated_key_rows(rows, "k", ["k", "id"]).count() == 90
    assert [frame.count() for frame in joined] == [30]
