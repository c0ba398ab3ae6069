"""Approximate daily queries stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import daily
from adlens.sources.tables import read_table


def test_distinct_estimates_within_bounds(spark, sf_mid):
    feed = read_table(spark, sf_mid, "ad_daily")
    est = daily.approx_distinct_ads(feed)
    exact = feed.groupBy("xyz_campaign_id", "stat_date").agg(F.count_distinct("ad_id").alias("x_ads"),
                                                             F.count_distinct("fb_campaign_id").alias("x_aud"))
    cond = est["xyz_campaign_id"].eqNullSafe(exact["xyz_campaign_id"]) & (est["stat_date"] == exact["stat_date"])
    j = est.join(exact, cond, "full_outer").collect()
    assert all(r["ads"] is not None and r["x_ads"] is not None for r in j)
    within5 = 0
    checks = 0
    for r in j:
        for e, x in ((r["ads"], r["x_ads"]), (r["audiences"], r["x_aud"])):
            checks += 1
            if x < 100:
                assert e == x
            assert abs(e - x) <= 0.10 * x
            within5 += abs(e - x) <= 0.05 * x
    assert within5 >= 0.95 * checks


def test_quantile_ranks_within_one_percent(spark, sf_mid):
    feed = read_table(spark, sf_mid, "ad_daily")
    got = {r["xyz_campaign_id"]: r for r in daily.approx_spend_quantiles(feed).collect()}
    latest = daily.latest_reports(feed, with_count=False).select(
        "xyz_campaign_id", F.nanvl("Spent", F.lit(None)).alias("v")).where(F.col("v").isNotNull())
    values = {}
    for r in latest.collect():
        values.setdefault(r["xyz_campaign_id"], []).append(r["v"])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n"] == n
        qs = [row["q25"], row["q50"], row["q75"], row["q95"], row["q99"]]
        assert qs == sorted(qs)
        for p, q in zip((0.25, 0.5, 0.75, 0.95, 0.99), qs):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, "returned value is not a member of the group"
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
