"""Daily-feed operators on hand-built reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlens.operators import daily
from adlens.streaming.daily_totals import merge_latest
from tests.fixtures import daily_rows


def test_latest_reports_pick_greatest_report(spark):
    latest = {(r["ad_id"], r["stat_date"]): r for r in daily.latest_reports(daily_rows(spark)).collect()}
    assert len(latest) == 5
    r = latest[(1, dt.date(2026, 1, 1))]
    assert r["Impressions"] == 120 and r["reports"] == 2 and r["source_file"] == "f2"
    assert latest[(1, dt.date(2026, 1, 2))]["reports"] == 1
    assert latest[(2, dt.date(2026, 1, 2))]["Impressions"] == 60


def test_latest_reports_ignore_order_and_copies(spark):
    rows = daily_rows(spark)
    a = sorted(map(repr, daily.latest_reports(rows).collect()))
    shuffled = rows.unionByName(rows).orderBy(F.rand(7)).repartition(3)
    b = sorted(map(repr, daily.latest_reports(shuffled).collect()))
    assert a == b


def test_daily_to_lifetime_sums(spark):
    got = {r["ad_id"]: r for r in daily.daily_to_lifetime(daily_rows(spark)).collect()}
    assert got[1]["days"] == 3 and got[1]["Impressions"] == 280 and got[1]["Clicks"] == 4
    assert got[2]["Spent"] == 2.0
    assert got[1]["first_date"] == dt.date(2026, 1, 1) and got[1]["last_date"] == dt.date(2026, 1, 4)


def test_late_arrivals_sum_to_distinct_rows(spark):
    rows = daily_rows(spark)
    got = daily.late_arrivals(rows).collect()
    assert sum(r["rows"] for r in got) == rows.dropDuplicates(["ad_id", "stat_date", "reported_at"]).count()
    by = {r["delay_days"]: r for r in got}
    assert by[16]["first_reports"] == 1
    assert by[4]["restatements"] == 1


def test_click_change_law(spark):
    got = {(r["ad_id"], r["stat_date"]): r["diff"] for r in daily.daily_click_change(daily_rows(spark)).collect()}
    assert got[(1, dt.date(2026, 1, 1))] == 0
    assert got[(1, dt.date(2026, 1, 2))] == -2
    assert got[(1, dt.date(2026, 1, 4))] == 0
    assert got[(2, dt.date(2026, 1, 2))] == 1


def test_rolling_window_first_day_equals_own_values(spark):
    trend = daily.daily_funnel_trend(daily_rows(spark))
    roll = {(r["xyz_campaign_id"], r["stat_date"]): r for r in daily.rolling_7day_rates(trend).collect()}
    first = roll[(916, dt.date(2026, 1, 1))]
    assert first["days_present"] == 1 and first["Impressions"] == 120
    assert roll[(916, dt.date(2026, 1, 4))]["Impressions"] == 280
    assert roll[(916, dt.date(2026, 1, 4))]["days_present"] == 3


def test_quarantine_and_clean_partition_the_rows(spark):
    # Made-up faulty rows: missing metric, NaN spend, unknown age and gender.
    rows = daily_rows(spark)
    bad = rows.limit(1).withColumn("age", F.lit("50-54")).unionByName(
        rows.limit(1).withColumn("gender", F.lit("x"))).unionByName(
        rows.limit(1).withColumn("fb_campaign_id", F.lit(None).cast("long")))
    allrows = rows.unionByName(bad)
    q = daily.quarantine_rows(allrows)
    reasons = sorted(r["reason"] for r in q.collect())
    assert reasons == ["bad_age", "bad_gender", "missing_dimension", "missing_metric", "nan_spent"]
    accepted = allrows.where(daily.rejection_reason().isNull()).count()
    assert accepted + q.count() == allrows.count()


def test_new_days_leave_earlier_paces_as_they_were(spark, odd_dir):
    from adlens.operators.enrich import campaign_daily_pacing
    from adlens.sources.tables import read_table

    feed, campaigns = read_table(spark, odd_dir, "ad_daily"), read_table(spark, odd_dir, "campaigns")
    paces = lambda rows: {(r.xyz_campaign_id, r.stat_date): (r.pace, r.status) for r in campaign_daily_pacing(rows, campaigns).collect()}
    early, whole = paces(feed.where("stat_date < '2026-04-01'")), paces(feed)
    assert early and all(whole[key][1] == status for key, (_, status) in early.items())
    assert {status for _, status in whole.values()} >= {"over", "under", None}


def test_whole_rows_are_dealt_out_before_they_are_sorted(spark):
    rows = daily_rows(spark)
    for merged in (daily.clean_daily(rows), merge_latest(rows)):
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Aggregate" not in plan.split("Exchange hashpartitioning")[1]
