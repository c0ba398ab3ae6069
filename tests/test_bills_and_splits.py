"""Bills, budget splits and day summaries against plain computations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.operators import billing, budget_split, daily, day_profiles
from adlens.plans import feed, jobs
from adlens.sources.schemas import DAILY_SCHEMA
from adlens.sources.tables import read_table

SEGMENT = "xyz_campaign_id int, age string, gender string, interest int"


def greedy(options: dict, money: float) -> dict:
    """One move at a time, each the steepest over all segments."""
    at = {s: (0, 0.0) for s in options}
    while True:
        moves = [(-(y - at[s][1]) / (x - at[s][0]), s, x, y) for s, points in options.items() for x, y in points.items() if x > at[s][0] and y > at[s][1]]
        if not moves:
            return at
        _, s, x, y = min(moves)
        if sum(b for b, _ in at.values()) - at[s][0] + x > money:
            return at
        at[s] = (x, y)


def test_split_equals_moves_made_one_by_one(spark):
    draw = random.Random(2)
    caps, rows, want = {1: None, 2: float("nan"), 3: 90.0, 4: 1000.0}, [], {}
    for campaign, cap in caps.items():
        segments = {(a, g, i): {draw.randrange(1, 60): float(draw.randrange(30)) for _ in range(12)} for a in ("30-34", "45-49") for g in "FM" for i in (3, 20)}
        rows += [(campaign, *s, x, y) for s, points in segments.items() for x, y in points.items()] * draw.choice([1, 2])
        money = 0.75 * sum(max(points) for points in segments.values())
        want |= {(campaign, *s): got for s, got in greedy(segments, min(money, cap) if cap == cap and cap else money).items()}
    campaigns = spark.createDataFrame(list(caps.items()), "xyz_campaign_id int, budget_cap double")
    options = spark.createDataFrame(rows, SEGMENT + ", budget int, predicted_clicks double")
    found = {tuple(r[:4]): tuple(r[4:]) for r in budget_split.split_budgets(options, campaigns).collect()}
    assert found == want
    more = {tuple(r[:4]): r.budget for r in budget_split.split_budgets(options, campaigns, 0.9).collect()}
    assert all(more[s] >= found[s][0] for s in found)
    assert budget_split.split_budgets(options.limit(0), campaigns).isEmpty()


def report(ad: int, day: dt.date, spent, reported: dt.datetime, campaign: int = 5):
    return (ad, day, campaign, 1, "30-34", "M", 15, 9, 1, spent, 0, 0, reported, "f")


def test_closed_bills_stay_and_corrections_follow(spark, tmp_path):
    day, at = dt.date, dt.datetime
    rows = [report(1, day(2026, 1, 31), 10.0, at(2026, 2, 5, 23, 59)), report(1, day(2026, 1, 31), 12.0, at(2026, 2, 6)),
            report(1, day(2026, 1, 31), 13.0, at(2026, 3, 5), campaign=6), report(2, day(2026, 1, 3), 1.0, at(2026, 1, 4)),
            report(2, day(2026, 1, 3), 2.0, at(2026, 1, 9)), report(3, day(2026, 2, 1), float("nan"), at(2026, 2, 2))]
    bills = lambda rows: {(r.xyz_campaign_id, r.month.month): r[2:] for r in billing.monthly_bills(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    assert bills(rows) == {(5, 1): (12.0, 0.0, 12.0), (5, 2): (0.0, -10.0, -10.0), (6, 2): (0.0, 13.0, 13.0)}
    assert bills(rows[:1] + rows[3:])[5, 1] == bills(rows)[5, 1]
    assert billing.oldest_open_month(at(2026, 2, 5, 23)) == day(2026, 1, 1) and billing.oldest_open_month(at(2026, 2, 6)) == day(2026, 2, 1)


def test_billing_job_writes_open_months_only(spark, odd_dir, tmp_path):
    first = set(map(str, jobs.billing_job(spark, odd_dir, str(tmp_path), dt.datetime(2026, 3, 1)).collect()))
    assert set(map(str, jobs.billing_job(spark, odd_dir, str(tmp_path), dt.datetime(2027, 1, 1)).collect())) == first
    totals = daily.daily_funnel_trend(read_table(spark, odd_dir, "ad_daily")).groupBy("xyz_campaign_id").agg(F.round(F.sum("Spent"), 2)).collect()
    billed = feed.monthly_billing_job(spark, odd_dir).groupBy("xyz_campaign_id").agg(F.round(F.sum("amount"), 2)).collect()
    assert {r[0]: round(r[1], 1) for r in totals} == {r[0]: round(r[1], 1) for r in billed}


def test_ranges_come_from_stored_summaries(spark, sf_mid, tmp_path):
    rows = read_table(spark, sf_mid, "ad_daily")
    early, late = rows.where("reported_at < '2026-05-01'"), rows.where("reported_at >= '2026-05-01'")
    jobs.day_summaries_job(spark, early, str(tmp_path))
    summaries = jobs.day_summaries_job(spark, late, str(tmp_path))
    found = {(r.range_days, r.xyz_campaign_id): r for r in day_profiles.range_profile(summaries).collect()}
    latest = daily.latest_reports(rows).withColumn("Spent", nan_as_null("Spent")).toPandas()
    last = latest.stat_date.max()
    groups = {(n, None if c != c else int(c)): g for n in day_profiles.RANGES
              for c, g in latest[latest.stat_date > last - dt.timedelta(days=n)].groupby("xyz_campaign_id", dropna=False)}
    assert set(found) == set(groups)
    for key, group in groups.items():
        r, spent = found[key], group.Spent.dropna()
        assert (r.reports, r.spent_n) == (len(group), len(spent))
        for about, exact in ((r.ads, group.ad_id.nunique()), (r.audiences, group.fb_campaign_id.nunique())):
            assert about == exact if exact < 100 else abs(about - exact) <= 0.05 * exact
        for name, p in day_profiles.QUANTILES.items():
            if len(spent):
                assert (spent < r[name]).sum() <= (p + 0.01) * len(spent) and (spent <= r[name]).sum() >= (p - 0.01) * len(spent)
            else:
                assert r[name] is None
