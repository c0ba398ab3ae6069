"""Budget settings, ad age and audience costs on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.operators import daily, settings
from adlens.sources.schemas import AD_BUDGETS_SCHEMA, DAILY_SCHEMA


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def report(ad: int, n: int, clicks, spent, reported: int = 20, campaign: int | None = 5, impressions: int = 100, enquiries: int = 1):
    return (ad, day(n), campaign, 1, "30-34", "M", 15, impressions, clicks, spent, enquiries, 0, dt.datetime(2026, 1, reported), "f")


def daily_feed(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def ad_settings(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], AD_BUDGETS_SCHEMA)


def test_each_ad_day_meets_the_newest_setting_in_force(spark):
    rows = [report(1, n, n, 5.0) for n in range(1, 7)] + [report(2, 1, 1, 1.0)]
    held = ad_settings(spark, [(10, 1, day(2), 4), (11, 1, day(2), 6), (9, 1, day(4), None), (12, 1, day(6), 8), (13, 3, day(1), 1)])
    found = settings.with_setting(daily_feed(spark, rows), held).collect()
    assert len(found) == len(rows)
    assert {(r.ad_id, r.stat_date.day): r.setting and r.setting.setting_id for r in found} == {
        (1, 1): None, (1, 2): 11, (1, 3): 11, (1, 4): 9, (1, 5): 9, (1, 6): 12, (2, 1): None}


def test_response_counts_each_ad_day_once(spark):
    rows = [report(1, 1, 3, 10.0), report(1, 1, 3, 10.0), report(1, 1, 9, 1.0, reported=10), report(1, 2, 5, float("nan")),
            report(2, 1, 8, 25.0), report(2, 2, 101, 25.0), report(3, 1, 1, 1.0)]
    held = ad_settings(spark, [(1, 1, day(1), 10), (2, 2, day(1), 20), (3, 3, day(1), None)])
    found = {r.daily_budget: r[2:] for r in settings.daily_budget_response(daily_feed(spark, rows), held).collect()}
    assert found == {10: (2, 1, 10.0, 4.0, 0.0), 20: (1, 1, 25.0, 8.0, 4.0)}


def test_changes_compare_days_on_which_each_budget_was_in_force(spark):
    rows = [report(1, n, n, 1.0 * n) for n in range(1, 13)]
    held = ad_settings(spark, [(1, 1, day(2), 10), (2, 1, day(5), 20), (3, 1, day(7), 20), (4, 1, day(11), None), (5, 1, day(12), 30)])
    (found,) = settings.budget_change_effect(daily_feed(spark, rows), held).collect()
    assert tuple(found) == (10, 20, 1, 3.0, 5.5, 3.0, 5.5, 1)


def test_restating_a_report_moves_no_day(spark):
    rows = [report(1, 3, 10, 1.0), report(1, 5, 4, 1.0), report(2, 5, 30, 1.0), report(2, 6, 200, 1.0)]
    curve = lambda feed: {r.day: (r.ads, r.Clicks, r.ctr_vs_start) for r in daily.ad_fatigue_curve(daily_feed(spark, feed)).collect()}
    assert curve(rows) == {0: (2, 40, 1.0), 2: (1, 4, 0.2)}
    restated = [report(1, 3, 10, 1.0, reported=28, campaign=6)]
    found = daily.ad_fatigue_curve(daily_feed(spark, rows + restated)).collect()
    assert {(r.xyz_campaign_id, r.day) for r in found} == {(5, 0), (5, 2), (6, 0)}
