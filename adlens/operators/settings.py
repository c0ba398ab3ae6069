"""Ad-days with the daily budget that was in force, and what budgets buy.

An ad's setting holds from its first day until the ad's next one; of several
that start on one day the newest counts.  An ad has at most one setting per day,
so its settings travel as one short array, and every ad-day looks its own up
there: no ad-day can meet two settings, and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import nan_as_null
from adlens.operators.daily import latest_reports

CHANGE_DAYS = 7  # days before and after a budget change that are compared


def settings_per_ad(settings: DataFrame) -> DataFrame:
    """Per ``ad_id`` its ``settings`` in order of their first day."""
    newest = settings.groupBy("ad_id", "valid_from").agg(F.max(F.struct("setting_id", "daily_budget")).alias("s"))
    return newest.groupBy("ad_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "s.*"))).alias("settings"))


def with_setting(ad_days: DataFrame, settings: DataFrame) -> DataFrame:
    """``ad_days`` with the ``setting`` (valid_from, setting_id, daily_budget) in
    force on stat_date; null before the ad's first."""
    started = F.filter("settings", lambda s: s["valid_from"] <= F.col("stat_date"))
    return ad_days.join(settings_per_ad(settings), "ad_id", "left").withColumn("setting", F.array_max(started)).drop("settings")


def daily_budget_response(daily: DataFrame, settings: DataFrame) -> DataFrame:
    """Per campaign and daily budget: mean spend and clicks of its ad-days, how
    many spent it all, and the clicks gained over the next lower budget."""
    days = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", "Impressions", "Clicks", "Spent"))
    days = days.where(F.coalesce(F.col("Clicks") <= F.col("Impressions"), F.lit(True)))
    spent = nan_as_null("Spent")
    curve = with_setting(days, settings).where("setting.daily_budget IS NOT NULL").groupBy(
        "xyz_campaign_id", "setting.daily_budget").agg(
        F.count("*").alias("ad_days"), F.count_if(spent >= F.col("setting.daily_budget")).alias("full_days"),
        F.avg(spent).alias("mean_spent"), F.avg("Clicks").alias("mean_clicks"))
    lower = F.lag("mean_clicks").over(Window.partitionBy("xyz_campaign_id").orderBy("daily_budget"))
    return curve.withColumn("gain", F.coalesce(F.col("mean_clicks") - lower, F.lit(0.0)))


def budget_changes(settings: DataFrame) -> DataFrame:
    """Settings whose daily budget differs from the ad's one before: a row per
    ``ad_id`` and ``changed`` day with both budgets and the days (``since``,
    ``until``) on which the old and the new one were in force."""

    def change(setting, number):
        before, after = F.get("settings", number - 1), F.get("settings", number + 1)
        return F.struct(setting["valid_from"].alias("changed"), before["daily_budget"].alias("old_budget"),
                        setting["daily_budget"].alias("new_budget"), before["valid_from"].alias("since"), after["valid_from"].alias("until"))

    changes = settings_per_ad(settings).select("ad_id", F.inline(F.transform("settings", change)))
    return changes.where("since IS NOT NULL AND old_budget != new_budget")


def budget_change_effect(daily: DataFrame, settings: DataFrame, days: int = CHANGE_DAYS) -> DataFrame:
    """Per old and new budget: clicks and spend per report in the days before and
    after the change, as means over the changes that have reports on both sides."""
    changes = budget_changes(settings)
    first = F.greatest("since", F.date_sub("changed", days))
    end = F.least(F.date_add("changed", days), F.col("until"))
    per_ad = changes.groupBy("ad_id").agg(F.collect_list(F.struct("changed", "old_budget", "new_budget", first.alias("first"), end.alias("end"))).alias("changes"))
    reports = latest_reports(daily, with_count=False, columns=("Clicks", "Spent")).select("ad_id", "stat_date", "Clicks", nan_as_null("Spent").alias("Spent")).dropna()
    near = F.filter("changes", lambda c: (c["first"] <= F.col("stat_date")) & (F.col("stat_date") < c["end"]))
    sides = reports.join(per_ad, "ad_id").select("ad_id", "stat_date", "Clicks", "Spent", F.inline(near))
    before = F.col("stat_date") < F.col("changed")
    means = {f"{name}_{side}": F.avg(F.when(cond, F.col(column))) for name, column in (("clicks", "Clicks"), ("spent", "Spent"))
             for side, cond in (("before", before), ("after", ~before))}
    each = sides.groupBy("ad_id", "changed", "old_budget", "new_budget").agg(*(mean.alias(name) for name, mean in means.items())).dropna()
    return each.groupBy("old_budget", "new_budget").agg(
        F.count("*").alias("changes"), *(F.avg(name).alias(name) for name in means),
        F.count_if(F.col("clicks_after") > F.col("clicks_before")).alias("more_clicks"))
