"""Reach and spend of a campaign over any range of dates, from day summaries.

A day's summary holds sketches: of its ads, of its audiences and of the spend of
its ad-days.  Sketches of several days merge into the one of the whole range, so a
question about months reads a row per day and campaign instead of every report,
and an ad that ran on many days still counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.operators.daily import HLL_LG_K, latest_reports

SPENT_K = 1000  # size of the spend sketch: ranks are off by some 0.3 %
QUANTILES = {"q50": 0.5, "q95": 0.95, "q99": 0.99}
RANGES = (7, 28, 90)


def day_summaries(daily: DataFrame) -> DataFrame:
    """Per campaign and day of the valid reports: their number, the number with a
    known spend, and the sketches ``ads``, ``audiences`` and ``spent``."""
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", "fb_campaign_id", "Spent"))
    spent = nan_as_null("Spent")
    return latest.groupBy("xyz_campaign_id", "stat_date").agg(
        F.count("*").alias("reports"), F.count(spent).alias("spent_n"), F.hll_sketch_agg("ad_id", HLL_LG_K).alias("ads"),
        F.hll_sketch_agg("fb_campaign_id", HLL_LG_K).alias("audiences"), F.kll_sketch_agg_double(spent, SPENT_K).alias("spent"))


def range_profile(summaries: DataFrame, ranges: Sequence[int] = RANGES, until: dt.date | None = None) -> DataFrame:
    """Per range (its last day is ``until``, or the newest summary's) and campaign:
    reports, about how many ads and audiences, and quantiles of ad-day spend."""
    last = F.lit(until) if until else summaries.agg(F.max("stat_date")).scalar()
    age = F.datediff(last, "stat_date")
    within = F.array_compact(F.array(*(F.when((age >= 0) & (age < days), days) for days in ranges)))
    merged = summaries.withColumn("range_days", F.explode(within)).groupBy("range_days", "xyz_campaign_id").agg(
        F.sum("reports").alias("reports"), F.sum("spent_n").alias("spent_n"), F.hll_union_agg("ads").alias("ads"),
        F.hll_union_agg("audiences").alias("audiences"), F.kll_merge_agg_double("spent", SPENT_K).alias("spent"))
    known = F.when(F.col("spent_n") > 0, F.col("spent"))
    return merged.select(
        "range_days", "xyz_campaign_id", "reports", F.hll_sketch_estimate("ads").alias("ads"),
        F.hll_sketch_estimate("audiences").alias("audiences"), "spent_n",
        *(F.kll_sketch_get_quantile_double(known, F.lit(p)).alias(name) for name, p in QUANTILES.items()))
