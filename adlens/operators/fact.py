"""A lifetime-shaped funnel table built from an event stream.

One row per user and day: events joined to their customer and nation; the
user stands for the audience group, the customer's market segment for the
age band, the nation for the interest and its region for the campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.schemas import LIFETIME_COLUMNS

# Day from which the event day number is counted.
DAY_ZERO = "2024-01-01"
# Event type counted for each funnel count.
EVENT_COUNTS = {"Impressions": "view", "Clicks": "click", "Total_Conversion": "signup",
                "Approved_Conversion": "purchase"}


def funnel_fact_from_events(events: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """The eleven funnel columns per (user, day); ad_id = user_id*1000 + day.

    The events are aggregated per user and day first (map-side combined), and
    only then joined to customer and nation, so the joins see one row per
    user-day; the planner picks broadcast or shuffle joins by measured size.
    """
    day = F.datediff(F.to_date("ts"), F.lit(DAY_ZERO).cast("date"))
    per_day = events.groupBy("user_id", day.alias("d")).agg(
        *[F.count_if(F.col("event_type") == t).alias(m) for m, t in EVENT_COUNTS.items()],
        F.coalesce(F.sum(F.when(F.col("event_type") == "click", F.col("value"))), F.lit(0.0)).alias("Spent"))
    cust = customer.select(F.col("c_custkey").alias("user_id"), "c_nationkey", "c_mktsegment")
    nat = nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey")
    j = per_day.join(cust, "user_id").join(nat, "c_nationkey")
    out = j.select(
        (F.col("user_id") * 1000 + F.col("d")).cast("long").alias("ad_id"),
        F.col("n_regionkey").cast("int").alias("xyz_campaign_id"),
        F.col("user_id").cast("long").alias("fb_campaign_id"),
        F.col("c_mktsegment").alias("age"),
        F.when(F.col("user_id") % 2 == 0, F.lit("F")).otherwise(F.lit("M")).alias("gender"),
        F.col("c_nationkey").cast("int").alias("interest"),
        *[F.col(m).cast("long").alias(m) for m in ("Impressions", "Clicks")],
        F.col("Spent").cast("double").alias("Spent"),
        *[F.col(m).cast("long").alias(m) for m in ("Total_Conversion", "Approved_Conversion")])
    return out.select(*LIFETIME_COLUMNS)
