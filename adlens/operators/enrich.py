"""Fact results joined with the campaign and interest dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import canonical_age, canonical_gender, nan_as_null, safe_ratio, trim_space
from adlens.operators.daily import campaign_spend
from adlens.operators.features import campaign_rates
from adlens.sources.schemas import METRICS


def campaign_enriched_rates(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign enquiry and sale rates with advertiser, vertical and currency.

    The aggregation runs first, so the join sees one row per campaign.
    """
    rates = campaign_rates(ads)
    dim = campaigns.select("xyz_campaign_id", trim_space("advertiser").alias("advertiser"), "vertical", "currency")
    j = rates.join(dim, "xyz_campaign_id", "left")
    return j.select("xyz_campaign_id", "advertiser", "vertical", "currency", "rows", "avg_TCR", "avg_ACR")


def interest_category_rollup(ads: DataFrame, interests: DataFrame) -> DataFrame:
    """Funnel totals and rates per interest category (null is one group)."""
    base = ads.distinct()
    dim = interests.select("interest", "category")
    j = base.join(dim, "interest", "left")
    agg = j.groupBy("category").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("interest").alias("interests"),
        *[F.sum(nan_as_null(m) if m == "Spent" else F.col(m)).alias(m) for m in METRICS])
    return agg.select("category", "ads", "interests", *[
        F.col(m).cast("double" if m == "Spent" else "long").alias(m) for m in METRICS],
        safe_ratio("Clicks", "Impressions", 100.0).alias("CTR"),
        safe_ratio("Total_Conversion", "Impressions", 100.0).alias("TCR"))


def spend_vs_budget_cap(daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend of each campaign from the latest daily reports against its cap."""
    spend = campaign_spend(daily)
    dim = campaigns.select("xyz_campaign_id", trim_space("advertiser").alias("advertiser"), "budget_cap")
    j = dim.join(spend, "xyz_campaign_id", "left")
    spent = F.coalesce(F.col("spent"), F.lit(0.0))
    return j.select("xyz_campaign_id", "advertiser", "budget_cap", spent.alias("spent"),
                    F.try_divide(spent, F.col("budget_cap")).alias("share"),
                    F.when(F.col("budget_cap").isNotNull(), spent > F.col("budget_cap")).alias("over_cap"),
                    F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"))


# Pace band: cumulative spend within this share of the even budget line is on pace.
PACE_TOLERANCE = 0.1
FLIGHT_DAYS = 365  # days from a campaign's start that its budget cap is meant for


def campaign_daily_pacing(daily: DataFrame, campaigns: DataFrame, tolerance: float = PACE_TOLERANCE, flight_days: int = FLIGHT_DAYS) -> DataFrame:
    """Cumulative spend of each campaign by day against an even share of its cap.

    A campaign's cap is meant for the ``flight_days`` from its start date.  The
    even line on a day is the share of the cap for the flight's days so far, from
    the feed's first day on, as earlier spend isn't known.  Days that are added to
    the feed therefore leave the pace of earlier ones as it was.  pace =
    cumulative spend / even line; 'over' above 1 + tolerance, 'under' below
    1 - tolerance, else 'on_pace'; null without a positive cap, and before the
    start date.  The running sum is a window over one campaign's days, so a
    partition holds at most one row per calendar day.
    """
    latest = daily_latest(daily, ("xyz_campaign_id", "Spent"))
    per_day = latest.groupBy("xyz_campaign_id", "stat_date").agg(
        F.coalesce(F.sum(nan_as_null("Spent")), F.lit(0.0)).alias("spent"))
    j = per_day.join(campaigns.select("xyz_campaign_id", "start_date", "budget_cap"), "xyz_campaign_id")
    first = F.greatest("start_date", daily.agg(F.min("stat_date")).scalar())
    last = F.least("stat_date", F.date_add("start_date", flight_days - 1))
    elapsed = F.greatest(F.datediff(last, first) + 1, F.lit(0))
    so_far = Window.partitionBy("xyz_campaign_id").orderBy("stat_date").rowsBetween(Window.unboundedPreceding, 0)
    out = j.select("xyz_campaign_id", "stat_date", "spent", "budget_cap", F.sum("spent").over(so_far).alias("cumulative_spent"),
                   (F.col("budget_cap") * elapsed / flight_days).alias("even_spend"))
    pace = F.when(F.col("budget_cap") > 0, F.try_divide(F.col("cumulative_spent"), F.col("even_spend")))
    status = (F.when(pace.isNull(), F.lit(None).cast("string"))
              .when(pace > 1 + tolerance, F.lit("over"))
              .when(pace < 1 - tolerance, F.lit("under"))
              .otherwise(F.lit("on_pace")))
    return out.select("*", pace.alias("pace"), status.alias("status"))


def daily_latest(daily: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    from adlens.operators.daily import latest_reports

    return latest_reports(daily, with_count=False, columns=columns)


def audience_funnel_dropoff(ads: DataFrame) -> DataFrame:
    """Step-to-step funnel rates per age band and gender, on sums of the
    distinct stored rows: click-through (clicks per 100 impressions),
    enquiries per click and approvals per enquiry (null when a step is 0)."""
    base = ads.distinct().withColumns({"age": canonical_age("age"), "gender": canonical_gender("gender")})
    agg = base.groupBy("age", "gender").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m)
          for m in ("Impressions", "Clicks", "Total_Conversion", "Approved_Conversion")])
    return agg.select("*", safe_ratio("Clicks", "Impressions", 100.0).alias("click_through"),
                      safe_ratio("Total_Conversion", "Clicks").alias("enquiries_per_click"),
                      safe_ratio("Approved_Conversion", "Total_Conversion").alias("approval_rate"))
