"""Queries over the daily feed, the correction feed, the delivery log and the
dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import canonical_age, canonical_gender, valid_age, valid_gender
from adlens.operators import audience, billing, budget, daily, day_profiles, enrich, reconcile, settings
from adlens.session import stored
from adlens.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def normalize_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored spelling of age band and gender with its canonical value."""
    both = _t(spark, base_dir, "ad_performance").select("age", "gender").unionByName(
        _t(spark, base_dir, "ad_daily").select("age", "gender"))
    entries = F.array(F.struct(F.lit("age").alias("column"), F.col("age").alias("raw")),
                      F.struct(F.lit("gender").alias("column"), F.col("gender").alias("raw")))
    counted = (both.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("raw").isNotNull())
               .groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows")))
    is_age = F.col("column") == "age"
    canonical = F.when(is_age, canonical_age("raw")).otherwise(canonical_gender("raw"))
    valid = F.when(is_age, valid_age(canonical)).otherwise(valid_gender(canonical))
    return counted.select("column", "raw", canonical.alias("canonical"), valid.alias("valid"), "rows")


def ingest_daily_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean daily table: validated, normalised, repeats removed."""
    return daily.clean_daily(_t(spark, base_dir, "ad_daily"))


def daily_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rows failing validation, with the first reason."""
    return daily.quarantine_rows(_t(spark, base_dir, "ad_daily"))


def latest_daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest report of every ad and day."""
    return daily.latest_reports(_t(spark, base_dir, "ad_daily"))


def daily_to_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime results per ad rolled up from the daily feed."""
    return daily.daily_to_lifetime(_t(spark, base_dir, "ad_daily"))


def lifetime_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime export against the daily rollup, ad by ad."""
    return reconcile.lifetime_reconcile(_t(spark, base_dir, "ad_performance"), _t(spark, base_dir, "ad_daily"))


def restatement_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """How restated ad-days changed between first and latest report."""
    return daily.restatement_deltas(_t(spark, base_dir, "ad_daily"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per reporting delay, first reports and restatements."""
    return daily.late_arrivals(_t(spark, base_dir, "ad_daily"))


def daily_funnel_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily funnel totals and rates per campaign."""
    return daily.daily_funnel_trend(_t(spark, base_dir, "ad_daily"))


def rolling_7day_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-day totals and rates per campaign."""
    return daily.rolling_7day_rates(daily.daily_funnel_trend(_t(spark, base_dir, "ad_daily")))


def daily_click_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day click change per ad."""
    return daily.daily_click_change(_t(spark, base_dir, "ad_daily"))


def approx_distinct_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct ads and audiences per campaign and day."""
    return daily.approx_distinct_ads(_t(spark, base_dir, "ad_daily"))


def approx_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily spend quantiles per campaign."""
    return daily.approx_spend_quantiles(_t(spark, base_dir, "ad_daily"))


def hot_audience_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rates per audience group, age and gender."""
    return daily.hot_audience_daily_rates(_t(spark, base_dir, "ad_daily"))


def top_ad_days_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty largest-spend ad-days per campaign."""
    return daily.top_ad_days_by_spend(_t(spark, base_dir, "ad_daily"))


def spend_vs_budget_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign spend against budget cap."""
    return enrich.spend_vs_budget_cap(_t(spark, base_dir, "ad_daily"), _t(spark, base_dir, "campaigns"))


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files against the delivery log."""
    return reconcile.delivery_reconciliation(_t(spark, base_dir, "deliveries"), _t(spark, base_dir, "ad_daily"))


def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime results with the correction feed merged in."""
    return reconcile.apply_corrections(_t(spark, base_dir, "ad_performance"), _t(spark, base_dir, "ad_corrections"))


def campaign_enriched_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign rates with advertiser, vertical and currency."""
    return enrich.campaign_enriched_rates(_t(spark, base_dir, "ad_performance"), _t(spark, base_dir, "campaigns"))


def interest_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel totals and rates per interest category."""
    return enrich.interest_category_rollup(_t(spark, base_dir, "ad_performance"), _t(spark, base_dir, "interests"))


def budget_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each budget request with a reason."""
    return budget.request_validation(_t(spark, base_dir, "budget_requests"), _t(spark, base_dir, "campaigns"))


def budget_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budgets to score for every valid request."""
    return budget.budget_grid(_t(spark, base_dir, "budget_requests"), _t(spark, base_dir, "campaigns"))


def spend_band_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-free response curve: mean clicks per campaign and spend band."""
    return budget.spend_band_curve(_t(spark, base_dir, "ad_performance"))


def marginal_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain between consecutive spend bands per campaign."""
    return budget.marginal_gain(_t(spark, base_dir, "ad_performance"))


def budget_max_jump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend band with the largest jump per campaign."""
    return budget.budget_max_jump(_t(spark, base_dir, "ad_performance"))


def campaign_daily_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative campaign spend by day against an even share of the cap."""
    return enrich.campaign_daily_pacing(_t(spark, base_dir, "ad_daily"), _t(spark, base_dir, "campaigns"))


def audience_funnel_dropoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-to-step funnel rates per age band and gender."""
    return enrich.audience_funnel_dropoff(_t(spark, base_dir, "ad_performance"))


def ad_fatigue_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-through and enquiry rates by the number of days an ad has run."""
    return daily.ad_fatigue_curve(_t(spark, base_dir, "ad_daily"))


def daily_budget_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean clicks and spend of ad-days at each daily budget, per campaign."""
    return settings.daily_budget_response(_t(spark, base_dir, "ad_daily"), _t(spark, base_dir, "ad_budgets"))


def budget_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and spend of the same ads before and after their budget changed."""
    return settings.budget_change_effect(_t(spark, base_dir, "ad_daily"), _t(spark, base_dir, "ad_budgets"))


def audience_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of enquiries and sales per audience segment, after corrections."""
    return audience.segment_costs(apply_corrections(spark, base_dir))


def monthly_billing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills per campaign and month; late restatements correct later bills."""
    return billing.monthly_bills(_t(spark, base_dir, "ad_daily"))


def campaign_range_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach and spend quantiles over the last weeks, from stored day summaries."""
    return day_profiles.range_profile(stored(day_profiles.day_summaries(_t(spark, base_dir, "ad_daily")), "day-summaries"))
