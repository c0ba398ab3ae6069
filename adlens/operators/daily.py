"""The daily insights feed: validation, restatements and daily rollups.

A feed row is one report of one ad and day.  Reports of an ad-day can be
restated later; the report with the greatest ``reported_at`` is the valid
one, and rows equal in (ad_id, stat_date, reported_at) are verbatim copies.

Restatement handling shuffles the feed once, by ``ad_id``: every later step
keyed by the ad (latest report, per-ad windows, per-ad rollups) reuses that
partitioning.  Ads are many and small, so no task receives a hot key; the one
large audience group is only ever aggregated with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import (
    canonical_age,
    canonical_gender,
    nan_as_null,
    safe_ratio,
    utc_date,
    valid_age,
    valid_gender,
)
from adlens.sources.schemas import DAILY_COLUMNS, METRICS

DAY_KEY = ("ad_id", "stat_date")
REPORT_KEY = ("ad_id", "stat_date", "reported_at")
# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("missing_dimension", "missing_metric", "nan_spent", "bad_age", "bad_gender")


def rejection_reason() -> Column:
    """The first validation rule a feed row breaks, null when it passes."""
    dims = F.lit(False)
    for c in ("xyz_campaign_id", "fb_campaign_id", "age", "gender", "interest"):
        dims = dims | F.col(c).isNull()
    mets = F.lit(False)
    for c in METRICS:
        mets = mets | F.col(c).isNull()
    return (F.when(dims, F.lit("missing_dimension"))
            .when(mets, F.lit("missing_metric"))
            .when(F.isnan("Spent"), F.lit("nan_spent"))
            .when(~valid_age(canonical_age("age")), F.lit("bad_age"))
            .when(~valid_gender(canonical_gender("gender")), F.lit("bad_gender")))


def quarantine_rows(daily: DataFrame) -> DataFrame:
    """Stored rows failing validation with their first reason (repeats kept)."""
    return (daily.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
            .select("ad_id", "stat_date", "reported_at", "source_file", "reason"))


def clean_daily(daily: DataFrame) -> DataFrame:
    """Accepted rows, audience text normalised, verbatim repeats removed.

    Removing repeats sorts whole rows, so they are dealt out by report first: a
    task then sorts its share of the feed, not all that a large file holds.
    """
    ok = daily.where(rejection_reason().isNull()).withColumns(
        {"age": canonical_age("age"), "gender": canonical_gender("gender")})
    return ok.select(*DAILY_COLUMNS).repartition(*REPORT_KEY).dropDuplicates(list(REPORT_KEY))


def distinct_reports(daily: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (ad_id, stat_date, reported_at), with the report key and
    ``columns`` (every column when None).

    The feed repeats a report only verbatim (rows equal in the report key are
    equal in every column), so dropping exact repeats of the kept columns
    leaves one row per report.  That is a hash aggregation without buffers:
    copies collapse inside each input partition before the shuffle, nothing
    is sorted, and the shuffle hashes the whole row, so one busy ad is spread
    over its days and reports rather than sent to a single task.
    """
    kept = [c for c in DAILY_COLUMNS if c in REPORT_KEY or columns is None or c in columns]
    return daily.select(*kept).distinct()


def latest_reports(daily: DataFrame, with_count: bool = True,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The latest report of every ad-day, plus the number of distinct reports.

    Verbatim repeats are dropped, then the reports of each ad-day are
    combined; both aggregations combine inside input partitions before they
    shuffle.  The latest report is the maximum of a struct led by
    reported_at, so the choice is deterministic.

    ``columns`` names the report columns a caller needs besides the day key
    and reported_at (all when None).  The struct holds only those, so the
    scan reads only those: the optimizer cannot prune fields of a struct
    built inside an aggregation.
    """
    others = [c for c in DAILY_COLUMNS if c not in DAY_KEY and c != "reported_at"
              and (columns is None or c in columns)]
    per_report = distinct_reports(daily, others)
    agg = [F.max(F.struct("reported_at", *others)).alias("_r")]
    if with_count:
        agg.append(F.count(F.lit(1)).alias("reports"))
    latest = per_report.groupBy(*DAY_KEY).agg(*agg)
    kept = [c for c in DAILY_COLUMNS if c in DAY_KEY or c == "reported_at" or c in others]
    cols = [F.col(c) if c in DAY_KEY else F.col(f"_r.{c}") for c in kept]
    if with_count:
        cols.append(F.col("reports"))
    return latest.select(*cols)


def daily_to_lifetime(daily: DataFrame) -> DataFrame:
    """Lifetime results per ad rolled up from the latest daily reports."""
    latest = latest_reports(daily, with_count=False, columns=METRICS)
    return latest.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("stat_date").alias("first_date"),
        F.max("stat_date").alias("last_date"),
        *[F.sum(nan_as_null(m) if m == "Spent" else F.col(m)).alias(m) for m in METRICS],
    )


def restatement_deltas(daily: DataFrame) -> DataFrame:
    """First and latest report of every restated ad-day and the metric changes."""
    reports = distinct_reports(daily, METRICS)
    vals = [(nan_as_null(m) if m == "Spent" else F.col(m)).alias(m) for m in METRICS]
    s = F.struct(F.col("reported_at"), *vals)
    agg = reports.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("reports"), F.min(s).alias("_f"),
                                        F.max(s).alias("_l"))
    names = ("d_impressions", "d_clicks", "d_spent", "d_total", "d_approved")
    return agg.where(F.col("reports") >= 2).select(
        *DAY_KEY, "reports", F.col("_f.reported_at").alias("first_reported_at"),
        F.col("_l.reported_at").alias("latest_reported_at"),
        *[(F.col(f"_l.{m}") - F.col(f"_f.{m}")).alias(n) for m, n in zip(METRICS, names)])


def late_arrivals(daily: DataFrame) -> DataFrame:
    """Rows per delay in days (UTC report date minus stat date), split into
    first reports and restatements.

    No window: every distinct report counts at its delay, and an ad-day's
    first report is the one at its least reported_at, so first reports per
    delay come from the per-ad-day minimum; restatements are the other
    reports with a report time.  Both are aggregations that combine inside
    input partitions before they shuffle, and both read the same shuffle of
    distinct reports.  Reports without a report time count in ``rows`` only.
    """
    reports = distinct_reports(daily, ())

    def delay(ts: str) -> Column:
        return F.datediff(utc_date(ts), F.col("stat_date")).cast("int").alias("delay_days")

    per_delay = reports.groupBy(delay("reported_at")).agg(F.count(F.lit(1)).alias("rows"),
                                                         F.count("reported_at").alias("_timed"))
    firsts = (reports.groupBy(*DAY_KEY).agg(F.min("reported_at").alias("_first"))
              .where(F.col("_first").isNotNull())
              .groupBy(delay("_first")).agg(F.count(F.lit(1)).alias("first_reports")))
    a, f = per_delay.alias("a"), firsts.alias("f")
    j = a.join(f, F.col("a.delay_days").eqNullSafe(F.col("f.delay_days")), "left")
    first = F.coalesce(F.col("f.first_reports"), F.lit(0)).cast("long")
    return j.select(F.col("a.delay_days").alias("delay_days"), first.alias("first_reports"),
                    (F.col("a._timed") - first).cast("long").alias("restatements"),
                    F.col("a.rows").cast("long").alias("rows"))


def funnel_totals(rows: DataFrame, keys: list[str], count_ads: Column | None = None) -> DataFrame:
    """Sums of the five metrics (null and NaN ignored, 0 when none) with
    CTR, CPC and TCR on the sums, per group of ``keys``."""
    ads = count_ads if count_ads is not None else F.count(F.lit(1))
    agg = rows.groupBy(*keys).agg(
        ads.alias("ads"),
        *[F.coalesce(F.sum(nan_as_null(m) if m == "Spent" else F.col(m)),
                     F.lit(0.0 if m == "Spent" else 0)).alias(m) for m in METRICS])
    return agg.select(*keys, "ads", *[F.col(m).cast("double" if m == "Spent" else "long").alias(m) for m in METRICS],
                      safe_ratio("Clicks", "Impressions", 100.0).alias("CTR"),
                      safe_ratio("Spent", "Clicks").alias("CPC"),
                      safe_ratio("Total_Conversion", "Impressions", 100.0).alias("TCR"))


def daily_funnel_trend(daily: DataFrame) -> DataFrame:
    """Daily totals and rates per campaign from the latest reports.

    Latest rows are unique per (ad, day), so the ads of a campaign-day are
    counted without a distinct aggregation.
    """
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", *METRICS))
    return funnel_totals(latest, ["xyz_campaign_id", "stat_date"])


def rolling_7day_rates(trend: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums and rates per campaign over a daily trend.

    A range frame on the day number: missing days add nothing.  The window is
    partitioned by campaign over its days, so a partition holds at most one
    row per calendar day whatever the data volume.
    """
    day = F.unix_date("stat_date")
    w = Window.partitionBy("xyz_campaign_id").orderBy(day).rangeBetween(-(days - 1), 0)
    sums = trend.select(
        "xyz_campaign_id", "stat_date",
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
        *[F.sum(m).over(w).alias(m) for m in ("Impressions", "Clicks", "Spent", "Total_Conversion")])
    return sums.select("*", safe_ratio("Clicks", "Impressions", 100.0).alias("CTR"),
                       safe_ratio("Spent", "Clicks").alias("CPC"),
                       safe_ratio("Total_Conversion", "Impressions", 100.0).alias("TCR"))


def daily_click_change(daily: DataFrame) -> DataFrame:
    """Clicks minus the ad's previous reported day's clicks (0 when undefined).

    The per-ad window holds one row per reported day of the ad, so its size
    is bounded by the calendar, not by the data volume.
    """
    latest = latest_reports(daily, with_count=False, columns=("Clicks",))
    prev = F.lag("Clicks").over(Window.partitionBy("ad_id").orderBy("stat_date"))
    return latest.select("ad_id", "stat_date", "Clicks",
                         F.coalesce(F.col("Clicks") - prev, F.lit(0)).cast("long").alias("diff"))


# Sketch size for approximate distinct counts: 2^14 registers, about 0.8 %
# relative standard error; small sets are held exactly in list mode.
HLL_LG_K = 14


def approx_distinct_ads(daily: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct ads and audience groups per campaign and day.

    HyperLogLog sketches merge map-side, so memory per group is bounded and a
    hot group costs no more than any other.
    """
    def est(c: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("long")

    return daily.groupBy("xyz_campaign_id", "stat_date").agg(est("ad_id").alias("ads"),
                                                             est("fb_campaign_id").alias("audiences"))


QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.95, 0.99)


def approx_spend_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate spend quantiles per campaign from the latest reports.

    Sketch-based percentiles: each value returned is a member of the group
    with rank error at most n/accuracy.
    """
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", "Spent"))
    vals = latest.select("xyz_campaign_id", nan_as_null("Spent").alias("v")).where(F.col("v").isNotNull())
    agg = vals.groupBy("xyz_campaign_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.percentile_approx("v", list(QUANTILE_PROBS), accuracy).alias("_q"))
    names = ("q25", "q50", "q75", "q95", "q99")
    return agg.select("xyz_campaign_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hot_audience_daily_rates(daily: DataFrame) -> DataFrame:
    """Daily rates per audience group, age and gender from the latest reports.

    Hash aggregation with map-side combining: a group holding a tenth of all
    rows is reduced in every task before the shuffle.
    """
    latest = latest_reports(daily, with_count=False, columns=(
        "fb_campaign_id", "age", "gender", "Impressions", "Clicks", "Total_Conversion"))
    keys = ["fb_campaign_id", "age", "gender", "stat_date"]
    agg = latest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ads"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in ("Impressions", "Clicks", "Total_Conversion")])
    return agg.select("*", safe_ratio("Clicks", "Impressions", 100.0).alias("CTR"),
                      safe_ratio("Total_Conversion", "Impressions", 100.0).alias("TCR"))


def top_ad_days_by_spend(daily: DataFrame, n: int = 20) -> DataFrame:
    """The n largest-spend valid ad-days per campaign.

    The rank filter is planned with a partial per-task limit before the
    shuffle, so the campaign holding a third of all ads sends at most n rows
    per task to the final ranking.
    """
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", "Spent", "Clicks"))
    vals = latest.select("xyz_campaign_id", "ad_id", "stat_date", nan_as_null("Spent").alias("Spent"),
                         "Clicks").where(F.col("Spent").isNotNull())
    w = Window.partitionBy("xyz_campaign_id").orderBy(F.col("Spent").desc(), F.col("ad_id").asc(),
                                                      F.col("stat_date").asc())
    ranked = vals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("xyz_campaign_id", F.col("rank").cast("int"), "ad_id", "stat_date", "Spent", "Clicks")


def campaign_spend(daily: DataFrame) -> DataFrame:
    """Spend and active days per campaign from the latest reports.

    Two-stage aggregation (campaign-day, then campaign) instead of a distinct
    count, each stage combined map-side.
    """
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", "Spent"))
    per_day = latest.groupBy("xyz_campaign_id", "stat_date").agg(F.sum(nan_as_null("Spent")).alias("_s"))
    return per_day.groupBy("xyz_campaign_id").agg(F.coalesce(F.sum("_s"), F.lit(0.0)).alias("spent"),
                                                  F.count(F.lit(1)).alias("active_days"))


def ad_fatigue_curve(daily: DataFrame) -> DataFrame:
    """Click-through and enquiry rates per campaign and number of days since the
    ad's first day in the feed, with click-through relative to the first day.

    An ad's first day comes from its stat dates alone, so a restatement moves no
    report to another day.  Valid reports with more clicks than impressions are
    left out of the rates.
    """
    metrics = ("Impressions", "Clicks", "Total_Conversion")
    latest = latest_reports(daily, with_count=False, columns=("xyz_campaign_id", *metrics))
    first = F.min("stat_date").over(Window.partitionBy("ad_id"))  # a row per day of the ad
    aged = latest.withColumn("day", F.datediff("stat_date", first)).where(F.coalesce(F.col("Clicks") <= F.col("Impressions"), F.lit(True)))
    totals = aged.groupBy("xyz_campaign_id", "day").agg(
        F.count("*").alias("ads"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in metrics))
    rates = totals.select("*", safe_ratio("Clicks", "Impressions", 100.0).alias("CTR"),
                          safe_ratio("Total_Conversion", "Impressions", 100.0).alias("TCR"))
    start = F.max(F.when(F.col("day") == 0, F.col("CTR"))).over(Window.partitionBy("xyz_campaign_id"))
    return rates.withColumn("ctr_vs_start", safe_ratio("CTR", start))
