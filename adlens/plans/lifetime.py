"""Queries over the lifetime export (``ad_performance``): quality checks,
profiles, ratios, distributions and tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import RATIOS
from adlens.operators import distribution, features, hypothesis, profile, quality, surface
from adlens.sources.schemas import METRICS
from adlens.sources.tables import read_table

# Reference segment of the segment filter: campaign, age band, gender, interest.
DEFAULT_SEGMENT = (916, "30-34", "M", 15)


def _ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_performance")


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of the lifetime export."""
    return quality.row_count(_ads(spark, base_dir))


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the lifetime export with their declared types."""
    return quality.schema_profile(_ads(spark, base_dir))


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column (NaN counts for Spent only)."""
    return quality.missing_counts(_ads(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verbatim repeated rows of the lifetime export."""
    return quality.duplicate_rows(_ads(spark, base_dir))


def repeated_audience_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose platform audience id occurs more than once."""
    return quality.repeated_key_rows(_ads(spark, base_dir))


def audience_dependency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do ads sharing an audience id share campaign, age, gender, interest?"""
    return quality.dependency_check(_ads(spark, base_dir))


def top_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty largest values of each funnel metric."""
    return quality.top_outliers(_ads(spark, base_dir))


def zero_spend_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads with funnel activity but zero spend."""
    return quality.zero_spend_rules(_ads(spark, base_dir))


def funnel_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaches of approved <= enquiries <= clicks <= impressions, pair by pair."""
    return quality.funnel_rules(_ads(spark, base_dir))


def funnel_violation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with more clicks than impressions or more sales than enquiries."""
    return quality.funnel_violation_rows(_ads(spark, base_dir))


def sanity_check_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data-quality check of the lifetime export in one report."""
    return quality.sanity_report(_ads(spark, base_dir))


def project_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifier and the five funnel metrics of every row."""
    return quality.project_metrics(_ads(spark, base_dir))


def segment_filter(spark: SparkSession, base_dir: str, segment=DEFAULT_SEGMENT) -> DataFrame:
    """Rows of one audience segment (campaign, age, gender, interest)."""
    return quality.segment_rows(_ads(spark, base_dir), *segment)


def count_distinct_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each audience and campaign column."""
    return profile.count_distinct_features(_ads(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored values of each factor."""
    return profile.distinct_values(_ads(spark, base_dir))


def frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of each factor."""
    return profile.frequency_table(_ads(spark, base_dir))


def by_factor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-missing metric values per factor level."""
    return profile.by_factor(_ads(spark, base_dir), "count")


def by_factor_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each metric per factor level."""
    return profile.by_factor(_ads(spark, base_dir), "avg")


def by_two_factors_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each metric per pair of factor levels."""
    return profile.by_two_factors_avg(_ads(spark, base_dir))


def factor_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """All single-factor and factor-pair profiles in one long table."""
    return profile.factor_sweep(_ads(spark, base_dir))


def summary_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of numeric columns."""
    return profile.summary_profile(_ads(spark, base_dir))


def moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample variance and count of each metric and ratio."""
    return profile.moments(features.with_ratios(_ads(spark, base_dir)), [*METRICS, *RATIOS])


def corr_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the five funnel metrics."""
    return distribution.correlation_matrix(_ads(spark, base_dir), METRICS)


def corr_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the five ratios."""
    return distribution.correlation_matrix(features.with_ratios(_ads(spark, base_dir)), RATIOS)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of each funnel metric."""
    return distribution.box_stats(_ads(spark, base_dir), METRICS)


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows outside the box-plot fences of each funnel metric."""
    return distribution.iqr_outliers(_ads(spark, base_dir), METRICS)


def spent_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty-bin histogram of spend with densities."""
    return distribution.histogram(_ads(spark, base_dir), "Spent", 50)


def pair_bins_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D bin counts for every pair of funnel metrics."""
    return distribution.pair_bins(_ads(spark, base_dir), METRICS)


def pair_bins_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D bin counts for every pair of ratios."""
    return distribution.pair_bins(features.with_ratios(_ads(spark, base_dir)), RATIOS)


def ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five ratios of every ad row."""
    return features.ratio_features(_ads(spark, base_dir))


def ar_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval rate of the ads that have one."""
    return features.ar_present(_ads(spark, base_dir))


def rates_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean enquiry and sale rate per campaign."""
    return features.campaign_rates(_ads(spark, base_dir))


def rates_by_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean enquiry and sale rate per age, gender and interest level."""
    return features.rates_by_factor(_ads(spark, base_dir))


def audience_ratio_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the five ratios per audience setting."""
    return features.audience_ratio_rollup(_ads(spark, base_dir))


def ratio_by_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean and range of each ratio per interest code."""
    return features.ratio_by_interest(_ads(spark, base_dir))


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and gender labels coded by descending frequency."""
    return features.string_index(_ads(spark, base_dir))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPC and CTR scaled by their sample deviation, for clustering."""
    return features.scaled_cpc_ctr(_ads(spark, base_dir)).select("ad_id", "cpc_scaled", "ctr_scaled")


def hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test split of the ads."""
    return features.hash_split(_ads(spark, base_dir)).select("ad_id", "split")


def t_test_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided tests of enquiry and sale rates for every pair of age bands."""
    return hypothesis.t_test_pairs(_ads(spark, base_dir))


def age_test_battery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Youngest band against each older band, with a verdict."""
    return hypothesis.age_test_battery(_ads(spark, base_dir))


# Factors whose levels get their own density curves.
KDE_FACTORS = ("xyz_campaign_id", "gender", "age")
# Metrics in the order in which they are paired.
PAIRED_METRICS = ("Spent", "Impressions", "Clicks", "Total_Conversion", "Approved_Conversion")


def _ratio_values(rows: DataFrame, series: Column) -> DataFrame:
    """``rows`` with ratios as (ratio, value) for each entry of ``series``."""
    values = F.array(*(F.struct(F.lit(x).alias("ratio"), F.col(x).alias("value")) for x in RATIOS))
    long = rows.select(F.inline(series), *RATIOS).select("*", F.inline(values)).drop(*RATIOS)
    return long.where("value IS NOT NULL")


def kde_by_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density of each ratio, overall and per campaign, gender and age."""
    series = [F.struct(F.lit("all").alias("factor"), F.lit(None).cast("string").alias("level"))]
    series += [F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in KDE_FACTORS]
    long = _ratio_values(features.with_ratios(_ads(spark, base_dir)), F.array(*series)).where("factor = 'all' OR level IS NOT NULL")
    return distribution.gaussian_kde(long, ["ratio", "factor", "level"]).drop("n")


def kde_by_factor_null_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density of each ratio over ads without campaign, gender or age."""
    missing = F.array_compact(F.array(*(F.when(F.col(f).isNull(), F.struct(F.lit(f).alias("factor"))) for f in KDE_FACTORS)))
    return distribution.gaussian_kde(_ratio_values(features.with_ratios(_ads(spark, base_dir)), missing), ["ratio", "factor"])


def pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density of every pair of funnel metrics and of ratios."""
    ads = features.with_ratios(_ads(spark, base_dir))
    return surface.pair_density(ads, PAIRED_METRICS).unionByName(surface.pair_density(ads, RATIOS))


def funnel_fact_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime-shaped funnel table from the shared event stream."""
    from adlens.operators.fact import funnel_fact_from_events as build

    return build(read_table(spark, base_dir, "events"), read_table(spark, base_dir, "customer"),
                 read_table(spark, base_dir, "nation"))


def eda_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory profile in one long table, each row (section, subject,
    level, metric, value).

    ============== ===================== ===================== =====================
    section        subject               level                 metric
    ============== ===================== ===================== =====================
    distinct       factor
    frequency      factor                its value             rows
    factor_mean    factor                its value             funnel metric
    pair_mean      factor+factor         value+value           funnel metric
    correlation    column                                      column
    summary        column                                      mean, quartile ...
    box            funnel metric                               quartile, whisker ...
    histogram      Spent                 bin                   lo, hi, rows, density
    density        ratio, factor, value  point                 x, density
    pair_bins      column+column         bin+bin               rows
    ============== ===================== ===================== =====================

    A missing value reads ``(none)``; the last four are what the charts show.
    """
    ads = _ads(spark, base_dir)
    rated = features.with_ratios(ads)

    def section(name: str, frame: DataFrame, subject: list[str], level: list[str], metrics: list[str]) -> DataFrame:
        text = lambda columns: F.concat_ws("+", *(F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in columns)) if columns else F.lit(None).cast("string")
        values = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
        return frame.select(F.lit(name).alias("section"), text(subject).alias("subject"), text(level).alias("level"), F.inline(values))

    def correlation(frame: DataFrame) -> DataFrame:
        return frame.select(F.lit("correlation").alias("section"), F.col("x").alias("subject"), F.lit(None).cast("string").alias("level"),
                            F.col("y").alias("metric"), F.col("r").alias("value"))

    bins = distribution.pair_bins(ads, METRICS).unionByName(distribution.pair_bins(rated, RATIOS))
    return reduce(DataFrame.unionByName, [
        section("distinct", profile.count_distinct_features(ads), ["feature"], [], ["distinct_values"]),
        section("frequency", profile.frequency_table(ads), ["feature"], ["value"], ["rows"]),
        section("factor_mean", profile.by_factor(ads, "avg"), ["factor"], ["level"], list(METRICS)),
        section("pair_mean", profile.by_two_factors_avg(ads), ["factor_1", "factor_2"], ["level_1", "level_2"], list(METRICS)),
        correlation(distribution.correlation_matrix(ads, METRICS)),
        correlation(distribution.correlation_matrix(rated, RATIOS)),
        section("summary", profile.summary_profile(ads), ["column_name"], [], ["n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]),
        section("box", distribution.box_stats(ads, METRICS), ["metric"], [],
                ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        section("histogram", distribution.histogram(ads, "Spent", 50).withColumn("column", F.lit("Spent")), ["column"], ["bin"],
                ["lo", "hi", "rows", "density"]),
        section("density", kde_by_factor(spark, base_dir), ["ratio", "factor", "level"], ["point"], ["x", "density"]),
        section("pair_bins", bins, ["x", "y"], ["x_bin", "y_bin"], ["rows"]),
    ])
