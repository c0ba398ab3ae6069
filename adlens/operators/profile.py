"""Exploratory profiles of the lifetime export: distinct values, frequencies,
factor aggregates, summaries, moments.

Several factors are profiled in one pass: each row is exploded into one
(factor, level) entry per factor and aggregated once, instead of one query per
factor.  Levels are written as text so that all factors share one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import as_text, nan_as_null
from adlens.functions.stats import linear_quantiles
from adlens.sources.schemas import FACTORS, METRICS

# Factor pairs of the two-factor profiles.
FACTOR_PAIRS = (
    ("xyz_campaign_id", "age"),
    ("xyz_campaign_id", "gender"),
    ("xyz_campaign_id", "interest"),
    ("age", "gender"),
)
# Audience and campaign columns whose distinct values are counted.
DISTINCT_FEATURES = ("xyz_campaign_id", "fb_campaign_id", "age", "gender", "interest")
# Numeric columns of the export profiled by the summary.
NUMERIC_COLUMNS = ("ad_id", "xyz_campaign_id", "fb_campaign_id", "interest", *METRICS)


def _by_factor(df: DataFrame, factors: Sequence[str], extra: Sequence[Column],
               name: str = "factor", level: str = "level") -> DataFrame:
    entries = F.array(*[F.struct(F.lit(f).alias(name), as_text(f).alias(level)) for f in factors])
    return df.select(F.explode(entries).alias("_f"), *extra).select(f"_f.{name}", f"_f.{level}", *[
        c for c in df.select(*extra).columns])


def count_distinct_features(df: DataFrame, features: Sequence[str] = DISTINCT_FEATURES) -> DataFrame:
    """Distinct non-null values of each feature (text compared exactly)."""
    long = _by_factor(df, features, [], "feature", "value").where(F.col("value").isNotNull())
    pairs = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    counted = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(counted, "feature", "left").select(
        "feature", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def distinct_values(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Distinct stored values per factor as text, null included."""
    return _by_factor(df, factors, [], "feature", "value").distinct()


def frequency_table(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Rows per stored value of each factor (null is a value)."""
    return (_by_factor(df, factors, [], "feature", "value")
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))


def by_factor(df: DataFrame, agg: str = "avg", factors: Sequence[str] = FACTORS,
              metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per factor and level, ``agg`` (count of non-missing, avg, sum, min, max,
    stddev) of each metric; NaN counts as missing."""
    fn = {"count": F.count, "avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max,
          "stddev": F.stddev_samp}[agg]
    long = _by_factor(df, factors, [nan_as_null(m).alias(m) if m == "Spent" else F.col(m) for m in metrics])
    out = long.groupBy("factor", "level").agg(*[fn(m).alias(m) for m in metrics])
    if agg == "count":
        return out.select("factor", "level", *[F.col(m).cast("long").alias(m) for m in metrics])
    if agg == "avg":
        return out.select("factor", "level", *[F.col(m).cast("double").alias(m) for m in metrics])
    return out


def by_two_factors_avg(df: DataFrame, pairs: Sequence[tuple[str, str]] = FACTOR_PAIRS,
                       metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean of each metric per pair of factor levels, all pairs in one pass."""
    entries = F.array(*[F.struct(F.lit(a).alias("factor_1"), as_text(a).alias("level_1"),
                                 F.lit(b).alias("factor_2"), as_text(b).alias("level_2"))
                        for a, b in pairs])
    long = df.select(F.explode(entries).alias("_p"), *[nan_as_null(m).alias(m) for m in metrics])
    return (long.select("_p.*", *metrics)
            .groupBy("factor_1", "level_1", "factor_2", "level_2")
            .agg(*[F.avg(m).alias(m) for m in metrics]))


def factor_sweep(df: DataFrame, factors: Sequence[str] = FACTORS,
                 pairs: Sequence[tuple[str, str]] = FACTOR_PAIRS,
                 metrics: Sequence[str] = METRICS) -> DataFrame:
    """All single-factor and factor-pair profiles in one long table.

    One aggregation over all groupings (rows, count and sum per metric), then
    the small result is unpivoted into one row per metric.
    """
    entries = [F.struct(F.lit(f).alias("grouping"), as_text(f).alias("level_1"),
                        F.lit(None).cast("string").alias("level_2")) for f in factors]
    entries += [F.struct(F.lit(f"{a}+{b}").alias("grouping"), as_text(a).alias("level_1"),
                         as_text(b).alias("level_2")) for a, b in pairs]
    long = df.select(F.explode(F.array(*entries)).alias("_g"),
                     *[nan_as_null(m).alias(m) for m in metrics]).select("_g.*", *metrics)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(metrics):
        aggs += [F.count(m).alias(f"_n{i}"), F.sum(F.col(m).cast("double")).alias(f"_t{i}")]
    wide = long.groupBy("grouping", "level_1", "level_2").agg(*aggs)
    per_metric = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_n{i}").alias("n"),
                                    F.col(f"_t{i}").alias("total")) for i, m in enumerate(metrics)])
    out = wide.select("grouping", "level_1", "level_2", "rows", F.explode(per_metric).alias("_m"))
    return out.select("grouping", "level_1", "level_2", "_m.metric", "rows", "_m.n", "_m.total",
                      F.try_divide(F.col("_m.total"), F.col("_m.n").cast("double")).alias("mean"))


def unpivot_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                    value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., name, value as double) per column, NaN as null."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), nan_as_null(c).alias(value)) for c in columns])
    return df.select(*keep, F.explode(arr).alias("_u")).select(*keep, f"_u.{name}", f"_u.{value}")


def summary_profile(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """n, mean, sample stddev, min, exact linear quartiles and max per column."""
    long = unpivot_columns(df, columns)
    moments = long.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = linear_quantiles(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _o int")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "stddev",
                      "min", "p25", "p50", "p75", "max")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean and sample variance of each column (NaN as null), one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_as_null(c)
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.var_samp(v).alias(f"_v{i}")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
                             F.col(f"_m{i}").alias("mean"), F.col(f"_v{i}").alias("variance"))
                    for i, c in enumerate(columns)])
    return wide.select(F.explode(arr).alias("_x")).select("_x.*")
