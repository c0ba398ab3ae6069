"""One-sided two-sample tests between audience levels.

Per metric and level one conditional aggregation gives n, mean and sample
variance; the small table of level statistics is then paired with itself, so
all pairs and metrics cost one scan of the ads.  The p-value is a column
expression (Student-t upper tail), evaluated once per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import safe_ratio
from adlens.functions.stats import student_t_upper_tail

# Significance level of the tests.
ALPHA = 0.05
# Youngest band and the bands it is compared with.
BASE_BAND = "30-34"
OLDER_BANDS = ("35-39", "40-44", "45-49")


def level_stats(df: DataFrame, level: str, metrics: dict) -> DataFrame:
    """(metric, level, n, mean, var) of each metric expression per level."""
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), expr.alias("v")) for name, expr in metrics.items()])
    long = df.where(F.col(level).isNotNull()).select(F.col(level).alias("level"), F.explode(arr).alias("_m"))
    return long.select("level", "_m.metric", "_m.v").groupBy("metric", "level").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("var"))


def t_test_pairs(df: DataFrame, level: str = "age", metrics: dict | None = None,
                 dof_rule: str = "pooled") -> DataFrame:
    """t = (mean_a - mean_b) / sqrt(var_a/n_a + var_b/n_b) for every ordered
    pair of distinct levels, p = P(T > t).

    ``dof_rule`` 'pooled' uses n_a + n_b - 2 degrees of freedom; 'welch' uses
    the Welch-Satterthwaite value.  t and p are null when a level has fewer
    than two values or the denominator is zero.
    """
    if metrics is None:
        metrics = {"TCR": safe_ratio("Total_Conversion", "Impressions", 100.0),
                   "ACR": safe_ratio("Approved_Conversion", "Impressions", 100.0)}
    stats = level_stats(df, level, metrics)
    a = stats.alias("a")
    b = stats.alias("b")
    # Both sides hold one row per metric and level: a bounded pairing of
    # aggregates, never of rows.
    pairs = a.join(b, (F.col("a.metric") == F.col("b.metric")) & (F.col("a.level") != F.col("b.level")))
    se2 = F.col("a.var") / F.col("a.n") + F.col("b.var") / F.col("b.n")
    defined = (F.col("a.n") >= 2) & (F.col("b.n") >= 2) & (se2 > 0)
    t = F.when(defined, (F.col("a.mean") - F.col("b.mean")) / F.sqrt(se2))
    dof_pooled = (F.col("a.n") + F.col("b.n") - 2).cast("long")
    if dof_rule == "welch":
        va = F.col("a.var") / F.col("a.n")
        vb = F.col("b.var") / F.col("b.n")
        dof_test = F.when(defined, se2 * se2 / (va * va / (F.col("a.n") - 1) + vb * vb / (F.col("b.n") - 1)))
    else:
        dof_test = dof_pooled
    out = pairs.select(
        F.col("a.metric").alias("metric"), F.col("a.level").alias("level_a"), F.col("b.level").alias("level_b"),
        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"), F.col("a.mean").alias("mean_a"),
        F.col("b.mean").alias("mean_b"), t.alias("t"), dof_pooled.alias("dof"), dof_test.alias("_dof_test"))
    p = F.when(F.col("t").isNotNull(), student_t_upper_tail("t", "_dof_test"))
    return out.withColumn("p", p).select(
        "metric", "level_a", "level_b", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p",
        (F.col("p") > ALPHA).alias("not_rejected"))


def age_test_battery(df: DataFrame, base: str = BASE_BAND, others: Sequence[str] = OLDER_BANDS) -> DataFrame:
    """Is the youngest band's enquiry and sale rate higher than each older
    band's?  The rows of ``t_test_pairs`` for (base, other) with a verdict."""
    pairs = t_test_pairs(df).where((F.col("level_a") == base) & F.col("level_b").isin(*others))
    verdict = F.when(F.col("p") > ALPHA, F.lit("not rejected")).when(F.col("p").isNotNull(), F.lit("rejected"))
    return pairs.select("metric", "level_a", "level_b", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p",
                        verdict.alias("verdict"))
