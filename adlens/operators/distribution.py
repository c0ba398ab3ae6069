"""The numbers behind the charts: correlations, box plots, histograms, pair
grids and smoothed densities, all computed on the cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.functions.stats import bin_index, linear_quantiles, null_safe_join_condition
from adlens.operators.profile import unpivot_columns
from adlens.session import stored


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair, one aggregate pass.

    Each pair uses the rows where both values are present (NaN as null).  r
    is the sample covariance over the product of the sample deviations, null
    when fewer than two rows remain or a deviation is zero; the
    diagonal is exactly 1 where defined and the matrix is symmetric.
    """
    vals = {c: nan_as_null(c) for c in columns}
    aggs = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        x, y = vals[columns[i]], vals[columns[j]]
        both = x.isNotNull() & y.isNotNull()
        aggs.append(F.count_if(both).alias(f"_n{i}_{j}"))
        if i == j:
            aggs.append(F.stddev_samp(x).alias(f"_r{i}_{j}"))
        else:
            # r = cov / (s_x s_y) over the rows where both are present; a zero
            # deviation gives null instead of a division error.
            xb, yb = F.when(both, x), F.when(both, y)
            aggs.append(F.try_divide(F.covar_samp(xb, yb), F.stddev_samp(xb) * F.stddev_samp(yb))
                        .alias(f"_r{i}_{j}"))
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n = F.col(f"_n{i}_{j}")
        raw = F.col(f"_r{i}_{j}")
        if i == j:
            r = F.when((n >= 2) & (raw > 0), F.lit(1.0))
        else:
            # least/greatest skip nulls, so the clamp applies to defined values only.
            r = F.when((n >= 2) & raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
        entries.append(F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), n.alias("n"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("x"), F.lit(columns[i]).alias("y"), n.alias("n"),
                                    r.alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("_c")).select("_c.*")


def _fences(long: DataFrame, key: str) -> DataFrame:
    q = linear_quantiles(long, [key], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(key, "n", "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))


def box_stats(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier count per metric (NaN excluded)."""
    long = unpivot_columns(df, metrics, "metric").where(F.col("value").isNotNull())
    fences = _fences(long, "metric")
    # One row per metric: a bounded broadcast.
    joined = long.join(F.broadcast(fences.select("metric", "_lf", "_uf")), "metric")
    inside = (F.col("value") >= F.col("_lf")) & (F.col("value") <= F.col("_uf"))
    w = joined.groupBy("metric").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    names = df.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    out = names.join(fences, "metric", "left").join(w, "metric", "left")
    return out.select("metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "iqr",
                      "lower_whisker", "upper_whisker",
                      F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def iqr_outliers(df: DataFrame, metrics: Sequence[str], id_col: str = "ad_id") -> DataFrame:
    """Rows strictly outside the box-plot fences of each metric."""
    long = unpivot_columns(df, metrics, "metric", keep=[id_col]).where(F.col("value").isNotNull())
    fences = _fences(long, "metric").select("metric", "_lf", "_uf")
    joined = long.join(F.broadcast(fences), "metric")
    return (joined.where((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf")))
            .select("metric", id_col, "value"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of a column with counts and densities.

    Bounds and count are scalar subqueries; empty bins are included by a
    left join from the bin list; a constant column gives one bin of width 0.
    """
    v = nan_as_null(column)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"))).scalar()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    width = (hi - lo) / F.lit(float(bins))
    counted = vals.select(bin_index(F.col("v"), lo, width, bins).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where((n > 0) & ((hi > lo) | (F.col("bin") == 0)))
    out = grid.join(counted, "bin", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    b = F.col("bin").cast("double")
    flat = hi == lo
    return out.select(
        "bin",
        F.when(flat, lo).otherwise(lo + b * width).alias("lo"),
        F.when(flat, hi).otherwise(lo + (b + 1) * width).alias("hi"),
        rows.alias("rows"),
        F.when(~flat, rows / (n * width)).alias("density"),
    )


def pair_bins(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D bin counts for every unordered pair of columns (list order).

    Per pair, each column is binned between its own min and max over the rows
    where both values are present.  One aggregate pass finds all the bounds,
    one exploded aggregation counts all the cells.
    """
    vals = {c: nan_as_null(c) for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        aggs += [F.min(F.when(both, vals[a])).alias(f"_xl{k}"), F.max(F.when(both, vals[a])).alias(f"_xh{k}"),
                 F.min(F.when(both, vals[b])).alias(f"_yl{k}"), F.max(F.when(both, vals[b])).alias(f"_yh{k}")]
    # One aggregate row of bounds (four numbers per pair) is fetched and the
    # values are inlined as literals in the binning pass.
    row = df.agg(*aggs).first()
    b = {name: F.lit(row[name]).cast("double") for name in row.asDict()}
    cells = []
    for k, (x, y) in enumerate(pairs):
        both = vals[x].isNotNull() & vals[y].isNotNull()
        xw = (b[f"_xh{k}"] - b[f"_xl{k}"]) / F.lit(float(bins))
        yw = (b[f"_yh{k}"] - b[f"_yl{k}"]) / F.lit(float(bins))
        cells.append(F.when(both, F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"),
            bin_index(vals[x], b[f"_xl{k}"], xw, bins).alias("x_bin"),
            bin_index(vals[y], b[f"_yl{k}"], yw, bins).alias("y_bin"))))
    long = df.select(F.explode(F.array_compact(F.array(*cells))).alias("_c")).select("_c.*")
    return long.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"))


# KDE settings: grid points per series and bin width as a share of the bandwidth.
KDE_POINTS = 200
KDE_BIN_SHARE = 1.0 / 20.0
# Bandwidths around a bin centre within which its kernel term is evaluated.
KDE_REACH = 8.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def gaussian_kde(long: DataFrame, series: Sequence[str], value: str = "value",
                 points: int = KDE_POINTS, bin_share: float = KDE_BIN_SHARE) -> DataFrame:
    """Gaussian kernel density of every series on an even grid.

    Bandwidth h = s * n^(-1/5) (sample deviation s); grid from min - 3h to
    max + 3h.  Values are first reduced per series to bins of width h/20
    holding count, sum and sum of squares of the offsets from the bin centre;
    a second-order Taylor expansion of the kernel around each bin centre then
    gives the density from the bins alone, with an error below 1e-5 of 1/h.
    A bin feeds only the grid points within ``KDE_REACH`` bandwidths of its
    centre (the kernel is below 1e-14 of its peak beyond), so work is rows
    (one pass) plus non-empty bins x nearby points, never rows x grid
    points; points no bin reaches get density 0.  Series keys may be null
    (an overall series) and are matched null-safely.  Series with n < 2 or
    s = 0 give no rows.  ``n`` stands on every row of its series.
    """
    keys = list(series)
    v = F.col(value)
    stats = long.groupBy(*keys).agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"),
                                    F.min(v).alias("lo"), F.max(v).alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    # One row per series.  Factor levels come from the data, so no broadcast is
    # forced: stored, the statistics have a size that Spark can judge by, and
    # the values need no shuffle by their unevenly filled series.
    stats = stored(stats, "densities")
    lv, st = long.where(v.isNotNull()).alias("lv"), stats.alias("st")
    joined = lv.join(st, null_safe_join_condition(lv, st, keys)).select(
        *[F.col(f"lv.{k}").alias(k) for k in keys], F.col(f"lv.{value}").alias(value),
        *[F.col(f"st.{c}") for c in ("n", "h", "lo", "hi")])
    w = F.col("h") * F.lit(bin_share)
    bin_no = F.floor((v - F.col("lo")) / w)
    centre = F.col("lo") + (bin_no + 0.5) * w
    binned = joined.select(*keys, "n", "h", "lo", "hi", bin_no.alias("_b"), (v - centre).alias("_d"),
                           centre.alias("_c"))
    bins = binned.groupBy(*keys, "n", "h", "lo", "hi", "_b").agg(
        F.first("_c").alias("_c"), F.count(F.lit(1)).alias("_k"),
        F.sum("_d").alias("_s1"), F.sum(F.col("_d") * F.col("_d")).alias("_s2"))
    start = F.col("lo") - 3.0 * F.col("h")
    step = ((F.col("hi") + 3.0 * F.col("h")) - start) / F.lit(float(points - 1))
    reach = F.lit(KDE_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("_c") - reach - start) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("_c") + reach - start) / step).cast("int"))
    near = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    grid = bins.select("*", F.explode(near).alias("point"))
    x = start + F.col("point").cast("double") * step
    z = (x - F.col("_c")) / F.col("h")
    phi = F.exp(-0.5 * z * z) * F.lit(_INV_SQRT_2PI)
    contrib = phi * (F.col("_k") + z * F.col("_s1") / F.col("h")
                     + (z * z - 1.0) * F.col("_s2") / (2.0 * F.col("h") * F.col("h")))
    sums = grid.groupBy(*keys, "point").agg(F.sum(contrib).alias("_sum")).alias("sm")
    full = stats.select(*keys, "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).alias("fg")
    cond = null_safe_join_condition(full, sums, keys) & (F.col("fg.point") == F.col("sm.point"))
    out = full.join(sums, cond, "left").select(
        *[F.col(f"fg.{k}").alias(k) for k in keys], F.col("fg.point").alias("point"), "n", "h", "lo", "hi", "_sum")
    return out.select(*keys, F.col("point").cast("int"), "n", x.alias("x"),
                      (F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"))
