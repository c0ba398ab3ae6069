"""Segmentation of ads by cost and click-through, and by approval rate.

Features are divided by their sample deviation (no centring), k-means runs
in MLlib from a fixed seed on a fixed layout, and clusters are renumbered by
ascending first centre coordinate.  Assignment to centres, silhouette and
profiles are plain DataFrame expressions over per-cluster aggregates, so
each costs one or two passes whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.stats import bin_index
from adlens.operators.distribution import gaussian_kde
from adlens.operators.features import with_ratios
from adlens.session import shared_dir, shuffle_partitions

SEED = 7
MAX_ITER = 10_000  # a fit that needs more passes fails instead of returning centres that still move
STILL = 1e-12  # relative change of a coordinate that is only rounding
HIST_BINS = 30
ROWS_PER_PART = 1_000_000  # scaled feature rows that one task of a pass takes


@dataclass(frozen=True)
class Grouping:
    name: str
    k: int
    source: tuple[str, ...]
    scaled: tuple[str, ...]


# The two segmentations: cost per click with click-through, and approval rate.
CPC_CTR = Grouping("cpc_ctr", 2, ("CPC", "CTR"), ("cpc_scaled", "ctr_scaled"))
AR = Grouping("ar", 3, ("AR",), ("ar_scaled",))
GROUPINGS = (CPC_CTR, AR)


def grouping_input(ads: DataFrame, g: Grouping) -> DataFrame:
    """Rows with every source feature present, features scaled by their
    sample deviation over those rows (scalar subqueries).

    A feature without spread (deviation 0, or a single row) scales to 0, as
    with a standard scaler, so every input row keeps its place.
    """
    r = with_ratios(ads)
    cond = F.lit(True)
    for c in g.source:
        cond = cond & F.col(c).isNotNull()
    rows = r.where(cond)
    out = rows
    for c, s in zip(g.source, g.scaled):
        dev = rows.select(F.stddev_samp(c)).scalar()
        out = out.withColumn(s, F.when(dev > 0, F.col(c) / dev).otherwise(F.lit(0.0)))
    return out


def scale_factors(rows: DataFrame, g: Grouping) -> DataFrame:
    return rows.agg(*[F.stddev_samp(c).alias(f"s_{c}") for c in g.source])


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre, ties to the lower number."""
    dists = []
    for i, c in enumerate(centres):
        d = F.lit(0.0)
        for f, x in zip(features, c):
            d = d + (F.col(f) - F.lit(float(x))) ** 2
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return best["i"].cast("int"), best["d"]


@dataclass
class FittedClusters:
    grouping: Grouping
    centres: list[list[float]]
    labelled: DataFrame


def settled(rows: DataFrame, features: Sequence[str], centres: list[list[float]]) -> list[list[float]]:
    """``centres`` moved to the means of their nearest rows until none moves.

    Sums of the same rows can differ in the last digits from pass to pass, which
    doesn't count as a move.  A centre without rows stays.
    """
    for _ in range(MAX_ITER):
        cluster, _ = nearest_centre(features, centres)
        means = rows.groupBy(cluster.alias("cluster")).agg(*[F.avg(f) for f in features]).collect()
        moved = list(centres)
        for number, *mean in means:
            moved[number] = mean
        if all(math.isclose(x, y, rel_tol=STILL, abs_tol=STILL) for old, new in zip(centres, moved) for x, y in zip(old, new)):
            return moved
        centres = moved
    raise RuntimeError(f"centres still move after {MAX_ITER} passes")


def fit_kmeans(ads: DataFrame, g: Grouping, seed: int = SEED) -> FittedClusters:
    """k-means on the scaled features, clusters numbered by ascending first
    centre coordinate; every row is labelled with its nearest final centre.

    MLlib chooses the first centres and makes one pass.  Further passes run until
    no centre moves, so each centre is the mean of the rows assigned to it.
    Every task of a pass reports to the driver, so these passes have as many
    tasks as the rows need, not as the session's shuffles have.  A report also
    names every step that led to the rows, so these are kept as a checkpoint,
    which has none.
    """
    rows = grouping_input(ads, g).where(F.col(g.scaled[0]).isNotNull())
    for s in g.scaled[1:]:
        rows = rows.where(F.col(s).isNotNull())
    vec = VectorAssembler(inputCols=list(g.scaled), outputCol="_features").transform(rows.select("ad_id", *g.scaled))
    shared_dir(vec.sparkSession)  # where checkpoints go
    laid = vec.repartition(shuffle_partitions(vec.sparkSession), "ad_id").sortWithinPartitions("ad_id", *g.scaled).checkpoint().persist()
    model = KMeans(k=g.k, seed=seed, featuresCol="_features", maxIter=1, tol=0.0).fit(laid)
    first = [[float(x) for x in c] for c in model.clusterCenters()]
    centres = sorted(settled(laid.coalesce(laid.count() // ROWS_PER_PART + 1), g.scaled, first))
    laid.unpersist()
    cluster, _ = nearest_centre(g.scaled, centres)
    return FittedClusters(g, centres, rows.withColumn("cluster", cluster))


def assign_to_centres(ads: DataFrame, s_cpc: float, s_ctr: float,
                      centres: Sequence[Sequence[float]]) -> DataFrame:
    """Label rows with a click-through rate with the nearest given centre on
    (CPC / s_cpc, CTR / s_ctr)."""
    r = with_ratios(ads).where(F.col("CTR").isNotNull())
    r = r.withColumns({"_u": F.col("CPC") / F.lit(float(s_cpc)), "_v": F.col("CTR") / F.lit(float(s_ctr))})
    cluster, dist = nearest_centre(["_u", "_v"], centres)
    return r.select("ad_id", cluster.alias("cluster"), dist.alias("distance"))


def silhouette(labelled: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, exact for the labels.

    The mean squared distance from x to the points of cluster c is
    |x|^2 - 2 x.mean_c + mean_c(|y|^2); for x's own cluster the sum is
    rescaled by n_c / (n_c - 1) to leave x itself out.  Per-cluster sums
    (k rows) are broadcast, so the score costs two passes.
    """
    sq = sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    stats = labelled.groupBy(cluster).agg(F.count(F.lit(1)).alias("_n"),
                                          *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)],
                                          F.avg(sq).alias("_q"))
    # k rows of cluster statistics, gathered into one scalar subquery.
    packed = stats.agg(F.collect_list(F.struct(cluster, "_n", *[f"_m{i}" for i in range(len(features))], "_q"))
                       ).scalar()
    j = labelled.select(cluster, *features, sq.alias("_x2"), packed.alias("_all"))

    def mean_dist(s: Column) -> Column:
        dot = sum((F.col(f) * s[f"_m{i}"] for i, f in enumerate(features)), F.lit(0.0))
        return F.col("_x2") - 2 * dot + s["_q"]

    own = F.filter("_all", lambda s: s[cluster] == F.col(cluster))[0]
    others = F.filter("_all", lambda s: s[cluster] != F.col(cluster))
    a = F.try_divide(mean_dist(own) * own["_n"], own["_n"] - 1)
    b = F.array_min(F.transform(others, mean_dist))
    s = F.when(own["_n"] <= 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    return j.select(s.alias("_s")).agg(F.count(F.lit(1)).alias("rows"), F.avg("_s").alias("score"))


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Size and CPC, CTR and AR counts and ranges per cluster."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for c, p in (("CPC", "cpc"), ("CTR", "ctr"), ("AR", "ar")):
        if p != "cpc":
            aggs.append(F.count(c).alias(f"{p}_n"))
        aggs += [F.min(c).alias(f"{p}_min"), F.avg(c).alias(f"{p}_mean"), F.max(c).alias(f"{p}_max")]
    return labelled.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(*aggs)


def grouping_profile(fitted: FittedClusters) -> DataFrame:
    """Size and min, mean, max of each unscaled feature per cluster."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for c, p in (("CPC", "cpc"), ("CTR", "ctr"), ("AR", "ar")):
        if c in fitted.grouping.source:
            aggs += [F.min(c).alias(f"{p}_min"), F.avg(c).alias(f"{p}_mean"), F.max(c).alias(f"{p}_max")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{p}_{s}") for s in ("min", "mean", "max")]
    out = fitted.labelled.groupBy("cluster").agg(*aggs)
    return out.select(F.lit(fitted.grouping.name).alias("grouping"), "*")


def cluster_histogram(labelled: DataFrame, metric: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of ``metric`` overall (cluster null) and per
    cluster, edges from the metric's range over all labelled rows."""
    rows = labelled.where(F.col("cluster").isNotNull() & F.col(metric).isNotNull())
    bounds = rows.agg(F.struct(F.min(metric).alias("lo"), F.max(metric).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    b = bin_index(F.col(metric), lo, width, bins)
    both = F.array(F.col("cluster"), F.lit(None).cast("int"))
    long = rows.select(F.explode(both).alias("cluster"), b.alias("bin"))
    counted = long.groupBy("cluster", "bin").agg(F.count(F.lit(1)).alias("count"))
    flat = hi == lo
    bd = F.col("bin").cast("double")
    return counted.select(F.lit(metric).alias("metric"), "cluster", "bin",
                          F.when(flat, lo).otherwise(lo + bd * width).alias("lo"),
                          F.when(flat, hi).otherwise(lo + (bd + 1) * width).alias("hi"), "count")


def cluster_density(labelled: dict[str, DataFrame]) -> DataFrame:
    """Smoothed density of each metric over the rows labelled for it, overall
    (cluster null) and per cluster."""
    series = F.array(F.col("cluster"), F.lit(None).cast("int"))
    long = [rows.select(F.lit(metric).alias("metric"), F.explode(series).alias("cluster"), F.col(metric).alias("value"))
            for metric, rows in labelled.items()]
    return gaussian_kde(reduce(DataFrame.unionByName, long), ["metric", "cluster"])
