"""Queries that fit models: forests of regression trees, the budget search
that scores request grids with the clicks forest, and k-means segmentations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import budget, budget_split, clustering, regression, saved_forest
from adlens.operators.features import hash_split
from adlens.session import scratch_path
from adlens.sources.schemas import COUNTS
from adlens.sources.tables import read_table

# Centres used when labelling ads with given centres: points on the scaled
# (cost per click, click-through) plane.
DEFAULT_CENTRES = ((0.5, 0.5), (2.0, 2.0))


def _ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_performance")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fit_all_forests(ads: DataFrame) -> list[regression.FittedForest]:
    """The four forests, fitted from parallel threads on rows coded once.

    A fit has steps with few tasks; submitting the fits together keeps
    executors busy meanwhile.  Each fit is deterministic on its own, so the
    result does not depend on the interleaving.
    """
    coding = regression.fit_label_coding(ads)
    rows = regression.coded_ads(ads, coding).persist()
    with ThreadPoolExecutor(max_workers=len(regression.FOREST_SPECS)) as pool:
        return list(pool.map(lambda s: regression.train_on(regression.with_label(rows, s.target), s.target, coding),
                             regression.FOREST_SPECS))


def regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forest per funnel count and its held-out R²."""
    return _union([regression.forest_summary(f) for f in fit_all_forests(_ads(spark, base_dir))])


def rf_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded held-out predictions of the four forests."""
    return regression.predict_held_out(_ads(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature for each forest, ranked."""
    fitted = fit_all_forests(_ads(spark, base_dir))
    with ThreadPoolExecutor(max_workers=len(fitted)) as pool:
        return _union(list(pool.map(regression.feature_importance, fitted)))


def cv_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated R² of the impressions forest over a small grid."""
    return regression.cv_scores(_ads(spark, base_dir))


def baseline_predictions(ads: DataFrame, label: str) -> DataFrame:
    """Held-out rows with a baseline prediction: the training mean of the
    label in the ad's campaign, else the overall training mean."""
    rows = hash_split(ads, "ad_id", regression.SPLIT_SEED, regression.TRAIN_SHARE)
    train = rows.where((F.col("split") == "train") & F.col(label).isNotNull())
    campaign = F.coalesce(F.col("xyz_campaign_id").cast("string"), F.lit(""))
    means = train.groupBy(campaign.alias("campaign")).agg(F.avg(label).alias("mean"))
    # One number per campaign: a map that every row looks its mean up in.
    known = means.agg(F.map_from_entries(F.collect_list(F.struct("campaign", "mean")))).scalar()
    overall = train.select(F.avg(label)).scalar()
    return rows.where("split = 'test'").select(F.col(label).cast("double").alias("label"),
                                               F.coalesce(F.try_element_at(known, campaign), overall).alias("prediction"))


def r2_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """R² of per-campaign training means on held-out ads, per funnel count."""
    ads = _ads(spark, base_dir)
    return _union([regression.r2(baseline_predictions(ads, c)).select(F.lit(c).alias("label"), "rows", "r2")
                   for c in COUNTS])


def response_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted clicks for every budget of every valid request."""
    return _scored_grid(spark, base_dir).select("request_id", "spent", "predicted_clicks")


def _scored_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    fitted = regression.train_forest(_ads(spark, base_dir), "Clicks")
    return budget.response_curve(read_table(spark, base_dir, "budget_requests"),
                                 read_table(spark, base_dir, "campaigns"), fitted)


def budget_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the budget where one more step gains the most clicks."""
    return budget.budget_search(_scored_grid(spark, base_dir))


def _saved_curve(spark: SparkSession, base_dir: str, version: int | None) -> DataFrame:
    nodes = read_table(spark, base_dir, "forest_nodes").where(F.col("model_version") == version)
    return saved_forest.saved_response_curve(read_table(spark, base_dir, "budget_requests"), read_table(spark, base_dir, "campaigns"), nodes)


def budget_search_saved_model(spark: SparkSession, base_dir: str, model_version: int | None = None) -> DataFrame:
    """Per request, the budget where one more step gains the most clicks by a
    saved forest: the newest one, or that of ``model_version``."""
    version = saved_forest.newest_version(read_table(spark, base_dir, "forest_nodes")) if model_version is None else model_version
    return budget.budget_search(_saved_curve(spark, base_dir, version)).select(
        "request_id", F.lit(version).cast("int").alias("model_version"), "best_spent", "predicted_clicks", "gain")


def budget_split_job(spark: SparkSession, base_dir: str, share: float = budget_split.SHARE) -> DataFrame:
    """A campaign's money split over its requested segments for most clicks, by
    the newest saved forest."""
    version = saved_forest.newest_version(read_table(spark, base_dir, "forest_nodes"))
    options = _saved_curve(spark, base_dir, version).withColumnRenamed("spent", "budget")
    requests = read_table(spark, base_dir, "budget_requests").select("request_id", *budget_split.SEGMENT)
    return budget_split.split_budgets(options.join(requests, "request_id"), read_table(spark, base_dir, "campaigns"), share)


def saved_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out R² and mean error of every saved version of the clicks forest."""
    return saved_forest.compare_versions(_ads(spark, base_dir), read_table(spark, base_dir, "forest_nodes"))


def clicks_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A newly trained clicks forest as the next saved version."""
    return saved_forest.next_forest(_ads(spark, base_dir), read_table(spark, base_dir, "forest_nodes"),
                                    scratch_path(spark, "clicks-forest"))


def kmeans_cpc_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two clusters of ads by scaled cost per click and click-through rate."""
    f = clustering.fit_kmeans(_ads(spark, base_dir), clustering.CPC_CTR)
    return f.labelled.select("ad_id", "cpc_scaled", "ctr_scaled", "cluster")


def kmeans_ar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three clusters of ads by scaled approval rate."""
    f = clustering.fit_kmeans(_ads(spark, base_dir), clustering.AR)
    return f.labelled.select("ad_id", "ar_scaled", "cluster")


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette score of both segmentations."""
    ads = _ads(spark, base_dir)
    out = []
    for g in clustering.GROUPINGS:
        f = clustering.fit_kmeans(ads, g)
        out.append(clustering.silhouette(f.labelled, g.scaled).select(
            F.lit(g.name).alias("grouping"), F.lit(g.k).alias("k"), "rows", "score"))
    return _union(out)


def _default_scales(ads: DataFrame) -> tuple[float, float]:
    """Sample deviations of CPC and CTR over the clustering input.

    A feature without spread (deviation 0, or fewer than two values) gets an
    infinite scale, so every scaled value is 0, as with a standard scaler.
    """
    rows = clustering.grouping_input(ads, clustering.CPC_CTR)
    s = clustering.scale_factors(rows, clustering.CPC_CTR).first()

    def usable(v) -> float:
        return float(v) if v is not None and float(v) > 0 else float("inf")

    return usable(s["s_CPC"]), usable(s["s_CTR"])


def assign_to_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad labelled with the nearest of the default centres."""
    ads = _ads(spark, base_dir)
    s_cpc, s_ctr = _default_scales(ads)
    return clustering.assign_to_centres(ads, s_cpc, s_ctr, DEFAULT_CENTRES)


def _labelled_by_centres(ads: DataFrame) -> DataFrame:
    from adlens.operators.features import with_ratios

    s_cpc, s_ctr = _default_scales(ads)
    r = with_ratios(ads).where(F.col("CTR").isNotNull())
    r = r.withColumns({"_u": F.col("CPC") / F.lit(s_cpc), "_v": F.col("CTR") / F.lit(s_ctr)})
    cluster, _ = clustering.nearest_centre(["_u", "_v"], DEFAULT_CENTRES)
    return r.withColumn("cluster", cluster)


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and ratio ranges of the clusters of the default centres."""
    return clustering.cluster_profile(_labelled_by_centres(_ads(spark, base_dir)))


def cluster_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms of CTR and AR overall and per fitted cluster."""
    ads = _ads(spark, base_dir)
    ctr = clustering.fit_kmeans(ads, clustering.CPC_CTR).labelled
    ar = clustering.fit_kmeans(ads, clustering.AR).labelled
    return clustering.cluster_histogram(ctr, "CTR").unionByName(clustering.cluster_histogram(ar, "AR"))


def cluster_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed densities of CTR and AR, overall and per fitted cluster."""
    ads = _ads(spark, base_dir)
    return clustering.cluster_density({"CTR": clustering.fit_kmeans(ads, clustering.CPC_CTR).labelled,
                                       "AR": clustering.fit_kmeans(ads, clustering.AR).labelled})


def clustering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both segmentations profiled: size and unscaled feature ranges."""
    ads = _ads(spark, base_dir)
    return _union([clustering.grouping_profile(clustering.fit_kmeans(ads, g)) for g in clustering.GROUPINGS])
