"""Forests, R², k-means, silhouette and assignment to centres."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import clustering


@pytest.fixture(scope="module")
def ads_mid(spark, sf_mid):
    from adlens.sources.tables import read_table

    return read_table(spark, sf_mid, "ad_performance")


def _blobs(spark):
    rng = np.random.default_rng(4)
    pts = np.concatenate([rng.normal((0, 0), 0.3, (50, 2)), rng.normal((5, 5), 0.3, (50, 2))])
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "ad_id long, u double, v double"), pts


def test_silhouette_matches_brute_force(spark):
    df, pts = _blobs(spark)
    labels = (pts[:, 0] > 2.5).astype(int)
    lab = df.withColumn("cluster", (F.col("u") > 2.5).cast("int"))
    got = clustering.silhouette(lab, ["u", "v"]).first()
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    assert got["rows"] == 100
    assert math.isclose(got["score"], float(np.mean(s)), rel_tol=1e-9)


def test_nearest_centre_ties_to_lower(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (2.0, 2.0)], "u double, v double")
    c, d = clustering.nearest_centre(["u", "v"], [(0.0, 0.0), (2.0, 2.0)])
    got = [(r["c"], r["d"]) for r in df.select(c.alias("c"), d.alias("d")).collect()]
    assert got == [(0, 2.0), (0, 0.0), (1, 0.0)]


def test_kmeans_laws(spark, ads_mid):
    fitted = clustering.fit_kmeans(ads_mid, clustering.AR)
    lab = fitted.labelled
    stats = lab.groupBy("cluster").agg(F.avg("ar_scaled").alias("m"), F.min("ar_scaled").alias("lo"),
                                       F.max("ar_scaled").alias("hi")).orderBy("cluster").collect()
    assert [r["cluster"] for r in stats] == [0, 1, 2]
    for r, c in zip(stats, fitted.centres):
        assert math.isclose(r["m"], c[0], rel_tol=1e-9, abs_tol=1e-12)
    for a, b in zip(stats, stats[1:]):
        assert a["hi"] <= b["lo"]
    assert lab.count() == ads_mid.transform(lambda d: clustering.grouping_input(d, clustering.AR)).count()


def test_default_scales_without_spread(spark):
    from adlens.plans import models
    from adlens.sources.schemas import LIFETIME_SCHEMA

    # Made-up ads whose CPC and CTR are the same on every row.
    base = {"xyz_campaign_id": 916, "fb_campaign_id": 1, "age": "30-34", "gender": "M", "interest": 15,
            "Impressions": 1000, "Clicks": 10, "Spent": 5.0, "Total_Conversion": 2, "Approved_Conversion": 1}
    rows = [tuple({**base, "ad_id": i}[f.name] for f in LIFETIME_SCHEMA.fields) for i in range(4)]
    ads = spark.createDataFrame(rows, LIFETIME_SCHEMA)
    s_cpc, s_ctr = models._default_scales(ads)
    assert s_cpc == math.inf and s_ctr == math.inf
    out = clustering.assign_to_centres(ads, s_cpc, s_ctr, models.DEFAULT_CENTRES).collect()
    assert len(out) == 4
    assert all(r.cluster == 0 and r.distance == 0.5 for r in out)


def test_grouping_input_keeps_rows_without_spread(spark):
    from adlens.sources.schemas import LIFETIME_SCHEMA

    # Made-up ads: CPC and CTR are equal on every row.
    base = {"xyz_campaign_id": 916, "fb_campaign_id": 1, "age": "30-34", "gender": "M", "interest": 15,
            "Impressions": 1000, "Clicks": 10, "Spent": 5.0, "Total_Conversion": 2, "Approved_Conversion": 1}
    rows = [tuple({**base, "ad_id": i}[f.name] for f in LIFETIME_SCHEMA.fields) for i in range(3)]
    ads = spark.createDataFrame(rows, LIFETIME_SCHEMA)
    out = clustering.grouping_input(ads, clustering.CPC_CTR).select(*clustering.CPC_CTR.scaled).collect()
    assert len(out) == 3
    assert all(v == 0.0 for r in out for v in r)


def test_fit_has_as_many_tasks_as_its_rows_need(ads_mid, monkeypatch):
    tasks, settled = [], clustering.settled

    def watched(rows, features, centres):
        tasks.append(rows.rdd.getNumPartitions())
        return settled(rows, features, centres)

    monkeypatch.setattr(clustering, "settled", watched)
    clustering.fit_kmeans(ads_mid, clustering.AR)
    assert tasks == [1]


def test_centres_settle_on_the_means_of_their_rows(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,), (14.0,)], "x double")
    assert clustering.settled(rows, ["x"], [[0.0], [1.0], [99.0]]) == [[1.0], [12.0], [99.0]]


def test_passes_of_a_fit_do_not_name_the_steps_before(ads_mid, monkeypatch):
    plans, settled = [], clustering.settled

    def watched(rows, features, centres):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return settled(rows, features, centres)

    monkeypatch.setattr(clustering, "settled", watched)
    clustering.fit_kmeans(ads_mid, clustering.AR)
    assert len(plans) == 1 and "FileScan" not in plans[0]
