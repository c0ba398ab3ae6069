"""Density curves per cluster and for ads without a campaign, gender or age."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from adlens.operators.features import with_ratios
from adlens.plans import lifetime, models
from adlens.sources.tables import read_table


def exact(values: np.ndarray, xs: np.ndarray) -> np.ndarray:
    h = values.std(ddof=1) * len(values) ** -0.2
    return np.exp(-(((xs[:, None] - values) / h) ** 2) / 2).mean(1) / h / np.sqrt(2 * np.pi)


def curves(frame, key: tuple[str, ...]) -> dict:
    found: dict = {}
    for r in sorted(frame.collect(), key=lambda r: r.point):
        found.setdefault(tuple(r[k] for k in key), []).append(r)
    return found


def check(curve: list, values: list[float]) -> None:
    values = np.array(values)
    assert {r.n for r in curve} == {len(values)} and [r.point for r in curve] == list(range(200))
    want = exact(values, np.array([r.x for r in curve]))
    assert np.abs(np.array([r.density for r in curve]) - want).max() <= 0.01 * want.max()


def test_missing_levels_have_curves_of_their_own(spark, odd_dir):
    ads = with_ratios(read_table(spark, odd_dir, "ad_performance")).toPandas()
    found = curves(lifetime.kde_by_factor_null_levels(spark, odd_dir), ("ratio", "factor"))
    for (ratio, factor), curve in found.items():
        check(curve, ads[ads[factor].isna()][ratio].dropna().to_list())
    spread = {(r, f) for r in ("CPC", "CTR", "TCR", "ACR", "AR") for f in lifetime.KDE_FACTORS
              if ads[ads[f].isna()][r].std(ddof=1) > 0}
    assert set(found) == spread and found


def test_cluster_curves_cover_their_clusters(spark, odd_dir):
    found = curves(models.cluster_density(spark, odd_dir), ("metric", "cluster"))
    ads = with_ratios(read_table(spark, odd_dir, "ad_performance"))
    for metric in ("CTR", "AR"):
        check(found[metric, None], [r[0] for r in ads.where(F.col(metric).isNotNull()).select(metric).collect()])
        sizes = [curve[0].n for (m, cluster), curve in found.items() if m == metric and cluster is not None]
        assert sum(sizes) <= found[metric, None][0].n
    ends = [(c[0].x + c[-1].x) / 2 for (m, cluster), c in sorted(found.items(), key=str) if m == "AR" and cluster is not None]
    assert ends == sorted(ends)
