"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from adlens.operators import daily, distribution, features, profile, quality
from adlens.sources.schemas import METRICS
from adlens.sources.tables import read_table
from tests.frames import compare_frames

OPERATORS = {
    "sanity": lambda ads, d: quality.sanity_report(ads),
    "sweep": lambda ads, d: profile.factor_sweep(ads),
    "summary": lambda ads, d: profile.summary_profile(ads),
    "box": lambda ads, d: distribution.box_stats(ads, METRICS),
    "split": lambda ads, d: features.hash_split(ads).select("ad_id", "split"),
    "latest": lambda ads, d: daily.latest_reports(d),
    "top_days": lambda ads, d: daily.top_ad_days_by_spend(d),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_answer_for_1_3_8_partitions(spark, odd_dir, name):
    ads = read_table(spark, odd_dir, "ad_performance")
    feed = read_table(spark, odd_dir, "ad_daily")
    op = OPERATORS[name]
    base = op(ads.repartition(1), feed.repartition(1))
    for n in (3, 8):
        other = op(ads.repartition(n), feed.repartition(n))
        assert not compare_frames(other, base)
