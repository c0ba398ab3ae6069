"""Streaming merges: any split of the feed, restarts and replays give the
batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.operators import daily
from adlens.sources.tables import read_table
from adlens.streaming.alerts import stream_alerts, verdicts
from adlens.streaming.corrections import CorrectionMerger
from adlens.streaming.daily_totals import LATE_LIMIT_DAYS, stream_totals
from tests.frames import compare, compare_frames, duck_frame


def _split(df, folder, parts, key):
    """Land ``df`` in ``folder`` as ``parts`` parquet files, split by a hash of
    ``key``, the way export files arrive in a feed folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    for i in range(parts):
        out = os.path.join(staging, f"p{i}")
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        os.rename(os.path.join(out, name), os.path.join(folder, f"feed-{i:02d}.parquet"))


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_corrections_replay_changes_nothing(spark, sf_small):
    ads = read_table(spark, sf_small, "ad_performance")
    feed = read_table(spark, sf_small, "ad_corrections")
    work = tempfile.mkdtemp(prefix="work-")
    merger = CorrectionMerger(spark, ads, work)
    merger.initialise()
    merger(feed, 0)
    first = _rows(merger.table())
    merger(feed, 1)
    merger(feed.where(F.col("change_id") % 2 == 0), 2)
    assert _rows(merger.table()) == first


def test_daily_totals_stream_any_split(spark, odd_dir):
    feed = read_table(spark, odd_dir, "ad_daily")
    expected = daily.daily_funnel_trend(feed)
    src = tempfile.mkdtemp(prefix="daily-")
    _split(feed.unionByName(feed.limit(50)), src, 3, "reported_at")
    work = tempfile.mkdtemp(prefix="work-")
    got = stream_totals(spark, src, work, max_files_per_trigger=1)
    assert not compare_frames(got, expected)
    again = stream_totals(spark, src, work, max_files_per_trigger=1)
    assert not compare_frames(again, got)


def test_on_time_stream_matches_reference(spark, sf_small):
    from adlens.plans import reference_sql
    from adlens.sources.tables import table_path

    work = tempfile.mkdtemp(prefix="work-")
    got = stream_totals(spark, table_path(sf_small, "ad_daily"), work, late_limit=LATE_LIMIT_DAYS)
    assert not compare(got, duck_frame(sf_small, reference_sql("stream_on_time_totals")))
    closed = spark.read.parquet(os.path.join(work, "closed"))
    assert closed.count() > 0
    assert closed.where(F.date_add("stat_date", LATE_LIMIT_DAYS) >= F.col("closed_at")).count() == 0


def _arrive(parts: str, folder: str, names: list[str]) -> None:
    for name in names:
        os.rename(os.path.join(parts, name), os.path.join(folder, name))


def test_alerts_are_withdrawn_in_any_order(spark, odd_dir):
    feed, held = read_table(spark, odd_dir, "ad_daily"), read_table(spark, odd_dir, "ad_budgets")
    latest = daily.latest_reports(feed, with_count=False).withColumn("Spent", nan_as_null("Spent"))
    want = verdicts(latest, held).where("overspend IS NOT NULL").cache()
    parts, source, work = (tempfile.mkdtemp(prefix="alerts-") for _ in range(3))
    _split(feed, parts, 4, "reported_at")
    names = sorted(os.listdir(parts))
    _arrive(parts, source, names[:2])
    early = stream_alerts(spark, source, held, work, max_files_per_trigger=1).toPandas()
    _arrive(parts, source, names[2:])
    found = stream_alerts(spark, source, held, work, max_files_per_trigger=1)
    assert _rows(found) == _rows(want)
    keys = lambda alerts: {(r.ad_id, r.stat_date) for r in alerts}
    assert keys(early.itertuples()) - keys(want.collect())  # a newer report brought these within their budget
    assert _rows(stream_alerts(spark, source, held, work)) == _rows(want)
