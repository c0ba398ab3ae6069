"""Production jobs: written tables, reruns and incremental updates."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adlens.operators import daily
from adlens.plans import jobs
from adlens.sources.tables import read_table, table_path
from tests.frames import compare_frames


def test_sanity_job_writes_report(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    rep = jobs.sanity_check_job(spark, sf_small, out)
    assert rep.count() == 24
    assert os.path.isdir(os.path.join(out, "sanity_report"))


def test_ingest_twice_gives_same_table(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    src = table_path(sf_small, "ad_daily")
    first = jobs.ingest_daily_job(spark, src, out)
    table = spark.read.parquet(os.path.join(out, "daily"))
    expected = daily.clean_daily(read_table(spark, sf_small, "ad_daily"))
    assert not compare_frames(table.select(*expected.columns), expected)
    r = first.agg(F.sum("rows_read"), F.sum("accepted"), F.sum("rejected")).first()
    assert r[0] == r[1] + r[2] == read_table(spark, sf_small, "ad_daily").count()
    second = jobs.ingest_daily_job(spark, src, out)
    assert second.count() == 0
    again = spark.read.parquet(os.path.join(out, "daily"))
    assert again.count() == table.count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == daily.quarantine_rows(read_table(spark, sf_small, "ad_daily")).distinct().count()


def test_incremental_snapshot_equals_full(spark, sf_small):
    feed = read_table(spark, sf_small, "ad_daily")
    out = tempfile.mkdtemp(prefix="job-")
    early = feed.where(F.col("reported_at") < F.lit("2026-04-01").cast("timestamp"))
    late = feed.where(F.col("reported_at") >= F.lit("2026-04-01").cast("timestamp"))
    jobs.update_latest_snapshot(spark, early, out)
    jobs.update_latest_snapshot(spark, late, out)
    got = jobs.update_latest_snapshot(spark, late.limit(20), out)
    assert not compare_frames(got, daily.latest_reports(feed))


def test_regression_and_budget_jobs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    scores = jobs.regression_job_run(spark, sf_small, out)
    assert scores.count() == 4
    assert os.path.isdir(os.path.join(out, "models", "Clicks"))
    preds = spark.read.parquet(os.path.join(out, "predictions"))
    assert preds.select("target").distinct().count() == 4
    best = jobs.budget_search_job_run(spark, sf_small, os.path.join(out, "budget"), os.path.join(out, "models"))
    grid_rows = best.count()
    assert grid_rows > 0
    assert best.where(F.col("gain") < 0).count() == 0
    rejected = spark.read.parquet(os.path.join(out, "budget", "rejected_requests"))
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_clustering_job_outputs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    prof = jobs.clustering_job_run(spark, sf_small, out)
    sizes = {r["grouping"]: 0 for r in prof.collect()}
    for r in prof.collect():
        sizes[r["grouping"]] += r["size"]
    labels = spark.read.parquet(os.path.join(out, "labels", "cpc_ctr"))
    assert labels.count() == sizes["cpc_ctr"]
    skipped = {r["grouping"]: r["skipped_rows"] for r in spark.read.parquet(os.path.join(out, "skipped")).collect()}
    total = read_table(spark, sf_small, "ad_performance").count()
    assert skipped["cpc_ctr"] == total - sizes["cpc_ctr"]
    assert spark.read.parquet(os.path.join(out, "centres")).count() == 5


def test_delivery_and_fact_jobs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="job-")
    alerts = jobs.delivery_reconciliation_job(spark, sf_small, out)
    assert alerts.where(F.col("verdict") == "ok").count() == 0
    fact = jobs.funnel_fact_job(spark, sf_small, out)
    assert fact.count() == fact.select("ad_id").distinct().count()
