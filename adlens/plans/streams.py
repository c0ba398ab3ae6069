"""Streaming queries over the table folder: the feed file is read as a
stream, merged batch by batch, and the resulting table is returned.

Working tables and stream checkpoints live in a fresh folder below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import scratch_path
from adlens.sources.tables import read_table, table_path
from adlens.streaming import rule_report
from adlens.streaming.alerts import stream_alerts
from adlens.streaming.corrections import merge_corrections_stream
from adlens.streaming.daily_totals import LATE_LIMIT_DAYS, stream_totals


def corrections_stream_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lifetime table after streaming the correction feed into it."""
    work = scratch_path(spark, "corrections-stream")
    return merge_corrections_stream(spark, read_table(spark, base_dir, "ad_performance"),
                                    table_path(base_dir, "ad_corrections"), work)


def stream_campaign_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-day totals kept current while the daily feed streams in."""
    work = scratch_path(spark, "daily-totals-stream")
    return stream_totals(spark, table_path(base_dir, "ad_daily"), work)


def stream_on_time_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-day totals of on-time rows, with late rows counted apart."""
    work = scratch_path(spark, "on-time-stream")
    return stream_totals(spark, table_path(base_dir, "ad_daily"), work, late_limit=LATE_LIMIT_DAYS)


def stream_overspend_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-days over their daily budget after streaming the whole daily feed."""
    work = scratch_path(spark, "alerts-stream")
    return stream_alerts(spark, table_path(base_dir, "ad_daily"), read_table(spark, base_dir, "ad_budgets"), work)


def stream_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data-quality report after streaming the correction feed."""
    work = scratch_path(spark, "rule-report-stream")
    return rule_report.stream_rule_report(spark, read_table(spark, base_dir, "ad_performance"), table_path(base_dir, "ad_corrections"), work)
