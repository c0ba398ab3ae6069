"""Overspend alerts on the daily feed, withdrawn when a restatement clears them.

Spark keeps the newest report of every ad-day as the state of a streaming
aggregation.  A batch gives back only the ad-days it changed; each of them is
judged against its daily budget and written as a verdict, an alert or its
withdrawal.  The newest verdict of an ad-day counts, so a restatement touches one
key and one row, whatever the size of the feed.  A batch that is repeated after a
stop writes its own folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.operators.settings import with_setting
from adlens.session import join_path
from adlens.streaming.daily_totals import daily_stream
from adlens.streaming.merge import run_stream

ALERT = ("setting_id", "daily_budget", "Spent", "overspend")
VERDICTS = "ad_id long, stat_date date, reported_at timestamp, setting_id long, daily_budget int, Spent double, overspend double"


def verdicts(ad_days: DataFrame, settings: DataFrame) -> DataFrame:
    """Each of ``ad_days`` (ad_id, stat_date, reported_at, Spent) with its alert;
    the columns of the alert are null if it kept to its budget."""
    judged = with_setting(ad_days, settings).withColumn("over", F.col("Spent") - F.col("setting.daily_budget"))
    alert = F.when(F.col("over") > 0, F.struct("setting.setting_id", "setting.daily_budget", "Spent", F.col("over").alias("overspend")))
    return judged.select("ad_id", "stat_date", "reported_at", alert.alias("alert")).select("ad_id", "stat_date", "reported_at", "alert.*")


def current_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that no newer report has withdrawn."""
    written = spark.read.schema(VERDICTS + ", batch long").parquet(join_path(work_dir, "verdicts"))
    newest = written.groupBy("ad_id", "stat_date").agg(F.max(F.struct("reported_at", *ALERT)).alias("v")).where("v.overspend IS NOT NULL")
    return newest.select("ad_id", "stat_date", *(f"v.{c}" for c in ALERT), "v.reported_at")


def stream_alerts(spark: SparkSession, source: str, settings: DataFrame, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge everything that ``source`` holds and return the current alerts.
    Rerunning with the same ``work_dir`` goes on after the last finished batch."""
    reports = daily_stream(spark, source, max_files_per_trigger)
    newest = reports.groupBy("ad_id", "stat_date").agg(F.max(F.struct("reported_at", nan_as_null("Spent").alias("Spent"))).alias("r"))

    def judge(changed: DataFrame, batch: int) -> None:
        path = join_path(work_dir, "verdicts", f"batch={batch}")
        verdicts(changed.select("ad_id", "stat_date", "r.*"), settings).write.mode("overwrite").parquet(path)

    run_stream(newest, judge, join_path(work_dir, "_checkpoint"), output_mode="update").awaitTermination()
    return current_alerts(spark, work_dir)
