"""Campaign-day funnel totals kept current as the daily feed streams in.

State: the latest report of every ad-day, partitioned by stat_date.  A batch
keeps its own latest report per ad-day, merges it with the stored reports of
the days it touches (greatest reported_at wins, so an older report arriving
late changes nothing and a repeat counts once), rewrites those days of the
state, and recomputes the totals of exactly those days.

The on-time variant applies a lateness limit: a row reported more than
``limit`` days after its stat date (UTC calendar days) never enters the
totals and is kept in a separate late table; a day is closed, and its totals
appended to the closed table, once the newest report seen is more than the
limit past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from adlens.functions.columns import utc_date
from adlens.operators.daily import REPORT_KEY, funnel_totals
from adlens.session import join_path
from adlens.sources.schemas import DAILY_COLUMNS, DAILY_SCHEMA
from adlens.streaming.merge import (
    stream_path,
    committed,
    mark_committed,
    overwrite_partitions,
    read_partitions,
    run_stream,
    table_exists,
)

TOTAL_KEYS = ["xyz_campaign_id", "stat_date"]
LATE_LIMIT_DAYS = 7
_OTHERS = [c for c in DAILY_COLUMNS if c not in ("ad_id", "stat_date", "reported_at")]


def merge_latest(rows: DataFrame) -> DataFrame:
    """The latest report per ad-day of ``rows`` (all daily columns).

    Whole rows are sorted for this, so they are dealt out by ad-day first: a task
    then sorts its share of the batch, not all that a large file holds.
    """
    agg = rows.repartition("ad_id", "stat_date").groupBy("ad_id", "stat_date").agg(F.max(F.struct("reported_at", *_OTHERS)).alias("_r"))
    return agg.select(*[F.col(c) if c in ("ad_id", "stat_date") else F.col(f"_r.{c}") for c in DAILY_COLUMNS])


def is_late(limit: int) -> F.Column:
    return F.datediff(utc_date("reported_at"), F.col("stat_date")) > limit


class DailyTotalsMerger:
    """foreachBatch handler keeping campaign-day totals current."""

    def __init__(self, spark: SparkSession, work_dir: str, late_limit: int | None = None):
        self.spark = spark
        self.work_dir = work_dir
        self.late_limit = late_limit
        self.state_path = join_path(work_dir, "latest_reports")
        self.late_path = join_path(work_dir, "late_rows")
        self.totals_path = join_path(work_dir, "totals")
        self.closed_path = join_path(work_dir, "closed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed(self.spark, self.work_dir, batch_id):
            return
        batch = batch.select(*DAILY_COLUMNS)
        days = [r["stat_date"] for r in batch.select("stat_date").distinct().collect()]
        if days:
            on_time = batch
            if self.late_limit is not None:
                on_time = batch.where(~is_late(self.late_limit))
                late = batch.where(is_late(self.late_limit))
                old_late = read_partitions(self.spark, self.late_path, "stat_date", days, DAILY_SCHEMA)
                overwrite_partitions(old_late.unionByName(late).repartition(*REPORT_KEY).dropDuplicates(list(REPORT_KEY)),
                                     self.late_path, "stat_date")
            old = read_partitions(self.spark, self.state_path, "stat_date", days, DAILY_SCHEMA)
            overwrite_partitions(merge_latest(old.unionByName(on_time)), self.state_path, "stat_date")
            overwrite_partitions(self.totals_for(days), self.totals_path, "stat_date")
            if self.late_limit is not None:
                self.close_days()
        mark_committed(self.spark, self.work_dir, batch_id)

    def totals_for(self, days: list) -> DataFrame:
        state = read_partitions(self.spark, self.state_path, "stat_date", days, DAILY_SCHEMA)
        totals = funnel_totals(state, TOTAL_KEYS)
        if self.late_limit is None:
            return totals
        late = read_partitions(self.spark, self.late_path, "stat_date", days, DAILY_SCHEMA)
        late_counts = late.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("late_rows"))
        cond = (totals["xyz_campaign_id"].eqNullSafe(late_counts["xyz_campaign_id"])
                & (totals["stat_date"] == late_counts["stat_date"]))
        j = totals.join(late_counts, cond, "full_outer")
        sums = ["Impressions", "Clicks", "Spent", "Total_Conversion", "Approved_Conversion"]
        return j.select(
            F.coalesce(totals["xyz_campaign_id"], late_counts["xyz_campaign_id"]).alias("xyz_campaign_id"),
            F.coalesce(totals["stat_date"], late_counts["stat_date"]).alias("stat_date"),
            F.coalesce(totals["ads"], F.lit(0)).cast("long").alias("ads"),
            *[F.coalesce(totals[m], F.lit(0.0 if m == "Spent" else 0)).cast(
                "double" if m == "Spent" else "long").alias(m) for m in sums],
            totals["CTR"], totals["CPC"], totals["TCR"],
            F.coalesce(late_counts["late_rows"], F.lit(0)).cast("long").alias("late_rows"))

    def close_days(self) -> None:
        """Append the totals of days whose lateness limit has passed."""
        seen = []
        for path in (self.state_path, self.late_path):
            if table_exists(self.spark, path):
                seen.append(self.spark.read.schema(DAILY_SCHEMA).parquet(path).select(utc_date("reported_at").alias("d")))
        if not seen:
            return
        newest = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
        watermark = newest.agg(F.max("d")).first()[0]
        totals = self.spark.read.parquet(self.totals_path)
        closed = totals.where(F.date_add(F.col("stat_date"), self.late_limit) < F.lit(watermark))
        if table_exists(self.spark, self.closed_path):
            before = self.spark.read.parquet(self.closed_path).select("stat_date").distinct()
            closed = closed.join(before, "stat_date", "left_anti")
        overwrite_partitions(closed.withColumn("closed_at", F.lit(watermark)), self.closed_path, "stat_date")

    def totals(self) -> DataFrame:
        return self.spark.read.parquet(self.totals_path)


def daily_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DAILY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, options = stream_path(source)
    return reader.options(**options).parquet(path)


TOTAL_COLUMNS = ["xyz_campaign_id", "stat_date", "ads", "Impressions", "Clicks", "Spent", "Total_Conversion",
                 "Approved_Conversion", "CTR", "CPC", "TCR"]


def stream_totals(spark: SparkSession, source: str, work_dir: str, late_limit: int | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the totals stream over what ``source`` holds; rerunning with the
    same ``work_dir`` resumes from its checkpoint."""
    merger = DailyTotalsMerger(spark, work_dir, late_limit)
    query = run_stream(daily_stream(spark, source, max_files_per_trigger), merger,
                       join_path(work_dir, "_checkpoint"))
    query.awaitTermination()
    cols = TOTAL_COLUMNS + (["late_rows"] if late_limit is not None else [])
    if not table_exists(spark, merger.totals_path):
        kinds = {"xyz_campaign_id": IntegerType(), "stat_date": DateType()} | dict.fromkeys(("Spent", "CTR", "CPC", "TCR"), DoubleType())
        schema = StructType([StructField(c, kinds.get(c, LongType()), True) for c in cols])
        return spark.createDataFrame([], schema)
    return merger.totals().select(*cols)
