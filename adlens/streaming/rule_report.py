"""The data-quality report on lifetime results, kept current while corrections
stream in.

The table is read once: into the report as it starts, and into one short row per
ad that says how many rows it covers and which rules they break.  A correction
replaces an ad's metrics in all its rows, so its new breaches follow from the
correction alone, and the old ones are known from the ad's row.  Spark keeps the
final change of every ad as the state of a streaming aggregation; a batch writes
what its ads add to the report as it started, and the newest such row of an ad
replaces the ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null
from adlens.operators.quality import FUNNEL_ORDER_RULES, order_conditions, zero_spend_conditions
from adlens.operators.reconcile import CHANGE_OPS
from adlens.session import join_path, path_exists
from adlens.sources.schemas import COUNTS, LIFETIME_COLUMNS, METRICS
from adlens.streaming.corrections import corrections_stream
from adlens.streaming.merge import run_stream

_AUDIENCE = [c for c in LIFETIME_COLUMNS if c not in METRICS and c != "ad_id"]


def rules() -> dict[str, Column]:
    """The checks of the report by name."""
    zero = zero_spend_conditions()
    return {"zero_spend_any": zero.pop("any"), **{f"zero_spend:{m}": c for m, c in zero.items()},
            **{f"order:{name}": c for name, c in order_conditions().items()}}


BREACHES = [f"c{k}" for k in range(1 + len(COUNTS) + len(FUNNEL_ORDER_RULES))]  # breaches of each rule, in order
_SUMS = ["rows", *BREACHES]


def start_report(spark: SparkSession, lifetime: DataFrame, work_dir: str) -> None:
    """Summarise the lifetime table per ad, unless that has been done."""
    path = join_path(work_dir, "ads")
    if not path_exists(spark, join_path(path, "_SUCCESS")):
        breaches = [F.count_if(rule).alias(c) for c, rule in zip(BREACHES, rules().values())]
        settings = F.count_distinct(F.struct(*_AUDIENCE)).alias("settings")  # rows left once the metrics are the same
        rows = lifetime.select(*LIFETIME_COLUMNS).distinct()
        rows.groupBy("ad_id").agg(F.count("*").alias("rows"), settings, *breaches).write.mode("overwrite").parquet(path)


def current_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Breaches of every rule, and the rows covered, after all changes so far."""
    start = spark.read.parquet(join_path(work_dir, "ads")).select(*_SUMS)
    changes = join_path(work_dir, "changes")
    if path_exists(spark, changes):
        newest = spark.read.parquet(changes).groupBy("ad_id").agg(F.max(F.struct("changed_at", "change_id", *_SUMS)).alias("v"))
        start = start.unionByName(newest.select(*(f"v.{c}" for c in _SUMS)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    checks = F.array(*(F.struct(F.lit(name).alias("check"), total(c).alias("violations")) for name, c in zip(rules(), BREACHES)))
    return start.agg(checks.alias("checks"), total("rows").alias("checked_rows")).select(F.inline("checks"), "checked_rows")


def stream_rule_report(spark: SparkSession, lifetime: DataFrame, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the changes in ``source`` to the report batch by batch and return it.
    ``reports/batch=<n>`` below ``work_dir`` holds it as it was after each batch;
    rerunning with the same folder goes on after the last finished one."""
    start_report(spark, lifetime, work_dir)
    ads = spark.read.parquet(join_path(work_dir, "ads"))
    op = F.lower(F.trim("op")).alias("op")
    metrics = [nan_as_null(m).alias(m) if m == "Spent" else m for m in METRICS]
    changes = corrections_stream(spark, source, max_files_per_trigger).select("ad_id", "changed_at", "change_id", op, *metrics)
    final = changes.where(F.col("op").isin(*CHANGE_OPS)).groupBy("ad_id").agg(F.max(F.struct("changed_at", "change_id", "op", *METRICS)).alias("v"))

    def apply(changed: DataFrame, batch: int) -> None:
        covered = F.when(F.col("op") == "delete", 0).otherwise(F.coalesce("settings", F.lit(1)))
        joined = changed.select("ad_id", "v.*").join(ads, "ad_id", "left").withColumn("covered", covered)
        now = {"rows": F.col("covered"), **{c: F.when(rule, F.col("covered")).otherwise(0) for c, rule in zip(BREACHES, rules().values())}}
        added = [(value - F.coalesce(c, F.lit(0))).alias(c) for c, value in now.items()]
        joined.select("ad_id", "changed_at", "change_id", *added).write.mode("overwrite").parquet(join_path(work_dir, "changes", f"batch={batch}"))
        current_report(spark, work_dir).write.mode("overwrite").parquet(join_path(work_dir, "reports", f"batch={batch}"))

    run_stream(final, apply, join_path(work_dir, "_checkpoint"), output_mode="update").awaitTermination()
    return current_report(spark, work_dir)
