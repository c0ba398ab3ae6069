"""Production jobs: each reads its inputs with declared schemas, writes its
tables below an output folder and returns a small report.

Writes are idempotent: partitioned tables are rewritten per partition with
dynamic overwrite from the union of stored and new rows, so a rerun, or a
restart after a stop, gives the same tables.  Replaced tables are written as
a new numbered version next to the old ones; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlens.operators import audience, billing, budget, clustering, daily, day_profiles, hypothesis, quality, reconcile, regression, saved_forest
from adlens.operators.fact import funnel_fact_from_events
from adlens.plans import feed, models
from adlens.session import is_dir, join_path, list_names, path_exists, scratch_path
from adlens.sources.schemas import DAILY_COLUMNS, DAILY_SCHEMA, FOREST_NODES_SCHEMA, LIFETIME_COLUMNS
from adlens.sources.tables import read_declared, read_table
from adlens.streaming.merge import overwrite_partitions, read_partitions, table_exists

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Versioned tables ----------------------------------------------------------

def current_version(spark: SparkSession, root: str) -> int:
    versions = [int(n.split("=", 1)[1]) for n in list_names(spark, root) if n.startswith("version=")]
    return max(versions, default=0)


def version_path(root: str, version: int) -> str:
    return join_path(root, f"version={version:06d}")


def write_new_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    path = version_path(root, current_version(spark, root) + 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(version_path(root, current_version(spark, root)))


# Data quality ----------------------------------------------------------------

def sanity_check_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read the lifetime export with its declared schema (failing on a
    mismatch), count every rule breach and write the report table."""
    report = quality.sanity_report(read_table(spark, base_dir, "ad_performance"))
    report.write.mode("overwrite").parquet(join_path(out_dir, "sanity_report"))
    return spark.read.parquet(join_path(out_dir, "sanity_report"))


# Daily feed ingestion -------------------------------------------------------

def _export_files(spark: SparkSession, source: str) -> list[str]:
    """Export files under ``source``: the path itself when it is one file or
    one written table, else each entry of the folder."""
    if not is_dir(spark, source):
        return [source]
    names = list_names(spark, source)
    if any(n.startswith("part-") or n == "_SUCCESS" for n in names):
        return [source]
    return [join_path(source, n) for n in names if not n.startswith(("_", "."))]


def ingest_daily_job(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Load daily export files not loaded before.

    Rejected rows go with their reason to ``quarantine``; accepted rows,
    normalised and without verbatim repeats, are merged into ``daily``
    (partitioned by stat_date); loaded files are recorded in ``loaded_files``.
    Returns per source_file: rows read, accepted, rejected, repeated.
    """
    loaded_path = join_path(out_dir, "loaded_files")
    done = set()
    if table_exists(spark, loaded_path):
        done = {r["path"] for r in spark.read.parquet(loaded_path).select("path").distinct().collect()}
    files = [f for f in _export_files(spark, source) if f not in done]
    if not files:
        return spark.createDataFrame([], "source_file string, rows_read bigint, accepted bigint, rejected bigint, "
                                         "repeated bigint")
    raw = _union([read_declared(spark, f, DAILY_SCHEMA).select(*DAILY_COLUMNS) for f in files])
    checked = raw.withColumn("reason", daily.rejection_reason())
    rejected = checked.where(F.col("reason").isNotNull()).select(*DAILY_COLUMNS, "reason")
    days = [r["stat_date"] for r in rejected.select("stat_date").distinct().collect()]
    old_q = read_partitions(spark, join_path(out_dir, "quarantine"), "stat_date", days,
                            rejected.schema) if days else None
    if days:
        merged_q = rejected if old_q is None else old_q.unionByName(rejected)
        overwrite_partitions(merged_q.dropDuplicates(), join_path(out_dir, "quarantine"), "stat_date")
    clean = daily.clean_daily(raw)
    days = [r["stat_date"] for r in clean.select("stat_date").distinct().collect()]
    if days:
        old = read_partitions(spark, join_path(out_dir, "daily"), "stat_date", days, DAILY_SCHEMA)
        overwrite_partitions(old.unionByName(clean).dropDuplicates(list(daily.REPORT_KEY)),
                             join_path(out_dir, "daily"), "stat_date")
    report = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    distinct_ok = (clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("_d")))
    report = report.join(distinct_ok, "source_file", "left").select(
        "source_file", "rows_read", "accepted", "rejected",
        (F.col("accepted") - F.coalesce(F.col("_d"), F.lit(0))).alias("repeated")).checkpoint(eager=True)
    spark.createDataFrame([(f,) for f in files], "path string").write.mode("append").parquet(loaded_path)
    return report


# Snapshot of the latest reports --------------------------------------------

def update_latest_snapshot(spark: SparkSession, new_rows: DataFrame, out_dir: str) -> DataFrame:
    """Merge new daily reports into the snapshot of latest reports.

    Only the stat dates present in ``new_rows`` are rewritten: the distinct
    report keys of those dates give the report counts, and the latest report
    of every ad-day of those dates is recomputed from stored and new rows.
    """
    snap_path = join_path(out_dir, "latest_snapshot")
    keys_path = join_path(out_dir, "report_keys")
    rows = new_rows.select(*DAILY_COLUMNS)
    days = [r["stat_date"] for r in rows.select("stat_date").distinct().collect()]
    if not days:
        return spark.read.parquet(snap_path) if table_exists(spark, snap_path) else rows.limit(0)
    snap_schema = daily.latest_reports(rows).schema
    old = read_partitions(spark, snap_path, "stat_date", days, snap_schema).drop("reports")
    merged = daily.latest_reports(old.unionByName(rows), with_count=False)
    key_schema = rows.select(*daily.REPORT_KEY).schema
    keys = read_partitions(spark, keys_path, "stat_date", days, key_schema).unionByName(
        rows.select(*daily.REPORT_KEY)).distinct()
    overwrite_partitions(keys, keys_path, "stat_date")
    counts = read_partitions(spark, keys_path, "stat_date", days, key_schema).groupBy(*daily.DAY_KEY).agg(
        F.count(F.lit(1)).alias("reports"))
    overwrite_partitions(merged.join(counts, list(daily.DAY_KEY)).select(*DAILY_COLUMNS, "reports"),
                         snap_path, "stat_date")
    return spark.read.parquet(snap_path).select(*DAILY_COLUMNS, "reports")


def daily_trend_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the campaign-day trend partitioned by stat_date."""
    trend = daily.daily_funnel_trend(read_table(spark, base_dir, "ad_daily"))
    trend.write.mode("overwrite").partitionBy("stat_date").parquet(join_path(out_dir, "daily_trend"))
    return spark.read.parquet(join_path(out_dir, "daily_trend"))


def lifetime_reconcile_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the ad-by-ad comparison table; return counts per status."""
    cmp = reconcile.lifetime_reconcile(read_table(spark, base_dir, "ad_performance"),
                                       read_table(spark, base_dir, "ad_daily"))
    cmp.write.mode("overwrite").parquet(join_path(out_dir, "lifetime_reconcile"))
    return spark.read.parquet(join_path(out_dir, "lifetime_reconcile")).groupBy("status").count()


def delivery_reconciliation_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the delivery check and log an alert for every file not ok.

    Returns the alerting rows (bounded by the number of export files).
    """
    rec = reconcile.delivery_reconciliation(read_table(spark, base_dir, "deliveries"),
                                            read_table(spark, base_dir, "ad_daily"))
    rec.write.mode("overwrite").parquet(join_path(out_dir, "delivery_reconciliation"))
    alerts = spark.read.parquet(join_path(out_dir, "delivery_reconciliation")).where(F.col("verdict") != "ok")
    for row in alerts.groupBy("verdict").count().collect():
        log.warning("delivery check: %d file(s) with verdict %s", row["count"], row["verdict"])
    return alerts


def day_summaries_job(spark: SparkSession, new_rows: DataFrame, out_dir: str) -> DataFrame:
    """Renew the stored day summaries of the days that ``new_rows`` report on,
    and return all of them."""
    snapshot = update_latest_snapshot(spark, new_rows, out_dir)
    path = join_path(out_dir, "day_summaries")
    touched = new_rows.select("stat_date").distinct()
    overwrite_partitions(day_profiles.day_summaries(snapshot.join(touched, "stat_date", "left_semi")), path, "stat_date")
    return spark.read.parquet(path)


def billing_job(spark: SparkSession, base_dir: str, out_dir: str, now: dt.datetime) -> DataFrame:
    """Write the bills of the months that are still open at ``now`` (UTC) and of
    those never billed; bills of closed months stay as they were written."""
    path = join_path(out_dir, "bills")
    bills = feed.monthly_billing_job(spark, base_dir)
    if table_exists(spark, path):
        kept = spark.read.parquet(path).select("month").distinct().where(F.col("month") < billing.oldest_open_month(now))
        bills = bills.join(kept, "month", "left_anti")
    overwrite_partitions(bills, path, "month")
    return spark.read.parquet(path)


def budget_split_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the split of every campaign's money; return the requests that were
    rejected, with reasons."""
    models.budget_split_job(spark, base_dir).write.mode("overwrite").parquet(join_path(out_dir, "budget_split"))
    checked = budget.validate_requests(read_table(spark, base_dir, "budget_requests"), read_table(spark, base_dir, "campaigns"))
    return checked.where("NOT valid").select("request_id", "reason")


# Corrections ---------------------------------------------------------------

def apply_corrections_job(spark: SparkSession, lifetime_root: str, corrections_path: str) -> DataFrame:
    """Merge the change feed into the current version of the lifetime table
    and write the result as its next version.  Returns the report of changes,
    ignored changes and upserts for unknown ads."""
    from adlens.sources.schemas import CORRECTIONS_SCHEMA

    lifetime = read_current(spark, lifetime_root).select(*LIFETIME_COLUMNS)
    changes = read_declared(spark, corrections_path, CORRECTIONS_SCHEMA)
    report = reconcile.correction_report(lifetime, changes).checkpoint(eager=True)
    merged = reconcile.apply_corrections(lifetime, changes)
    write_new_version(spark, merged, lifetime_root)
    return report


def audience_cost_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the cost table of the audience segments; return how many corrected
    rows it used and how many it left out, by reason."""
    counts = Observation("audience rows")
    corrected = reconcile.apply_corrections(read_table(spark, base_dir, "ad_performance"), read_table(spark, base_dir, "ad_corrections"))
    audience.segment_costs(corrected, counts).write.mode("overwrite").parquet(join_path(out_dir, "audience_costs"))
    return spark.createDataFrame(list(counts.get.items()), "reason string, rows long")


# Models --------------------------------------------------------------------

def regression_job_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit the four forests, save each with its label coding, write held-out
    predictions, and return the score table."""
    ads = read_table(spark, base_dir, "ad_performance")
    coding = regression.fit_label_coding(ads)
    summaries, preds = [], []
    for spec in regression.FOREST_SPECS:
        fitted = regression.train_forest(ads, spec.target, coding)
        fitted.save(join_path(out_dir, "models", spec.target))
        summaries.append(regression.forest_summary(fitted))
        preds.append(regression.held_out_predictions(fitted))
    _union(preds).write.mode("overwrite").parquet(join_path(out_dir, "predictions"))
    scores = _union(summaries)
    scores.write.mode("overwrite").parquet(join_path(out_dir, "scores"))
    return spark.read.parquet(join_path(out_dir, "scores"))


def load_clicks_forest(spark: SparkSession, model_dir: str) -> regression.FittedForest | None:
    path = join_path(model_dir, "Clicks")
    if not path_exists(spark, path):
        return None
    return regression.load_forest(spark, path, "Clicks")


def budget_search_job_run(spark: SparkSession, base_dir: str, out_dir: str,
                          model_dir: str | None = None) -> DataFrame:
    """Validate requests (rejected ones written with reasons), train or load
    the clicks forest, and write the best budget of every valid request."""
    requests = read_table(spark, base_dir, "budget_requests")
    campaigns = read_table(spark, base_dir, "campaigns")
    checked = budget.validate_requests(requests, campaigns)
    checked.where(~F.col("valid")).select("request_id", "reason").write.mode("overwrite").parquet(
        join_path(out_dir, "rejected_requests"))
    fitted = load_clicks_forest(spark, model_dir) if model_dir else None
    if fitted is None:
        fitted = regression.train_forest(read_table(spark, base_dir, "ad_performance"), "Clicks")
    curve = budget.response_curve(requests, campaigns, fitted)
    best = budget.budget_search(curve)
    best.write.mode("overwrite").parquet(join_path(out_dir, "budget_search"))
    return spark.read.parquet(join_path(out_dir, "budget_search"))


def save_clicks_forest(spark: SparkSession, base_dir: str, forests_path: str) -> DataFrame:
    """Train the clicks forest and append it to the saved forests as their next
    version; older versions stay as they are.  Returns its held-out score, no
    row if there was nothing to learn from."""
    nodes = (spark.read.schema(FOREST_NODES_SCHEMA).parquet(forests_path) if table_exists(spark, forests_path)
             else spark.createDataFrame([], FOREST_NODES_SCHEMA))
    version = (saved_forest.newest_version(nodes) or 0) + 1
    ads = read_table(spark, base_dir, "ad_performance")
    saved_forest.next_forest(ads, nodes, scratch_path(spark, "clicks-forest")).write.mode("append").parquet(forests_path)
    saved = spark.read.schema(FOREST_NODES_SCHEMA).parquet(forests_path)
    return saved_forest.compare_versions(ads, saved.where(F.col("model_version") == version))


def saved_budget_search_job(spark: SparkSession, base_dir: str, out_dir: str, model_version: int | None = None) -> DataFrame:
    """Write the best budget of every valid request by a saved forest, and the
    rejected requests with their reasons."""
    checked = budget.validate_requests(read_table(spark, base_dir, "budget_requests"), read_table(spark, base_dir, "campaigns"))
    checked.where("NOT valid").select("request_id", "reason").write.mode("overwrite").parquet(join_path(out_dir, "rejected_requests"))
    path = join_path(out_dir, "saved_budget_search")
    models.budget_search_saved_model(spark, base_dir, model_version).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clustering_job_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit both segmentations; write per-ad labels, the fitted centres with
    their scale factors, and the rows each grouping skipped; return the
    profile table."""
    ads = read_table(spark, base_dir, "ad_performance").persist()
    total = ads.count()
    profiles, centres, skipped = [], [], []
    for g in clustering.GROUPINGS:
        fitted = clustering.fit_kmeans(ads, g)
        labelled = fitted.labelled.persist()
        labelled.select(F.lit(g.name).alias("grouping"), "ad_id", *g.scaled, "cluster").write.mode(
            "overwrite").parquet(join_path(out_dir, "labels", g.name))
        scales = clustering.scale_factors(labelled, g).first()
        for i, c in enumerate(fitted.centres):
            centres.append((g.name, i, [float(x) for x in c], list(g.source),
                            [float(scales[f"s_{s}"]) for s in g.source]))
        skipped.append((g.name, total - labelled.count()))
        profiles.append(clustering.grouping_profile(fitted))
    spark.createDataFrame(centres, "grouping string, cluster int, centre array<double>, features array<string>, "
                                   "scale array<double>").write.mode("overwrite").parquet(join_path(out_dir, "centres"))
    spark.createDataFrame(skipped, "grouping string, skipped_rows bigint").write.mode("overwrite").parquet(
        join_path(out_dir, "skipped"))
    out = _union(profiles)
    out.write.mode("overwrite").parquet(join_path(out_dir, "profiles"))
    return spark.read.parquet(join_path(out_dir, "profiles"))


def age_test_battery_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the six test rows as a report table."""
    rows = hypothesis.age_test_battery(read_table(spark, base_dir, "ad_performance"))
    rows.write.mode("overwrite").parquet(join_path(out_dir, "age_test_battery"))
    return spark.read.parquet(join_path(out_dir, "age_test_battery"))


def funnel_fact_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the event-built funnel fact with the lifetime export's schema."""
    fact = funnel_fact_from_events(read_table(spark, base_dir, "events"), read_table(spark, base_dir, "customer"),
                                   read_table(spark, base_dir, "nation"))
    path = join_path(out_dir, "funnel_fact")
    fact.write.mode("overwrite").parquet(path)
    from adlens.sources.schemas import LIFETIME_SCHEMA

    return read_declared(spark, path, LIFETIME_SCHEMA)
