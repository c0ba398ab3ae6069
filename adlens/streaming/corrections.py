"""Continuous merge of the correction feed into the lifetime table.

State: the final change of every changed ad, in a table bucketed by a hash
of ad_id.  A batch reduces its changes per ad, merges them with the stored
final changes of the buckets it touches, and rewrites those buckets of the
state and of the merged lifetime table.  A change older than the stored final
change of its ad loses the maximum and has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from adlens.operators.reconcile import apply_final_changes, final_changes
from adlens.session import join_path, path_exists
from adlens.sources.schemas import CORRECTIONS_SCHEMA, LIFETIME_COLUMNS, METRICS
from adlens.streaming.merge import (
    stream_path,
    committed,
    mark_committed,
    overwrite_partitions,
    read_partitions,
    run_stream,
    table_exists,
)

# Number of hash buckets of the state and output tables.
BUCKETS = 64


def bucket_of(col: str = "ad_id", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _state_schema(spark: SparkSession) -> StructType:
    fields = [f for f in CORRECTIONS_SCHEMA.fields if f.name in ("ad_id", "changed_at", "change_id", "op", *METRICS)]
    order = ["ad_id", "changed_at", "change_id", "op", *METRICS]
    by_name = {f.name: f for f in fields}
    return StructType([by_name[n] for n in order] + [StructField("bucket", IntegerType(), True)])


class CorrectionMerger:
    """foreachBatch handler applying change batches to the lifetime table."""

    def __init__(self, spark: SparkSession, lifetime: DataFrame, work_dir: str, buckets: int = BUCKETS):
        self.spark = spark
        self.lifetime = lifetime.select(*LIFETIME_COLUMNS)
        self.work_dir = work_dir
        self.buckets = buckets
        self.state_path = join_path(work_dir, "final_changes")
        self.base_path = join_path(work_dir, "base")
        self.table_path = join_path(work_dir, "lifetime")

    def initialise(self) -> None:
        """Write the distinct lifetime rows by bucket, as the base that changes
        apply to and as the starting table."""
        for path in (self.base_path, self.table_path):
            if not path_exists(self.spark, join_path(path, "_SUCCESS")):
                base = self.lifetime.distinct().withColumn("bucket", bucket_of("ad_id", self.buckets))
                base.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed(self.spark, self.work_dir, batch_id):
            return
        changes = final_changes(batch.distinct()).withColumn("bucket", bucket_of("ad_id", self.buckets))
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        if touched:
            schema = _state_schema(self.spark)
            old = read_partitions(self.spark, self.state_path, "bucket", touched, schema)
            both = old.unionByName(changes.select(*schema.fieldNames()))
            merged = both.groupBy("ad_id").agg(
                F.max(F.struct("changed_at", "change_id", "op", *METRICS, "bucket")).alias("_c")
            ).select("ad_id", "_c.*").select(*schema.fieldNames())
            overwrite_partitions(merged, self.state_path, "bucket")
            state = read_partitions(self.spark, self.state_path, "bucket", touched, schema)
            base = self.spark.read.parquet(self.base_path).where(F.col("bucket").isin(touched))
            result = apply_final_changes(base.select(*LIFETIME_COLUMNS), state.drop("bucket"))
            result = result.withColumn("bucket", bucket_of("ad_id", self.buckets))
            # A row without an ad in each touched bucket: one that deletes emptied is rewritten too.
            marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
            overwrite_partitions(result.unionByName(marks, allowMissingColumns=True), self.table_path, "bucket")
        mark_committed(self.spark, self.work_dir, batch_id)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).where(F.col("ad_id").isNotNull()).select(*LIFETIME_COLUMNS)


def corrections_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed (parquet files under ``source``) as a stream."""
    reader = spark.readStream.schema(CORRECTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, options = stream_path(source)
    return reader.options(**options).parquet(path)


def merge_corrections_stream(spark: SparkSession, lifetime: DataFrame, source: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the merge over everything available in ``source`` and return the
    lifetime table.  Rerunning with the same ``work_dir`` resumes."""
    merger = CorrectionMerger(spark, lifetime, work_dir)
    merger.initialise()
    query = run_stream(corrections_stream(spark, source, max_files_per_trigger), merger,
                       join_path(work_dir, "_checkpoint"))
    query.awaitTermination()
    return merger.table()
