"""Shared machinery of the streaming merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import join_path, list_names, path_exists, write_marker


def committed(spark: SparkSession, work_dir: str, batch_id: int) -> bool:
    return path_exists(spark, join_path(work_dir, "_commits", str(batch_id)))


def mark_committed(spark: SparkSession, work_dir: str, batch_id: int) -> None:
    write_marker(spark, join_path(work_dir, "_commits", str(batch_id)))


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, join_path(path, "_SUCCESS")) or any(
        n.startswith("part-") or "=" in n for n in list_names(spark, path))


def read_partitions(spark: SparkSession, path: str, column: str, values: list, schema) -> DataFrame:
    """Rows of a table partitioned by ``column`` whose value is in ``values``
    (partition pruning); empty when the table does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(column).isin(values))


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions present in ``df``; others stay untouched.

    The frame is checkpointed first (reliable storage named by the session's
    checkpoint folder), so a batch that reads and rewrites the same
    partitions has no lineage back to the files being replaced.
    """
    stable = df.checkpoint(eager=True)
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Start a foreachBatch query; with ``available_now`` it processes what
    is present and stops, otherwise it runs on a processing-time trigger."""
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_path(source: str) -> tuple[str, dict[str, str]]:
    """Path and reader options for a file stream over ``source``.

    ``source`` is a folder of feed files or a single parquet file.  A file
    stream watches folders, so a single file is named by a one-file glob with
    its folder as the base path.
    """
    src = source.rstrip("/")
    if src.endswith(".parquet"):
        folder, name = src.rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]", {"basePath": folder}
    return source, {}
