"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from adlens.session import scratch_path, shared_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` as stored rows: computed once, and safe from lost executors."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


class Scratch:
    """Tables of one computation; leaving the ``with`` block deletes them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = scratch_path(spark, name)
        self._count = 0
        self._replaceable = ""

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and read it back.

        Spark deletes shuffle files once the plan that made them is collected
        as garbage; without the hint, disks would hold those of many steps.
        """
        path = f"{self._path}/{self._count}"
        self._count += 1
        frame.write.parquet(path)
        gc.collect()
        self._spark.sparkContext._jvm.System.gc()
        return self._spark.read.schema(frame.schema).parquet(path)

    def replace(self, frame: DataFrame) -> DataFrame:
        """Store ``frame``, then delete the table that the last call made: for the
        steps of a loop, each of which needs only the one before."""
        stored, old = self.store(frame), self._replaceable
        self._replaceable = f"{self._path}/{self._count - 1}"
        if old:
            self._delete(old)
        return stored

    def _delete(self, name: str) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._delete(self._path)
