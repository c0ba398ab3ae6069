"""Loading export files: the lifetime CSV export and the daily export files.

Files are read with their declared schema, never inferring types.  A line
whose value does not fit its type is not silently nulled: the reader keeps
the raw line, and the line goes to a quarantine table instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adlens.sources.schemas import LIFETIME_COLUMNS, LIFETIME_SCHEMA

CORRUPT = "_raw_line"


@dataclass
class LoadResult:
    rows: DataFrame
    quarantine: DataFrame
    report: DataFrame


def read_lifetime_csv(spark: SparkSession, path: str) -> LoadResult:
    """Read a headed CSV export of the eleven lifetime columns.

    Text keeps its case and white space, ``NaN`` stays NaN, empty fields are
    null.  Lines that do not parse land in ``quarantine`` with the raw line.
    """
    schema = StructType(LIFETIME_SCHEMA.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("enforceSchema", False).option("nanValue", "NaN").csv(path))
    # Cache-free split: the parse result is checkpointed once so the rows and
    # the quarantine come from the same read.
    parsed = raw.checkpoint(eager=True)
    rows = parsed.where(F.col(CORRUPT).isNull()).select(*LIFETIME_COLUMNS)
    quarantine = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    report = parsed.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count_if(F.col(CORRUPT).isNull()).alias("rows_loaded"),
                        F.count_if(F.col(CORRUPT).isNotNull()).alias("rows_rejected"))
    return LoadResult(rows, quarantine, report)


def write_lifetime_csv(df: DataFrame, path: str) -> None:
    """Write lifetime rows as a headed CSV export, text unchanged."""
    (df.select(*LIFETIME_COLUMNS).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nanValue", "NaN").option("emptyValue", "").csv(path))


def load_lifetime_export(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the CSV export into a typed parquet table; quarantine bad lines.

    Returns the report (rows read, loaded, rejected).  Loading the same file
    again rewrites the same table.
    """
    res = read_lifetime_csv(spark, csv_path)
    res.rows.write.mode("overwrite").parquet(table_path)
    res.quarantine.write.mode("overwrite").parquet(quarantine_path)
    return res.report
