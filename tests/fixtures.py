"""Small hand-built frames with the awkward rows the operators must handle.

All values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.schemas import DAILY_SCHEMA, LIFETIME_SCHEMA

NAN = float("nan")


def ads_small(spark: SparkSession) -> DataFrame:
    """One clean row, zero spend with impressions, more clicks than
    impressions, conversions without clicks, an exact duplicate pair, and
    rows with nulls and NaN spend."""
    rows = [
        (1, 916, 101, "30-34", "M", 15, 1000, 10, 12.5, 2, 1),
        (2, 916, 101, "30-34", "M", 15, 500, 0, 0.0, 0, 0),
        (3, 936, 102, "35-39", "F", 16, 5, 9, 3.0, 1, 1),
        (4, 936, 103, "40-44", "F", 16, 300, 0, 0.0, 2, 3),
        (5, 1178, 104, "45-49", "M", 20, 800, 4, 2.0, 1, 0),
        (5, 1178, 104, "45-49", "M", 20, 800, 4, 2.0, 1, 0),
        (6, None, None, None, None, None, None, None, NAN, None, None),
        (7, 1178, 104, " 45-49", "m", 20, 0, 0, -1.5, 0, 0),
    ]
    return spark.createDataFrame(rows, LIFETIME_SCHEMA)


def daily_rows(spark: SparkSession) -> DataFrame:
    """Two ads over three days with a restatement, a verbatim repeat, a late
    row and an older report arriving after a newer one."""
    import datetime as dt

    d = dt.date
    t = dt.datetime
    base = ("f1", )
    rows = [
        (1, d(2026, 1, 1), 916, 101, "30-34", "M", 15, 100, 2, 1.0, 0, 0, t(2026, 1, 2, 1), "f1"),
        (1, d(2026, 1, 1), 916, 101, "30-34", "M", 15, 120, 3, 1.5, 1, 0, t(2026, 1, 5, 1), "f2"),
        (1, d(2026, 1, 2), 916, 101, "30-34", "M", 15, 90, 1, 0.5, 0, 0, t(2026, 1, 3, 1), "f1"),
        (1, d(2026, 1, 2), 916, 101, "30-34", "M", 15, 90, 1, 0.5, 0, 0, t(2026, 1, 3, 1), "f1"),
        (1, d(2026, 1, 4), 916, 101, "30-34", "M", 15, 70, None, 0.4, 0, 0, t(2026, 1, 20, 1), "f3"),
        (2, d(2026, 1, 1), 936, 102, "35-39", "F", 16, 50, 1, NAN, 0, 0, t(2026, 1, 2, 5), "f1"),
        (2, d(2026, 1, 2), 936, 102, "35-39", "F", 16, 60, 2, 2.0, 1, 1, t(2026, 1, 9, 5), "f3"),
        (2, d(2026, 1, 2), 936, 102, "35-39", "F", 16, 55, 1, 1.0, 0, 0, t(2026, 1, 3, 5), "f2"),
    ]
    assert base
    return spark.createDataFrame(rows, DAILY_SCHEMA)
