"""Monthly bills that stay as they are once their month has closed.

A month closes some days into the next one.  A report counts in the month of its
day, or, if that has closed before it comes in, in the first month still open.  A
restatement within the month replaces the report; one that comes later adds the
difference to a later bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import nan_as_null, utc_date
from adlens.operators.daily import distinct_reports

OPEN_DAYS = 5  # whole days of the next month on which a month is still open


def month_of(day: str | Column) -> Column:
    return F.trunc(day, "month")


def oldest_open_month(now: dt.datetime) -> dt.date:
    """The first month that is still open at ``now`` (UTC)."""
    return (now - dt.timedelta(days=OPEN_DAYS)).date().replace(day=1)


def monthly_bills(daily: DataFrame) -> DataFrame:
    """Per campaign and month: spend ``billed`` for ad-days counted first,
    ``corrections`` of earlier bills, and the ``amount`` of both."""
    month = F.greatest(month_of("stat_date"), month_of(F.date_sub(utc_date("reported_at"), OPEN_DAYS)))
    report = F.struct("reported_at", "xyz_campaign_id", F.coalesce(nan_as_null("Spent"), F.lit(0.0)).alias("spent"))
    counted = distinct_reports(daily, ("xyz_campaign_id", "Spent")).groupBy("ad_id", "stat_date", month.alias("month")).agg(F.max(report).alias("now"))
    before = F.lag("now").over(Window.partitionBy("ad_id", "stat_date").orderBy("month"))
    counted = counted.withColumn("before", before)
    first = F.col("before").isNull()
    cents = lambda column, when: F.when(when, column.cast("decimal(18,6)")).otherwise(0)  # whole numbers add up the same in any order
    entry = lambda report, spent: F.struct(report["xyz_campaign_id"].alias("xyz_campaign_id"), cents(spent, first).alias("billed"), cents(spent, ~first).alias("corrections"))
    entries = F.array(entry(F.col("now"), F.col("now.spent")), F.when(~first, entry(F.col("before"), -F.col("before.spent"))))
    bills = counted.select("month", F.inline(F.array_compact(entries))).groupBy("xyz_campaign_id", "month").agg(
        F.sum("billed").alias("billed"), F.sum("corrections").alias("corrections"))
    money = lambda column: F.round(column, 2).cast("double")
    return bills.select("xyz_campaign_id", "month", money(F.col("billed")).alias("billed"), money(F.col("corrections")).alias("corrections"),
                        money(F.col("billed") + F.col("corrections")).alias("amount"))
