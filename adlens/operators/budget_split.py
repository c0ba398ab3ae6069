"""Splitting a campaign's money over its audience segments.

Money goes where the next unit buys most clicks.  Seen as a curve of clicks over
budget, a segment only ever stops at the corners of the curve's upper hull, and
the slopes between them fall.  So all segments' steps can be put in one order, the
steepest first, and a campaign takes steps until its money is spent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import nan_as_null

SEGMENT = ("xyz_campaign_id", "age", "gender", "interest")
SHARE = 0.75


def hull_steps(budgets: list[int], clicks: list[float]) -> list[tuple[int, float]]:
    """The rising corners of the upper hull from (0, 0), points on an edge
    included; ``budgets`` ascend."""
    corners = [(0, 0.0)]
    for x, y in zip(budgets, clicks):
        while len(corners) > 1:
            (x0, y0), (x1, y1) = corners[-2:]
            if (y1 - y0) * (x - x1) >= (y - y1) * (x1 - x0):
                break
            corners.pop()
        if y > corners[-1][1]:
            corners.append((x, y))
    return corners[1:]


def _hulls(options: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in options:
        yield batch.map(lambda points: [{"budget": x, "clicks": y} for x, y in hull_steps([p["budget"] for p in points], [p["clicks"] for p in points])])


def split_budgets(options: DataFrame, campaigns: DataFrame, share: float = SHARE) -> DataFrame:
    """Per segment of ``options`` (segment, budget, predicted_clicks): the budget it
    gets, and the clicks that this buys.

    A campaign spends ``share`` of what its segments asked for at most, and no
    more than its cap.  Equal options count once, so repeated requests change
    nothing."""
    options = options.where("budget > 0").groupBy(*SEGMENT, "budget").agg(F.max("predicted_clicks").alias("clicks"))
    segments = options.groupBy(*SEGMENT).agg(F.max("budget").alias("asked"), F.sort_array(F.collect_list(F.struct("budget", "clicks"))).alias("options"))
    cap = campaigns.groupBy("xyz_campaign_id").agg(F.max(nan_as_null("budget_cap")).alias("cap"))
    money = segments.groupBy("xyz_campaign_id").agg(F.sum("asked").alias("asked")).join(cap, "xyz_campaign_id", "left").select(
        "xyz_campaign_id", F.least(F.col("asked") * share, "cap").alias("money"))

    hulls = F.pandas_udf(_hulls, "array<struct<budget int, clicks double>>")
    corners = segments.select(*SEGMENT, F.posexplode(hulls("options")).alias("place", "corner"))
    segment = Window.partitionBy(*SEGMENT).orderBy("place")
    gained = lambda field: F.col(f"corner.{field}") - F.coalesce(F.lag(f"corner.{field}").over(segment), F.lit(0))
    steps = corners.select(*SEGMENT, "corner", gained("budget").alias("cost"), gained("clicks").alias("clicks"))
    steepest = Window.partitionBy("xyz_campaign_id").orderBy(F.desc(F.col("clicks") / F.col("cost")), *SEGMENT[1:], "corner.budget")
    spent = F.sum("cost").over(steepest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = steps.withColumn("spent", spent).join(money, "xyz_campaign_id").where("spent <= money").groupBy(*SEGMENT).agg(F.max("corner").alias("got"))
    return segments.join(taken, list(SEGMENT), "left").select(
        *SEGMENT, F.coalesce("got.budget", F.lit(0)).alias("budget"), F.coalesce("got.clicks", F.lit(0.0)).alias("predicted_clicks"))
