"""Smoothed two-dimensional densities of pairs of columns.

The kernel of a pair is a bell with the shape of the data: wide where they are
wide, slanted where they are correlated.  Measured as its distance from the
regression line instead of its own value, y no longer leans on x, and the bell is
the product of one along x and one along that distance.  So values are gathered
in narrow bins and smoothed along one axis, then along the other: a bin feeds only
the few grid columns near it, and each column only the points near that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import nan_as_null

POINTS = 200
BIN_SHARE = 0.1  # width of a bin in bandwidths; a bin counts at the mean of its values
REACH = 6.0  # bandwidths from a bin to the farthest point that it feeds
MARGIN = 3.0  # bandwidths that the grid extends beyond the values
STRAIGHT = 1e-9  # pairs with a correlation this close to 1 or -1 have no surface

_SHAPE = ("pair int, x string, y string, n long, x_start double, x_step double, y_start double, y_step double, "
          "x_mean double, y_mean double, slope double, x_width double, y_width double")


def _shapes(df: DataFrame, pairs: list[tuple[str, str]], points: int) -> list[tuple]:
    """Grid and kernel of each pair that has a surface, from one pass over ``df``."""
    sums = []
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
        sums.append(F.struct(F.count(a), F.avg(a), F.avg(b), F.var_samp(a), F.var_samp(b), F.covar_samp(a, b), F.min(a), F.max(a), F.min(b), F.max(b)))
    shapes = []
    for number, ((x, y), found) in enumerate(zip(pairs, df.agg(*sums).first())):
        n, x_mean, y_mean, x_var, y_var, together, x_low, x_high, y_low, y_high = found
        if n < 3 or not x_var or not y_var or 1 - abs(together) / math.sqrt(x_var * y_var) <= STRAIGHT:
            continue
        width = n ** (-1 / 6)
        grids = []
        for low, high, var in ((x_low, x_high, x_var), (y_low, y_high, y_var)):
            edge = MARGIN * width * math.sqrt(var)
            grids += [low - edge, (high - low + 2 * edge) / (points - 1)]
        slope = together / x_var
        shapes.append((number, x, y, n, *grids, x_mean, y_mean, slope, width * math.sqrt(x_var), width * math.sqrt(y_var - slope * together)))
    return shapes


def _near(centre: Column, start: str, step: str, width: str, points: int) -> Column:
    """The grid points that a value at ``centre`` reaches."""
    first = F.greatest(F.lit(0), F.ceil((centre - REACH * F.col(width) - F.col(start)) / F.col(step)).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((centre + REACH * F.col(width) - F.col(start)) / F.col(step)).cast("int"))
    return F.when(first <= last, F.sequence(first, last))


def _bell(distance: Column, width: str) -> Column:
    return F.exp(-0.5 * F.pow(distance / F.col(width), F.lit(2.0)))


def pair_density(df: DataFrame, columns: Sequence[str], points: int = POINTS) -> DataFrame:
    """Density of every pair of ``columns`` on a grid of ``points`` by ``points``.

    A pair uses the rows that have both values (NaN as null).  Pairs with fewer
    than three such rows, a constant column or a perfect correlation give no rows."""
    values = df.select(*(nan_as_null(c).alias(c) for c in columns))
    shapes = _shapes(values, list(combinations(columns, 2)), points)
    # One row per pair of columns: a bounded broadcast.
    shape = F.broadcast(df.sparkSession.createDataFrame(shapes, _SHAPE))

    cells = []
    for number, x, y, *_, x_mean, y_mean, slope, x_width, y_width in shapes:
        aside = F.col(x) - x_mean
        off = F.col(y) - y_mean - slope * aside  # distance from the regression line
        bins = [F.floor(v / (BIN_SHARE * width)).alias(name) for v, width, name in ((aside, x_width, "x_bin"), (off, y_width, "y_bin"))]
        cells.append(F.when(off.isNotNull(), F.struct(F.lit(number).alias("pair"), *bins, F.col(x).alias("at"), off.alias("off"))))
    cells = F.array_compact(F.array(*cells)) if cells else F.array().cast("array<struct<pair:int,x_bin:long,y_bin:long,at:double,off:double>>")
    binned = values.select(F.inline(cells)).groupBy("pair", "x_bin", "y_bin").agg(F.count("*").alias("k"), F.avg("at").alias("at"), F.avg("off").alias("off"))

    along_x = binned.join(shape, "pair").withColumn("x_point", F.explode(_near(F.col("at"), "x_start", "x_step", "x_width", points)))
    x_value = F.col("x_start") + F.col("x_point") * F.col("x_step")
    weight = F.col("k") * _bell(x_value - F.col("at"), "x_width")
    columns_ = along_x.select("pair", "x_point", "y_bin", "off", weight.alias("weight")).groupBy("pair", "x_point", "y_bin").agg(
        F.sum("weight").alias("weight"), (F.sum(F.col("weight") * F.col("off")) / F.sum("weight")).alias("off"))

    centre = F.col("y_mean") + F.col("slope") * (x_value - F.col("x_mean")) + F.col("off")
    along_y = columns_.join(shape, "pair").withColumn("centre", centre).withColumn(
        "y_point", F.explode(_near(F.col("centre"), "y_start", "y_step", "y_width", points)))
    y_value = F.col("y_start") + F.col("y_point") * F.col("y_step")
    height = F.sum(F.col("weight") * _bell(y_value - F.col("centre"), "y_width"))
    reached = along_y.groupBy("pair", "x_point", "y_point").agg(height.alias("height"))

    axis = F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    grid = df.sparkSession.createDataFrame(shapes, _SHAPE).withColumn("x_point", axis).withColumn("y_point", axis)
    volume = F.col("n") * 2 * math.pi * F.col("x_width") * F.col("y_width")
    return grid.join(reached, ["pair", "x_point", "y_point"], "left").select(
        "x", "y", "x_point", "y_point", "n", x_value.alias("x_value"), y_value.alias("y_value"),
        (F.coalesce("height", F.lit(0.0)) / volume).alias("density"))
