"""Statistical building blocks: Student-t tail, exact quantiles, binning.

All of them are Spark expressions or DataFrame plans; nothing is computed on
the driver from row-level data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import col

# Simpson steps used for the Student-t tail integral.
T_TAIL_STEPS = 2000
# Width in the scaled angle u = phi * sqrt(dof) over which the integrand
# cos(u / sqrt(dof)) ** (dof - 1) falls by more than exp(-100), from any start.
T_TAIL_WIDTH = 15.0


def _simpson(lo: Column, hi: Column, f, steps: int) -> Column:
    """Simpson's rule for f over [lo, hi] with an even number of steps."""
    h = (hi - lo) / F.lit(float(steps))

    def weight(i: Column) -> Column:
        return (F.when((i == 0) | (i == steps), F.lit(1.0))
                .when(i % 2 == 1, F.lit(4.0))
                .otherwise(F.lit(2.0)))

    total = F.aggregate(F.sequence(F.lit(0), F.lit(steps)), F.lit(0.0),
                        lambda acc, i: acc + weight(i) * f(lo + i.cast("double") * h))
    return total * h / F.lit(3.0)


def student_t_upper_tail(t: str | Column, dof: str | Column,
                         steps: int = T_TAIL_STEPS) -> Column:
    """P(T > t) for Student's t with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(phi) the density becomes proportional to
    cos(phi) ** (dof - 1), so the tail is the integral of that power from
    atan(t / sqrt(dof)) to pi/2 over twice the integral from 0 to pi/2.  Both
    integrals are taken in u = phi * sqrt(dof), where the integrand has unit
    width for every dof, with Simpson's rule.  Integrating the tail directly
    keeps small p-values accurate (no ``1 - cdf`` cancellation).  Null when t
    or dof is null or dof <= 0.
    """
    t = col(t).cast("double")
    nu = col(dof).cast("double")
    root = F.sqrt(nu)
    u_end = F.lit(math.pi / 2) * root
    u_lo = F.least(F.atan(F.abs(t) / root) * root, u_end)

    def g(u: Column) -> Column:
        return F.pow(F.greatest(F.cos(u / root), F.lit(0.0)), nu - F.lit(1.0))

    tail = _simpson(u_lo, F.least(u_end, u_lo + T_TAIL_WIDTH), g, steps)
    whole = _simpson(F.lit(0.0), F.least(u_end, F.lit(T_TAIL_WIDTH)), g, steps)
    upper = tail / (F.lit(2.0) * whole)
    p = F.when(t >= 0, upper).otherwise(F.lit(1.0) - upper)
    return F.when(t.isNotNull() & (nu > 0), p)


def bin_index(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin of ``value``: [lo + b*w, lo + (b+1)*w), last bin closed.

    A zero width puts every value in bin 0.
    """
    raw = F.floor((value - lo) / width)
    return (F.when(width > 0, F.least(raw, F.lit(bins - 1)))
            .otherwise(F.lit(0))).cast("int")


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


# Rank error bound of the sketch pass of ``linear_quantiles`` is n / accuracy.
QUANTILE_SKETCH_ACCURACY = 100_000


def linear_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: dict[str, float],
                     accuracy: int = QUANTILE_SKETCH_ACCURACY) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group of ``keys``.

    For sorted non-null values x_0..x_{n-1} the quantile q is the value at
    position q(n-1), interpolated between its neighbours.  Returns one row per
    group: the keys, ``n`` and one column per entry of ``probs``.

    Exactness without gathering a whole group in one task: a first pass
    builds a quantile sketch per group (bounded memory, merged map-side) whose
    rank error is at most n/accuracy.  For groups of at least 4*accuracy values
    the sketch brackets rank q(n-1) between two values whose ranks differ by
    about 6n/accuracy; smaller groups take their whole range as the bracket.
    The second pass keeps the distinct values inside each bracket with their
    counts, plus one entry counting the values below it, and a running sum
    over those few entries gives exact ranks.  The number of groups must be
    small (a fixed list of columns or metrics in every caller) because the
    per-group bounds are broadcast.
    """
    from pyspark.sql.window import Window

    keys = list(keys)
    names = list(probs)
    delta = 3.0 / accuracy
    sketch_p = []
    for q in probs.values():
        sketch_p += [max(0.0, q - delta), min(1.0, q + delta)]
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = values.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_p, accuracy).alias("_sk"),
    )
    small = F.col("n") < F.lit(4 * accuracy)
    brackets = [F.col(k) for k in keys]
    for i in range(len(names)):
        brackets += [F.when(small, F.col("_min")).otherwise(F.col("_sk")[2 * i]).alias(f"_lo{i}"),
                     F.when(small, F.col("_max")).otherwise(F.col("_sk")[2 * i + 1]).alias(f"_hi{i}")]
    bounds = stats.select(*brackets)
    # One row per group, and the groups are a fixed list: a bounded broadcast.
    b = F.broadcast(bounds.alias("b"))
    v = values.alias("v")
    joined = v.join(b, null_safe_join_condition(v, b, keys))
    v_ = F.col("_v")
    entries = []
    for i in range(len(names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        entries.append(F.when(v_ < lo, F.struct(F.lit(i).alias("_qi"), F.lit(None).cast("double").alias("_x"))))
        entries.append(F.when((v_ >= lo) & (v_ <= hi), F.struct(F.lit(i).alias("_qi"), v_.alias("_x"))))
    cand = (joined.select(*[F.col(f"v.{k}").alias(k) for k in keys],
                          F.explode(F.array_compact(F.array(*entries))).alias("_e"))
            .select(*keys, "_e._qi", "_e._x"))
    counts = cand.groupBy(*keys, "_qi", "_x").agg(F.count(F.lit(1)).alias("_c"))
    # The null entry holds the count below the bracket and sorts first, so the
    # running sum is the exact rank of every distinct value in the bracket.
    w = (Window.partitionBy(*keys, "_qi").orderBy(F.col("_x").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).where(F.col("_x").isNotNull())
    sized = F.broadcast(stats.select(*keys, "n").alias("s"))
    r = ranked.alias("r")
    rk = r.join(sized, null_safe_join_condition(r, sized, keys))
    q_of = F.element_at(F.array(*[F.lit(float(probs[n])) for n in names]), F.col("_qi") + 1)
    pos = q_of * (F.col("n") - 1).cast("double")
    k0 = F.floor(pos)
    k1 = F.least(k0 + 1, F.col("n") - 1)
    start = F.col("_cum") - F.col("_c")
    end = F.col("_cum") - 1
    picked = rk.groupBy(*[F.col(f"r.{k}").alias(k) for k in keys], F.col("_qi")).agg(
        F.max(F.when((start <= k0) & (k0 <= end), F.col("_x"))).alias("_x0"),
        F.max(F.when((start <= k1) & (k1 <= end), F.col("_x"))).alias("_x1"),
        F.first(pos - k0).alias("_fr"),
    )
    interp = picked.select(*keys, "_qi", (F.col("_x0") + F.col("_fr") * (F.col("_x1") - F.col("_x0"))).alias("_q"))
    wide = interp.groupBy(*keys).agg(*[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(n)
                                       for i, n in enumerate(names)])
    s_ = stats.select(*keys, "n").alias("s2")
    w_ = wide.alias("w")
    out = s_.join(w_, null_safe_join_condition(s_, w_, keys), "left")
    return out.select(*[F.col(f"s2.{k}").alias(k) for k in keys], F.col("n"), *[F.col(f"w.{n}") for n in names])
