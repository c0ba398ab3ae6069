"""Ratio features and the preparation steps of the models.

The five funnel ratios (cost per click, click-through, enquiry, sale and
approval rates) are column expressions added in the same projection as the
scan, so they cost no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.columns import CPC_FILL, RATIOS, md5_bucket, ratio_columns


def with_ratios(df: DataFrame, cpc_fill: float | None = CPC_FILL) -> DataFrame:
    """The input with CPC, CTR, TCR, ACR and AR appended."""
    return df.withColumns(ratio_columns(cpc_fill))


def ratio_features(df: DataFrame) -> DataFrame:
    """ad_id and the five ratios of every stored row."""
    return with_ratios(df).select("ad_id", *RATIOS)


def ar_present(df: DataFrame) -> DataFrame:
    """ad_id and AR of the rows that have an approval rate."""
    return with_ratios(df).where(F.col("AR").isNotNull()).select("ad_id", "AR")


def campaign_rates(df: DataFrame, key: str = "xyz_campaign_id") -> DataFrame:
    """Rows and mean enquiry and sale rates per campaign (null is a group)."""
    r = with_ratios(df)
    return r.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.avg("TCR").alias("avg_TCR"),
                              F.avg("ACR").alias("avg_ACR"))


def rates_by_factor(df: DataFrame, factors: Sequence[str] = ("age", "gender", "interest")) -> DataFrame:
    """Rows and mean enquiry and sale rates per factor level (levels as text)."""
    r = with_ratios(df)
    entries = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
                        for f in factors])
    long = r.select(F.explode(entries).alias("_f"), "TCR", "ACR").select("_f.*", "TCR", "ACR")
    return long.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("rows"), F.avg("TCR").alias("avg_TCR"),
                                               F.avg("ACR").alias("avg_ACR"))


AUDIENCE_KEYS = ("xyz_campaign_id", "fb_campaign_id", "age", "gender", "interest")


def audience_ratio_rollup(df: DataFrame, keys: Sequence[str] = AUDIENCE_KEYS) -> DataFrame:
    """Mean of each ratio per audience setting (nulls are values)."""
    r = with_ratios(df)
    return r.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(x).alias(x) for x in RATIOS])


def ratio_by_interest(df: DataFrame, key: str = "interest") -> DataFrame:
    """Per interest and ratio: n, mean, min and max of the non-null values."""
    r = with_ratios(df)
    aggs = []
    for i, x in enumerate(RATIOS):
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_a{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    wide = r.groupBy(key).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(x).alias("ratio"), F.col(f"_n{i}").alias("n"), F.col(f"_a{i}").alias("mean"),
                             F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
                    for i, x in enumerate(RATIOS)])
    return wide.select(key, F.explode(arr).alias("_x")).select(key, "_x.*")


def string_index(df: DataFrame, columns: Sequence[str] = ("age", "gender")) -> DataFrame:
    """Code labels by descending frequency, ties by label (code-point order).

    The window runs over the distinct labels of one column, not over rows.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns])
    labels = (df.select(F.explode(entries).alias("_l")).select("_l.*").where(F.col("label").isNotNull())
              .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return labels.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def standardize(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Divide each column by its sample standard deviation (no centring).

    The deviations are scalar subqueries: computed once and inlined, null
    where the deviation is 0 or undefined.
    """
    out = df
    for c, n in zip(columns, names):
        s = df.select(F.stddev_samp(c)).scalar()
        out = out.withColumn(n, F.when(s > 0, F.col(c) / s))
    return out


def scaled_cpc_ctr(df: DataFrame) -> DataFrame:
    """Rows with a click-through rate, CPC and CTR scaled by their deviation."""
    base = with_ratios(df).where(F.col("CTR").isNotNull())
    return standardize(base, ["CPC", "CTR"], ["cpc_scaled", "ctr_scaled"])


def hash_split(df: DataFrame, key: str = "ad_id", seed: int = 0, share: int = 80) -> DataFrame:
    """'train' when md5('<key>:<seed>') bucket < share, else 'test'.

    Depends only on the key, so the split is the same for any layout and all
    rows of a key share it.
    """
    return df.withColumn("split", F.when(md5_bucket(key, seed) < share, F.lit("train")).otherwise(F.lit("test")))
