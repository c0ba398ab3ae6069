"""Data-quality checks on the lifetime ad export.

Each check reads the table once; the rule families are fused into single
conditional aggregates instead of one job per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from adlens.functions.columns import is_missing, nan_as_null
from adlens.session import stored
from adlens.sources.schemas import COUNTS, METRICS

# Pairwise funnel-order rules: (left, right) breaks when left > right.
FUNNEL_ORDER_RULES = (
    ("Clicks", "Impressions"),
    ("Total_Conversion", "Clicks"),
    ("Approved_Conversion", "Clicks"),
    ("Total_Conversion", "Impressions"),
    ("Approved_Conversion", "Impressions"),
    ("Approved_Conversion", "Total_Conversion"),
)
# Rules whose breaking rows are listed.
LISTED_ORDER_RULES = (("Clicks", "Impressions"), ("Approved_Conversion", "Total_Conversion"))
TOP_N = 20


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def row_count(df: DataFrame) -> DataFrame:
    """Number of stored rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Columns in stored order with their Spark SQL type names."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType([
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ])
    return df.sparkSession.createDataFrame(rows, schema)


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns), one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(c, _floating(df, c))).alias(c) for c in cols])
    long = agg.unpivot(["_rows"], cols, "column_name", "missing")
    return long.select("column_name", "missing", F.col("_rows").alias("rows"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Stored rows, distinct rows (null equals null, NaN equals NaN), excess."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    out = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"))
    return out.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("excess_rows"))


def repeated_key_rows(df: DataFrame, key: str = "fb_campaign_id",
                      columns: Sequence[str] = ("xyz_campaign_id", "fb_campaign_id", "gender",
                                                "age", "interest", "Spent")) -> DataFrame:
    """Rows whose non-null ``key`` occurs in at least two stored rows.

    A left-semi join against the repeated keys, one row each.  They are stored
    first, so Spark knows their size: it broadcasts a short list, and with a long
    one it shuffles both sides and splits the rows of a key that has too many.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select(key))
    return df.join(stored(repeated, "repeated-keys"), key, "left_semi").select(*columns)


def dependency_check(df: DataFrame, key: str = "fb_campaign_id",
                     dependents: Sequence[str] = ("xyz_campaign_id", "age", "gender", "interest"),
                     names: Sequence[str] = ("campaigns", "ages", "genders", "interests")) -> DataFrame:
    """Per non-null key: rows and distinct non-null values of each dependent.

    Distinct values are counted from a first aggregation on (key, dependent
    values), so rows of a hot key are combined map-side before any shuffle.
    """
    combos = (df.where(F.col(key).isNotNull()).groupBy(key, *dependents)
              .agg(F.count(F.lit(1)).alias("_c")))
    out = combos.groupBy(key).agg(
        F.sum("_c").cast("long").alias("rows"),
        *[F.count_distinct(d).alias(n) for d, n in zip(dependents, names)],
    )
    consistent = F.lit(True)
    for n in names:
        consistent = consistent & (F.col(n) <= 1)
    return out.select(key, "rows", *names, consistent.alias("consistent"))


def metrics_long(df: DataFrame, metrics: Sequence[str] = METRICS, id_col: str = "ad_id") -> DataFrame:
    """(metric, id, value) for every non-missing metric value, NaN dropped."""
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), nan_as_null(m).alias("value")) for m in metrics])
    return (df.select(F.col(id_col), F.explode(arr).alias("_m"))
            .select("_m.metric", id_col, "_m.value").where(F.col("value").isNotNull()))


def top_outliers(df: DataFrame, n: int = TOP_N, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The n largest values of each metric, ties by ad_id ascending.

    The rank filter lets Spark keep only n rows per metric in each task before
    the shuffle, so the final ranking sees at most n rows per input partition.
    """
    long = metrics_long(df, metrics)
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("ad_id").asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("metric", F.col("rank").cast("int"), "ad_id", "value")


def _zero_spend(metric_positive: Column) -> Column:
    spent = nan_as_null("Spent")
    return spent.isNotNull() & (spent == 0) & F.coalesce(metric_positive, F.lit(False))


def zero_spend_conditions(counts: Sequence[str] = COUNTS) -> dict[str, Column]:
    """Zero spend with funnel activity: 'any' and one rule per count."""
    any_pos = F.lit(False)
    for m in counts:
        any_pos = any_pos | F.coalesce(F.col(m) > 0, F.lit(False))
    rules = {"any": _zero_spend(any_pos)}
    for m in counts:
        rules[m] = _zero_spend(F.col(m) > 0)
    return rules


def order_conditions(rules=FUNNEL_ORDER_RULES) -> dict[str, Column]:
    """Funnel-order breaches; a null side is no breach."""
    return {f"{a}>{b}": F.coalesce(F.col(a) > F.col(b), F.lit(False)) for a, b in rules}


def count_rules(df: DataFrame, rules: dict[str, Column], name_col: str = "rule") -> DataFrame:
    """Rows meeting each named condition, all rules in one pass."""
    names = list(rules)
    agg = df.agg(*[F.count_if(rules[n]).alias(f"_r{i}") for i, n in enumerate(names)])
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"_r{i}").alias("violations"))
                    for i, n in enumerate(names)])
    return agg.select(F.explode(arr).alias("_x")).select("_x.*")


def zero_spend_rules(df: DataFrame) -> DataFrame:
    return count_rules(df, zero_spend_conditions())


def funnel_rules(df: DataFrame) -> DataFrame:
    return count_rules(df, order_conditions())


def funnel_violation_rows(df: DataFrame, rules=LISTED_ORDER_RULES) -> DataFrame:
    """One row per stored row and broken rule, rule name first; one scan."""
    conds = order_conditions(rules)
    names = F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()])
    return (df.select(F.explode(F.array_compact(names)).alias("rule"), *df.columns))


def sanity_report(df: DataFrame) -> DataFrame:
    """Every quality check of the lifetime export as (check, violations, checked_rows).

    One read of the table: rows are grouped by every column (copies combine
    inside each input partition before the shuffle), and every check is a
    sum over those groups weighted by their copy counts, so missing values,
    zero-spend and funnel-order rules, duplicates and the row count come
    from one aggregation.  Repeated audiences group the same groups once
    more by audience id; both branches share the one shuffle of the table.
    """
    checks: dict[str, Column] = {}
    for c in df.columns:
        checks[f"missing:{c}"] = is_missing(c, _floating(df, c))
    zs = zero_spend_conditions()
    checks["zero_spend_any"] = zs["any"]
    for m in COUNTS:
        checks[f"zero_spend:{m}"] = zs[m]
    for name, cond in order_conditions().items():
        checks[f"order:{name}"] = cond
    names = list(checks)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    stats = groups.agg(*[F.coalesce(F.sum(F.when(checks[n], copies)), F.lit(0)).alias(f"_r{i}")
                         for i, n in enumerate(names)],
                       F.coalesce(F.sum(copies), F.lit(0)).alias("_rows"),
                       F.count(F.lit(1)).alias("_distinct"))
    # The audience conditions sit inside the sums, not in filters, so the
    # optimizer does not push them into this branch's scan and both branches
    # keep the same shuffle of the table.
    per_audience = groups.groupBy("fb_campaign_id").agg(F.sum(copies).alias("_c"))
    repeated = per_audience.select(F.coalesce(F.sum(F.when(
        F.col("fb_campaign_id").isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0))).scalar()
    entries = [F.struct(F.lit(n).alias("check"), F.col(f"_r{i}").alias("violations")) for i, n in enumerate(names)]
    entries.append(F.struct(F.lit("duplicate_rows").alias("check"),
                            (F.col("_rows") - F.col("_distinct")).alias("violations")))
    entries.append(F.struct(F.lit("repeated_audience_rows").alias("check"), repeated.alias("violations")))
    out = stats.select(F.explode(F.array(*entries)).alias("_x"), F.col("_rows"))
    return out.select(F.col("_x.check").alias("check"), F.col("_x.violations").cast("long").alias("violations"),
                      F.col("_rows").cast("long").alias("checked_rows"))


def segment_rows(df: DataFrame, campaign: int, age: str, gender: str, interest: int) -> DataFrame:
    """Rows of one audience segment; text compares exactly, nulls never match."""
    return df.where((F.col("xyz_campaign_id") == F.lit(campaign)) & (F.col("age") == F.lit(age))
                    & (F.col("gender") == F.lit(gender)) & (F.col("interest") == F.lit(interest)))


def project_metrics(df: DataFrame) -> DataFrame:
    return df.select("ad_id", *METRICS)


