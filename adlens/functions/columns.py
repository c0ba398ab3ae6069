"""Column expressions: missing values, ratios, audience text, hashing.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical age bands and genders of the platform export.
AGE_BANDS = ("30-34", "35-39", "40-44", "45-49")
GENDERS = ("M", "F")

# Ratio names in report order.
RATIOS = ("CPC", "CTR", "TCR", "ACR", "AR")
# Value a missing cost per click is replaced with.
CPC_FILL = 10.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """A double column with NaN read as null."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def is_missing(c: str | Column, floating: bool) -> Column:
    """Null, or NaN for floating columns (text is never NaN)."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``num * scale / den``; null when a side is null, NaN, or ``den`` is 0."""
    n = nan_as_null(num)
    if scale != 1.0:
        n = n * F.lit(scale)
    return F.try_divide(n, nan_as_null(den))


def ratio_columns(cpc_fill: float | None = CPC_FILL) -> dict[str, Column]:
    """The five funnel ratios of an ad row.

    CPC = Spent / Clicks, CTR = Clicks*100 / Impressions,
    TCR = Total_Conversion*100 / Impressions,
    ACR = Approved_Conversion*100 / Impressions,
    AR = Approved_Conversion*100 / Total_Conversion.
    A ratio is null when a side is missing or the divisor is zero; a missing
    CPC is then replaced with ``cpc_fill`` (None keeps it null).
    """
    cpc = safe_ratio("Spent", "Clicks")
    if cpc_fill is not None:
        cpc = F.coalesce(cpc, F.lit(float(cpc_fill)))
    return {
        "CPC": cpc,
        "CTR": safe_ratio("Clicks", "Impressions", 100.0),
        "TCR": safe_ratio("Total_Conversion", "Impressions", 100.0),
        "ACR": safe_ratio("Approved_Conversion", "Impressions", 100.0),
        "AR": safe_ratio("Approved_Conversion", "Total_Conversion", 100.0),
    }


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def canonical_age(c: str | Column = "age") -> Column:
    """Age band text trimmed, with an en dash read as a hyphen."""
    return F.translate(trim_space(c), "–", "-")


def canonical_gender(c: str | Column = "gender") -> Column:
    """Gender trimmed with case ignored: m/male give M, f/female give F."""
    t = trim_space(c)
    low = F.lower(t)
    return (F.when(low.isin("m", "male"), F.lit("M"))
            .when(low.isin("f", "female"), F.lit("F"))
            .otherwise(t))


def valid_age(c: Column) -> Column:
    return c.isin(*AGE_BANDS)


def valid_gender(c: Column) -> Column:
    return c.isin(*GENDERS)


def md5_bucket(key: str | Column, seed: int | str, modulus: int = 100) -> Column:
    """Bucket of a key from the first 8 hex digits of md5('<key>:<seed>').

    The same key always lands in the same bucket, whatever the layout of the
    data, so splits made with it are reproducible.
    """
    text = F.concat(col(key).cast("string"), F.lit(f":{seed}"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(modulus))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def as_text(c: str | Column) -> Column:
    """A value written as text (integers in plain decimal)."""
    return col(c).cast("string")
