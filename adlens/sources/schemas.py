"""Declared schemas of the advertising tables.

Types are declared, never inferred: the lifetime export and the daily feed
keep the platform's column spelling (``Impressions``, ``Spent`` ...).
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The five funnel metrics of every ad row, in export order of reporting.
METRICS = ("Impressions", "Clicks", "Spent", "Total_Conversion", "Approved_Conversion")
# The four integer funnel counts.
COUNTS = ("Impressions", "Clicks", "Total_Conversion", "Approved_Conversion")
# Audience and campaign columns profiled as factors.
FACTORS = ("xyz_campaign_id", "age", "gender", "interest")

AUDIENCE_FIELDS = (
    ("xyz_campaign_id", IntegerType()),
    ("fb_campaign_id", LongType()),
    ("age", StringType()),
    ("gender", StringType()),
    ("interest", IntegerType()),
)
METRIC_FIELDS = (
    ("Impressions", LongType()),
    ("Clicks", LongType()),
    ("Spent", DoubleType()),
    ("Total_Conversion", LongType()),
    ("Approved_Conversion", LongType()),
)

# Lifetime results per ad: the eleven-column export.
LIFETIME_SCHEMA = _schema(("ad_id", LongType()), *AUDIENCE_FIELDS, *METRIC_FIELDS)
LIFETIME_COLUMNS = tuple(f.name for f in LIFETIME_SCHEMA.fields)

# Daily insights feed: one row per ad, day and report.
DAILY_SCHEMA = _schema(
    ("ad_id", LongType()),
    ("stat_date", DateType()),
    *AUDIENCE_FIELDS,
    *METRIC_FIELDS,
    ("reported_at", TimestampType()),
    ("source_file", StringType()),
)
DAILY_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)

# Change feed on lifetime results.
CORRECTIONS_SCHEMA = _schema(
    ("change_id", LongType()),
    ("ad_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampType()),
    ("Impressions", LongType()),
    ("Clicks", LongType()),
    ("Spent", DoubleType()),
    ("Total_Conversion", LongType()),
    ("Approved_Conversion", LongType()),
    ("reason", StringType()),
)

# Log of export files received.
DELIVERIES_SCHEMA = _schema(
    ("delivery_id", LongType()),
    ("source_file", StringType()),
    ("delivered_at", TimestampType()),
    ("rows_declared", LongType()),
    ("status", StringType()),
    ("error_message", StringType()),
)

# Budget searches asked for.
BUDGET_REQUESTS_SCHEMA = _schema(
    ("request_id", LongType()),
    ("xyz_campaign_id", IntegerType()),
    ("age", StringType()),
    ("gender", StringType()),
    ("interest", IntegerType()),
    ("budget_min", IntegerType()),
    ("budget_max", IntegerType()),
    ("budget_step", IntegerType()),
    ("requested_at", TimestampType()),
)

# Daily budget and bid of an ad from a day on.
AD_BUDGETS_SCHEMA = _schema(
    ("setting_id", LongType()),
    ("ad_id", LongType()),
    ("valid_from", DateType()),
    ("daily_budget", IntegerType()),
    ("bid", DoubleType()),
)

# Nodes of the saved forests that predict clicks.
FOREST_NODES_SCHEMA = _schema(
    ("node_id", LongType()),
    ("model_version", IntegerType()),
    ("tree_id", LongType()),
    ("depth", IntegerType()),
    ("feature", StringType()),
    ("threshold", DoubleType()),
    ("left_labels", ArrayType(StringType())),
    ("left_id", LongType()),
    ("right_id", LongType()),
    ("prediction", DoubleType()),
)

# Advertiser campaigns (a small dimension).
CAMPAIGNS_SCHEMA = _schema(
    ("xyz_campaign_id", IntegerType()),
    ("advertiser", StringType()),
    ("vertical", StringType()),
    ("currency", StringType()),
    ("start_date", DateType()),
    ("budget_cap", DoubleType()),
)

# Interest codes (a small dimension).
INTERESTS_SCHEMA = _schema(
    ("interest", IntegerType()),
    ("label", StringType()),
    ("category", StringType()),
)

TABLE_SCHEMAS = {
    "ad_performance": LIFETIME_SCHEMA,
    "ad_daily": DAILY_SCHEMA,
    "ad_corrections": CORRECTIONS_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "budget_requests": BUDGET_REQUESTS_SCHEMA,
    "ad_budgets": AD_BUDGETS_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "interests": INTERESTS_SCHEMA,
}

