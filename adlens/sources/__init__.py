"""Declared schemas and readers for the advertising tables."""

from adlens.sources.schemas import (
    BUDGET_REQUESTS_SCHEMA,
    CAMPAIGNS_SCHEMA,
    CORRECTIONS_SCHEMA,
    DAILY_SCHEMA,
    DELIVERIES_SCHEMA,
    INTERESTS_SCHEMA,
    LIFETIME_SCHEMA,
)
from adlens.sources.tables import read_declared, read_table

__all__ = [
    "BUDGET_REQUESTS_SCHEMA",
    "CAMPAIGNS_SCHEMA",
    "CORRECTIONS_SCHEMA",
    "DAILY_SCHEMA",
    "DELIVERIES_SCHEMA",
    "INTERESTS_SCHEMA",
    "LIFETIME_SCHEMA",
    "read_declared",
    "read_table",
]
