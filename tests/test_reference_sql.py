"""Every query with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables (doubles to 1e-6 relative)."""

from __future__ import annotations

import os

import pytest

from adlens.plans import reference_sql, reference_sql_names
from tests.frames import compare, duck_frame
from tests.registry import plan

# Streaming queries are covered with split feeds in test_streaming.
SLOW = {"corrections_stream_merge", "stream_campaign_day_totals", "stream_on_time_totals", "stream_overspend_alerts", "stream_rule_report"}


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW])
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    expected = duck_frame(odd_dir, reference_sql(name))
    problems = compare(plan(name)(spark, odd_dir), expected)
    assert not problems, problems


def test_every_sql_file_names_a_query():
    for name in reference_sql_names():
        assert plan(name) is not None
        assert os.path.basename(name) == name
