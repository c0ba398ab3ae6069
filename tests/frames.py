"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("ad_performance", "ad_daily", "ad_corrections", "deliveries", "budget_requests", "campaigns",
          "interests", "events", "customer", "nation", "ad_budgets", "forest_nodes")


class Expected:
    """Rows and column names of a DuckDB result, as Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck_frame(data_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, expected: Expected, rel: float = 1e-6) -> list[str]:
    """Differences between a Spark result and expected rows (as multisets)."""
    problems = []
    got_cols = list(spark_df.columns)
    want_cols = list(expected.columns)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return [f"columns differ: {got_cols} vs {want_cols}"]
    got = sorted(normalise(spark_df.collect()), key=_key)
    want = sorted(normalise(expected.rows), key=_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems


def compare_frames(got, want, rel: float = 1e-9) -> list[str]:
    """Differences between two Spark results (doubles to ``rel``)."""
    want = want.select(*got.columns)
    return compare(got, Expected(list(want.columns), [tuple(r) for r in want.collect()]), rel)
