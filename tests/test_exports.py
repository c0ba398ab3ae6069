"""Export loading: exact text round trip and quarantine of bad lines."""

from __future__ import annotations

import os
import tempfile

from adlens.sources.exports import load_lifetime_export, read_lifetime_csv, write_lifetime_csv
from adlens.sources.schemas import LIFETIME_COLUMNS
from adlens.sources.tables import SchemaMismatch, read_declared
from tests.fixtures import ads_small


def test_csv_round_trip_is_exact(spark):
    ads = ads_small(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "export.csv")
    write_lifetime_csv(ads, path)
    got = read_lifetime_csv(spark, path)
    assert sorted(map(repr, got.rows.collect())) == sorted(map(repr, ads.collect()))
    assert got.quarantine.count() == 0
    rep = got.report.first()
    assert (rep["rows_read"], rep["rows_loaded"], rep["rows_rejected"]) == (8, 8, 0)


def test_unparseable_line_is_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "export.csv")
    # Made-up export with one line whose Clicks value is not a number.
    with open(path, "w") as fh:
        fh.write(",".join(LIFETIME_COLUMNS) + "\n")
        fh.write("1,916,101,30-34,M,15,100,3,1.5,1,0\n")
        fh.write("2,916,101,30-34,M,15,100,three,1.5,1,0\n")
        fh.write("3,916,101, 30-34,m,15,,3,NaN,1,0\n")
    report = load_lifetime_export(spark, path, os.path.join(folder, "table"), os.path.join(folder, "quarantine"))
    r = report.first()
    assert (r["rows_read"], r["rows_loaded"], r["rows_rejected"]) == (3, 2, 1)
    table = spark.read.parquet(os.path.join(folder, "table")).orderBy("ad_id").collect()
    assert table[1]["age"] == " 30-34" and table[1]["Impressions"] is None
    assert table[1]["Spent"] != table[1]["Spent"]
    q = spark.read.parquet(os.path.join(folder, "quarantine")).collect()
    assert q[0]["raw_line"].startswith("2,916")


def test_declared_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    spark.createDataFrame([(1, "x")], "ad_id int, age string").write.parquet(os.path.join(folder, "t"))
    from adlens.sources.schemas import LIFETIME_SCHEMA

    try:
        read_declared(spark, os.path.join(folder, "t"), LIFETIME_SCHEMA)
    except SchemaMismatch:
        return
    raise AssertionError("mismatch not detected")
