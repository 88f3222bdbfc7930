"""Landing jobs and file-name rules."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F
from registry_lake.plans import landing
from registry_lake.sources import landing as landing_source

CASES = [
    (landing.snapshot_latest, landing.SNAPSHOT_LATEST_SQL),
    (landing.file_table_routing, landing.FILE_TABLE_ROUTING_SQL),
    (landing.late_snapshot_files, landing.LATE_SNAPSHOT_FILES_SQL),
    (landing.missing_snapshots, landing.MISSING_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_default_snapshot_is_latest_month(spark, sf001):
    rows = landing.snapshot_latest(spark, sf001).collect()
    assert [r.period for r in rows] == ["202408"]


def _listing(spark, periods):
    ts = dt.datetime(2024, 1, 1)
    rows = [(f"/x/archives/BASE_REGISTRO_{p}.ZIP", 1, ts) for p in periods]
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")


def test_snapshot_window(spark):
    as_of = F.to_date(F.lit("2024-03-31"))
    pick = landing_source.latest_snapshot(_listing(spark, ["202312", "202402", "202404"]), as_of)
    assert [r.period for r in pick.collect()] == ["202402"]
    none = landing_source.latest_snapshot(_listing(spark, ["202303"]), as_of)
    assert none.collect() == []
    with pytest.raises(landing_source.NoSnapshotError):
        landing.choose_snapshot(none)
    window = landing_source.latest_snapshot(_listing(spark, ["202304"]), as_of)
    assert [r.period for r in window.collect()] == ["202304"]
