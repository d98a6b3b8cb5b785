"""Tables that batches update: stopped loads, untouched buckets, late rows, incomplete scans.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from portolan.plans import pipelines
from portolan.session import run_dir
from portolan.sources.state import KeyedState
from portolan.sources.tables import SCHEMAS
from portolan.streaming import history as SH

DAY = dt.datetime(2025, 3, 2, 2)


def _rows(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    schema = spark.createDataFrame([], "key string, newest struct<at: int, v: string>").schema

    def rows(*values):
        return spark.createDataFrame([(k, (at, v)) for k, at, v in values], schema)
    root = run_dir(spark, "test_buckets")
    state = KeyedState(spark, root, schema, buckets=8)
    state.merge(rows(*[(f"k{i}", 5, "old") for i in range(40)], (None, 1, "no key")))
    before = state.current().parts
    state = KeyedState(spark, root, schema, buckets=3)  # the table keeps its own number
    state.merge(rows(("k1", 4, "late"), ("k1", 6, "new"), ("k1", 5, "mid")))
    state.merge(rows())
    after = state.current()
    assert len(before) == 8 and len(after.parts) == 8 and len(set(before) - set(after.parts)) == 1
    got = {r.key: r.newest.v for r in state.read().collect()}
    assert got == {f"k{i}": "old" for i in range(40)} | {None: "no key", "k1": "new"}
    near = {r.key for r in state.of(rows(("k1", 0, ""))).collect()}
    assert "k1" in near and len(near) < 41


def test_replayed_and_late_snapshots_leave_the_newest_state(spark):
    base = run_dir(spark, "test_portal_state")
    landed, out = os.path.join(base, "landed"), os.path.join(base, "state")
    for days, n in [(7, 2), (0, 1), (7, 3)]:
        row = {"url": "https://a.org/", "tstamp": DAY + dt.timedelta(days), "landed_at": DAY + dt.timedelta(n), "num_datasets": n}
        _rows(spark, "portal_snapshots", [row]).coalesce(1).write.mode("append").parquet(landed)
    for checkpoint in ["first", "lost"]:
        SH.stream_portal_state(spark, landed, SCHEMAS["portal_snapshots"], out, os.path.join(base, checkpoint))
        assert [(r.portal_url, r.num_datasets, r.reachable) for r in SH.read_portal_state(spark, out).collect()] == [("https://a.org", 3, True)]


def test_an_incomplete_scan_stops_the_refresh_before_any_patch(spark, tmp_path):
    package = {"name": "one", "type": "extension", "private": False, "url": "https://github.com/a/one", "scanned_at": DAY}
    scanned = [package | {"package_id": "1", "ord": 1, "page_count": 9}, package | {"package_id": "1", "ord": 2, "page_count": 3},
               package | {"package_id": "2", "ord": 3, "page_count": 3, "private": True}]
    for name in ["responses", "repo_snapshots"]:
        _rows(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    _rows(spark, "packages", scanned).write.parquet(str(tmp_path / "packages.parquet"))
    out = run_dir(spark, "test_scan")
    with pytest.raises(RuntimeError, match="lacks 1 of 3"):
        pipelines.refresh_extensions(spark, str(tmp_path), "2025-03-02", "r", out)
    assert os.listdir(out) == ["scan"]
    run = pipelines.refresh_extensions(spark, str(tmp_path), "2025-03-02", "r", run_dir(spark, "test_scan"), allow_incomplete=True)
    assert run["scan"] == {"packages": 2, "reported": 3, "missing": 1}
    assert run["repos"].select("package_id").collect()[0][0] == "1"
