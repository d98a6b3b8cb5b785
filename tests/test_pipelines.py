"""Weekly pipelines end to end on sf0.01, and properties that must hold for
any input: reruns change nothing, splits add up, partitioning does not
change results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portolan.operators import catalog as C
from portolan.plans import pipelines
from portolan.session import run_dir
from portolan.sources.tables import read_table

DAY = "2025-12-28"


def test_extension_refresh_rerun_is_a_no_op(spark, sf001):
    out = run_dir(spark, "test_refresh_extensions")
    first = pipelines.refresh_extensions(spark, sf001, DAY, "w1", out)
    n_hist = first["history"].count()
    n_snap = first["snapshot"].count()
    assert first["outbox"].where(F.col("action") == "error").count() == 0
    catalog_1 = sorted(map(tuple, spark.read.parquet(os.path.join(out, "catalog", "versions", "w1")).collect()),
                       key=repr)
    second = pipelines.refresh_extensions(spark, sf001, DAY, "w1", out)
    assert second["history"].count() == n_hist
    assert second["load_report"].collect()[0]["new"] == 0
    catalog_2 = sorted(map(tuple, spark.read.parquet(os.path.join(out, "catalog", "versions", "w1")).collect()),
                       key=repr)
    assert catalog_1 == catalog_2
    assert second["snapshot"].count() == n_snap


def test_site_refresh_keeps_history_and_refuses_incomplete_scan(spark, sf001):
    out = run_dir(spark, "test_refresh_sites")
    old = read_table(spark, sf001, "portal_snapshots").count()
    res = pipelines.refresh_sites(spark, sf001, DAY, "w1", out)
    assert res["history"].count() == old + res["stats"].count()
    assert res["totals"].collect()[0]["n_sites"] == res["stats"].count()
    with pytest.raises(RuntimeError, match="incomplete"):
        pipelines.refresh_sites(spark, sf001, DAY, "w2", run_dir(spark, "test_refresh_sites"),
                                expected_history_rows=old + 1)


def test_enrichment_keeps_every_seed(spark, sf001):
    seeds = read_table(spark, sf001, "seed_urls")
    rec = pipelines.enrich_sites_job(spark, sf001)
    assert rec.columns[0] == "tstamp" and len(rec.columns) == 25
    assert rec.count() == seeds.count()
    assert rec.select("ord").distinct().count() == seeds.count()


KEYS = st.tuples(st.sampled_from(["a/b", "c/d", "E/F", None]), st.integers(0, 3))


TEXTS = st.one_of(st.none(), st.text(alphabet="ab \n*", max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_badges_twice_equal_badges_once(spark, texts):
    badge = "**badge**"
    catalog = spark.createDataFrame([(f"p{i}", f"n{i}", t) for i, t in enumerate(texts)],
                                    "package_id string, name string, detailed_info string")
    req = spark.createDataFrame([(f"n{i}",) for i in range(len(texts))], "url string")
    once = C.prepend_badges(req, catalog, badge)
    updated = catalog.drop("detailed_info").join(
        once.select("package_id", F.col("new_detailed_info").alias("detailed_info")), "package_id")
    twice = C.prepend_badges(req, updated, badge)
    assert sorted(r["new_detailed_info"] or "" for r in once.collect()) == \
        sorted(r["new_detailed_info"] or "" for r in twice.collect())
    assert not any(r["changed"] for r in twice.collect())


URLS = st.text(alphabet="ab.:/ -\tHTPS[]0", max_size=20)


def test_history_stream_replay_adds_nothing(spark):
    """Replaying every landed file (a lost checkpoint) rewrites the same batch
    outputs: the history keeps one copy of each key's earliest rows.  The
    snapshot rows are made up for the test."""
    from portolan.sources.tables import SCHEMAS
    from portolan.streaming import history as SH
    base = run_dir(spark, "test_stream_replay")
    landed, out = os.path.join(base, "landed"), os.path.join(base, "history")
    schema = SCHEMAS["repo_snapshots"]
    day = dt.date(2025, 1, 5)
    t0 = dt.datetime(2025, 1, 5, 3)
    files = [
        [(day, "a/b", "u", 1, 1, "v1", "2024-1-5", 5, 0, 1, True, t0),
         (day, "a/b", "u", 1, 1, "v1", "2024-1-5", 5, 0, 1, True, t0)],
        [(day, "a/b", "u", 9, 1, "v2", "No releases", 9, 0, 1, False, t0 + dt.timedelta(days=3)),
         (day, "c/d", "u", 2, 0, "No releases", "No releases", None, 0, 0, False, t0 + dt.timedelta(days=3))],
    ]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
    SH.stream_repo_history(spark, landed, schema, out, os.path.join(base, "ck1"))
    first = sorted(map(tuple, SH.read_repo_history(spark, out).collect()), key=repr)
    SH.stream_repo_history(spark, landed, schema, out, os.path.join(base, "ck2"))
    again = sorted(map(tuple, SH.read_repo_history(spark, out).collect()), key=repr)
    assert first == again
    assert [r[1] for r in first] == ["a/b", "a/b", "c/d"]
    assert all(r[3] == 1 for r in first if r[1] == "a/b")
