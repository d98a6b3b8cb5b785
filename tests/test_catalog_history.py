"""Catalog patches, curation requests, histories and stage files on small rows.

Package names, repositories and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from portolan.operators import catalog as C
from portolan.operators import language as L
from portolan.operators import lookup
from portolan.operators import reports as R
from portolan.session import run_dir
from portolan.sources import stage
from portolan.sources.tables import SCHEMAS, read_table

REPOS = "package_id string, name string, catalog_url string, github_url string, ord long"
METRICS = ("tstamp date, repository_name string, url string, forks_count long, total_releases long, "
           "latest_release string, release_date string, stars long, open_issues long, "
           "contributors_count long, discussions boolean, landed_at timestamp")
D = dt.date(2025, 12, 28)
T0 = dt.datetime(2025, 12, 28, 3, 0)


def test_extension_patch_fields_and_shared_links(spark):
    repos = spark.createDataFrame([
        ("p1", "a", "https://c.org/extension/a", "https://github.com/o/r", 0),
        ("p2", "b", "https://c.org/extension/b", "https://github.com/o/r", 5),
        ("p3", "c", "https://c.org/extension/c", "https://github.com/o/s", 1)], REPOS)
    metrics = spark.createDataFrame([
        (D, "o/r", "https://github.com/o/r", 3, 2, "No releases", "No releases", None, 1, 4, None, T0),
        (D, "o/s", "https://github.com/o/s", 1, 1, "v1", "2024-1-5", 7, 0, 1, True, T0),
        (D, "o/s", "https://github.com/o/s", 9, 1, "v2", "2024-01-06T00:00:00Z", 8, 0, 1, True,
         T0 + dt.timedelta(hours=1)),
        (D, "O/S", "https://github.com/O/S", 1, 1, "v1", "2024-1-5", 7, 0, 1, True, T0)], METRICS)
    patches, unmatched = C.patch_extension_catalog(repos, metrics)
    out = {r["name"]: r for r in patches.collect()}
    assert set(out) == {"b", "c"}
    assert (out["b"]["stars"], out["b"]["release_date"], out["b"]["latest_release"],
            out["b"]["discussions"]) == (0, None, "No releases", "FALSE")
    assert (out["c"]["forks_count"], out["c"]["release_date"]) == (9, "2024-01-06T00:00:00Z")
    assert [r["url"] for r in unmatched.collect()] == ["https://github.com/O/S"]
    payload = json.loads(C.outbox(patches, "package_patch", "r1", C.EXTENSION_PATCH_FIELDS)
                         .where(F.col("id") == "p2").collect()[0]["payload"])
    assert "release_date" not in payload and payload["id"] == "p2"


def test_site_patch_counts(spark):
    sites = spark.createDataFrame([("s1", "site-a"), ("s2", "site-b")], "package_id string, name string")
    stats = spark.createDataFrame([("site-a", -1, None, 7, T0), ("site-a", -1, None, 8, T0 - dt.timedelta(1)),
                                   ("ghost", 1, 1, 1, T0), ("  ", 1, 1, 1, T0)],
                                  "name string, num_datasets long, num_groups long, "
                                  "num_organizations long, landed_at timestamp")
    patches, unknown = C.patch_site_catalog(sites, stats)
    row = patches.collect()[0]
    assert (row["name"], row["num_datasets"], row["num_groups"], row["num_organizations"]) == (
        "site-a", None, 0, 7)
    assert [r["name"] for r in unknown.collect()] == ["ghost"]


def test_apply_patches_never_inserts_and_is_idempotent(spark):
    catalog = spark.createDataFrame([("p1", "a"), ("p2", "b")], "package_id string, name string")
    patches = spark.createDataFrame([("p1", 1, 5, None), ("p1", 2, None, 3), ("p9", 1, 1, 1)],
                                    "package_id string, t int, stars long, forks long")
    merged, outcome = C.apply_patches(catalog, patches, ["stars", "forks"], ["t"])
    again, _ = C.apply_patches(catalog, patches.unionByName(patches), ["stars", "forks"], ["t"])
    rows = {r["package_id"]: r for r in merged.collect()}
    assert set(rows) == {"p1", "p2"}
    assert (rows["p1"]["stars"], rows["p1"]["forks"], rows["p1"]["patched"]) == (5, 3, True)
    assert rows["p2"]["patched"] is False
    assert sorted(merged.collect()) == sorted(again.collect())
    assert {r["outcome"] for r in outcome.where(F.col("package_id") == "p9").collect()} == {"not_found"}


def test_featured_flags_validation(spark):
    catalog = spark.createDataFrame(
        [("p1", "ext-a", "extension", "FALSE", 0), ("p2", "site-a", "site", None, 1)],
        "package_id string, name string, type string, is_featured string, ord long")
    req = spark.createDataFrame([
        ("https://c.org/extension/ext-a/", " true "), ("c.org/site/site-a", "yes"),
        ("not a url", "TRUE"), ("https://c.org/extension/missing", "FALSE"), ("https://c.org/site/site-a", None)],
        "dataset_url string, is_featured string")
    out = [(r["package_id"], r["old_value"], r["new_value"], r["error"])
           for r in C.set_featured_flags(req, catalog).collect()]
    assert sorted(out, key=repr) == sorted([
        ("p1", "FALSE", "TRUE", None), ("p2", None, None, "bad_flag"), (None, None, None, "bad_url"),
        (None, None, None, "not_found"), ("p2", None, None, "bad_flag")], key=repr)


def test_badges_are_idempotent(spark):
    badge = "**AI-assisted summary**"
    catalog = spark.createDataFrame([("p1", "a", "Text"), ("p2", "b", None), ("p3", "c", badge + "\n\nx")],
                                    "package_id string, name string, detailed_info string")
    req = spark.createDataFrame([("https://c.org/extension/a?x=1",), ("b",), ("b/",), ("c",), ("  ",), (None,)],
                                "url string")
    first = {r["name"]: r for r in C.prepend_badges(req, catalog, badge).collect()}
    assert first["a"]["new_detailed_info"] == badge + "\n\nText" and first["a"]["changed"]
    assert first["b"]["new_detailed_info"] == badge
    assert not first["c"]["changed"]
    updated = catalog.drop("detailed_info").join(C.prepend_badges(req, catalog, badge).select(
        "package_id", F.col("new_detailed_info").alias("detailed_info")), "package_id").select(
        "package_id", "name", "detailed_info")
    assert not any(r["changed"] for r in C.prepend_badges(req, updated, badge).collect())


def test_package_refs(spark):
    catalog = spark.createDataFrame([("p1", "a", 0), ("p2", "a", 1), ("p3", "b", 2)],
                                    "package_id string, name string, ord long")
    out = {r["ref"]: r for r in C.resolve_package_refs(
        catalog, " a , https://c.org/extension/b/, x,, a").collect()}
    assert (out["a"]["package_id"], out["https://c.org/extension/b/"]["name"], out["x"]["found"]) == (
        "p1", "b", False)


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, METRICS)


@pytest.mark.parametrize("fmt,expected", [
    ("date", "2026-01-04"), ("iso", "2026-01-04T02:00:00+00:00"), ("readable", "2026-01-04 02:00:00 UTC")])
def test_stamp_formats(spark, fmt, expected):
    df = spark.createDataFrame([(1, "x", "old")], "ord long, url string, tstamp string")
    out = stage.stamp_snapshot(df, "2026-01-04 02:00:00", "tstamp", fmt)
    assert out.columns == ["tstamp", "ord", "url"] and out.collect()[0]["tstamp"] == expected


def test_stamp_epoch_and_fraction(spark):
    df = spark.createDataFrame([(1,)], "ord long")
    assert float(stage.stamp_snapshot(df, "1970-01-01 00:00:01.5", "t", "epoch").collect()[0]["t"]) == 1.5
    assert stage.stamp_snapshot(df, "2026-01-04 02:00:00.25", "t", "iso").collect()[0]["t"] == \
        "2026-01-04T02:00:00.250000+00:00"
    with pytest.raises(stage.StageError):
        stage.stamp_snapshot(df, "2026-01-04", "t", "weekly")


def test_conform_columns(spark):
    df = spark.createDataFrame([("u", 1, "z")], "url string, ord long, extra string")
    out = stage.conform_columns(df, ["url"], ["ord", "url", "title"])
    assert out.columns == ["ord", "url", "title", "extra"]
    with pytest.raises(stage.StageError, match="name"):
        stage.conform_columns(df, ["url", "name"], ["ord"])


def test_stage_csv_round_trip(spark):
    folder = os.path.join(run_dir(spark, "test_stage"), "stage")
    df = spark.createDataFrame([(2, "b,\"c\"\nd"), (1, " a "), (3, "")], "ord long, url string")
    assert stage.write_stage_csv(df, folder, ["ord", "url"])
    path = stage.single_csv_file(spark, folder)
    schema = SCHEMAS["seed_urls"]
    back = stage.read_stage_csv(spark, path, schema).collect()
    assert [tuple(r) for r in back] == [(1, " a "), (2, "b,\"c\"\nd"), (3, None)]
    empty_folder = os.path.join(run_dir(spark, "test_stage"), "empty")
    assert not stage.write_stage_csv(spark.createDataFrame([], df.schema), empty_folder, ["ord", "url"])


def test_stage_csv_without_header_is_rejected(spark):
    folder = os.path.join(run_dir(spark, "test_stage"), "nohead")
    spark.createDataFrame([("1,a",)], "line string").coalesce(1).write.text(folder)
    with pytest.raises(stage.StageError):
        stage.read_stage_csv(spark, folder, SCHEMAS["seed_urls"])


def test_history_csv_rejects_html(spark):
    with pytest.raises(stage.StageError):
        stage.read_history_csv(spark, "/nowhere", "text/html; charset=utf-8", SCHEMAS["portal_snapshots"])
    assert stage.read_history_csv(spark, os.path.join(run_dir(spark, "t"), "missing"), "text/csv",
                                  SCHEMAS["portal_snapshots"]).count() == 0


def test_pending_rows(spark):
    seeds = spark.createDataFrame([(0, "a.org"), (1, " "), (2, " a.org "), (3, "b.org"), (4, "b.org"),
                                   (5, None), (6, "")], "ord long, url string")
    assert sorted(r["ord"] for r in lookup.pending_rows(seeds, 2).collect()) == [3, 5, 6]


def test_cached_lookup_calls_each_key_once(spark):
    cache = os.path.join(run_dir(spark, "test_lookup"), "cache")
    calls = spark.sparkContext.accumulator(0)

    def fn(key):
        calls.add(1)
        if key == "bad":
            raise ValueError("made-up failure")
        return key.upper()
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bad"), (4, None)], "ord long, k string")
    out = {r["ord"]: r for r in lookup.cached_lookup(spark, rows, "k", fn, cache).collect()}
    assert (out[1]["answer"], out[2]["answer"], out[3]["answer"]) == ("A", "A", None)
    assert out[3]["error"].startswith("ValueError")
    lookup.cached_lookup(spark, rows, "k", fn, cache).collect()
    assert calls.value == 2


def test_language_model_beats_the_bar(spark, data_root):
    labelled = read_table(spark, os.path.join(data_root, "sf0.1"), "translations")
    acc = L.holdout_accuracy(labelled).collect()[0]
    assert acc["n"] > 50 and acc["accuracy"] >= 0.9


def test_language_ignores_case_and_edges(spark):
    tr = spark.createDataFrame([("Le portail des données ouvertes de la ville", "fr", None),
                                ("The open data portal of the city council", "en", None)],
                               "text string, source_lang string, translated string")
    model = L.train(tr)
    probe = spark.createDataFrame([("  LE PORTAIL DES DONNÉES  ",), ("le portail des données",), ("short",)],
                                  "text string")
    out = L.score(probe, model).collect()
    assert out[0]["lang"] == out[1]["lang"] == "fr" and out[0]["probability"] == out[1]["probability"]
    assert out[2]["lang"] is None


def test_approximate_reach_within_five_percent(spark, sf001):
    snaps = read_table(spark, sf001, "portal_snapshots")
    est = R.approx_extension_reach(snaps)
    exact = (snaps.where(R.reachable())
             .select(R.sunday_week("tstamp").alias("week"), R.portal_url("url").alias("p"),
                     F.explode("extensions").alias("extension"))
             .groupBy("week", "extension").agg(F.countDistinct("p").alias("n")))
    j = est.join(exact, ["week", "extension"], "full_outer").collect()
    assert j and all(r["n"] is not None and r["est_portals"] is not None for r in j)
    assert all(abs(r["est_portals"] - r["n"]) <= 0.05 * r["n"] for r in j)


def test_url_column_pick_and_blank_drop(spark):
    df = spark.createDataFrame([("a", " x "), ("b", " \t"), ("c", None)], "name string, github_url string")
    picked = stage.pick_url_column(df)
    assert "url" in picked.columns
    assert [r["name"] for r in stage.drop_blank(picked, "url").collect()] == ["a"]
    with pytest.raises(stage.StageError):
        stage.pick_url_column(df.drop("github_url"))


def test_attach_results_keeps_rows_and_defaults(spark):
    rows = spark.createDataFrame([(1, "a", "old"), (2, "b", "old"), (3, "", "old")],
                                 "ord long, key string, title string")
    results = spark.createDataFrame([("a", "new"), ("", "ignored")], "key string, title string")
    out = {r["ord"]: r["title"] for r in lookup.attach_results(rows, results, "key", {"title": "none"}).collect()}
    assert out == {1: "new", 2: "none", 3: "none"}


def test_empty_patch_is_an_error_row(spark):
    patches = spark.createDataFrame([("p1", None, None), ("p2", 3, None)], "package_id string, a long, b long")
    out = {r["id"]: r for r in C.outbox(patches, "package_patch", "r", ["a", "b"]).collect()}
    assert out["p1"]["action"] == "error" and json.loads(out["p1"]["payload"])["error"] == "empty patch"
    assert json.loads(out["p2"]["payload"]) == {"id": "p2", "a": 3}


def test_cached_lookup_retries_failures_when_asked(spark):
    cache = os.path.join(run_dir(spark, "test_lookup_retry"), "cache")
    state = {"fail": True}

    def flaky(key):
        if state["fail"]:
            raise TimeoutError("made-up timeout")
        return "ok"
    rows = spark.createDataFrame([(1, "k")], "ord long, k string")
    first = lookup.cached_lookup(spark, rows, "k", flaky, cache).collect()[0]
    assert first["answer"] is None and first["error"].startswith("TimeoutError")
    state["fail"] = False
    kept = lookup.cached_lookup(spark, rows, "k", flaky, cache).collect()[0]
    assert kept["answer"] is None
    again = lookup.cached_lookup(spark, rows, "k", flaky, cache, retry_failed=True).collect()
    assert len(again) == 1 and again[0]["answer"] == "ok" and again[0]["error"] is None
