"""Catalog upkeep: merged updates, chosen manifests, backfilled history, new portals and their reports.

The rows of the small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from portolan.operators import discover as D
from portolan.operators import reports as R
from portolan.plans import jobs, upkeep
from portolan.session import run_dir
from portolan.sources.tables import SCHEMAS
from portolan.sources.versions import VersionedTable

DAY = dt.datetime(2025, 3, 2, 2)


def _rows(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def _landed(spark, tmp_path, **tables) -> str:
    for name in ["packages", "responses", "repo_snapshots", "portal_snapshots", "featured_requests", "badge_requests", "seed_urls"]:
        _rows(spark, name, tables.get(name, [])).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _package(i, name, kind="extension", **more):
    return {"package_id": f"p{i}", "name": name, "type": kind, "private": False, "ord": i, "scanned_at": DAY, **more}


def _manifest(repo, text, branch="main"):
    url = f"https://raw.githubusercontent.com/{repo}/{branch}/catalog_manifest.yaml"
    return {"key": repo, "endpoint": "manifest", "url": url, "rank": 0, "attempt": 1, "status": 200, "body": text, "fetched_at": DAY}


def _answer(key, endpoint, result, day=DAY, status=200):
    body = json.dumps({"success": True, "result": result})
    return {"key": key, "endpoint": endpoint, "url": key, "rank": 0, "attempt": 1, "status": status,
            "content_type": "application/json", "body": body, "fetched_at": day}


@pytest.fixture
def catalog_root(spark, tmp_path):
    repo = "https://github.com/a/one"
    metric = {"repository_name": "a/one", "url": repo, "stars": 5, "latest_release": "v1", "tstamp": DAY.date(), "landed_at": DAY}
    later = metric | {"stars": 7, "latest_release": None, "tstamp": DAY.date() + dt.timedelta(7)}
    count = {"name": "city", "url": "https://city.org", "num_datasets": 4, "tstamp": DAY, "landed_at": DAY}
    return _landed(
        spark, tmp_path,
        packages=[_package(1, "one", url=repo, title="One", detailed_info="Old"), _package(2, "two", title="Two"),
                  _package(3, "city", "site", url="https://city.org", is_featured="FALSE"),
                  _package(4, "hidden") | {"private": True}, _package(1, "one", url="x", title="Copy") | {"ord": 9}],
        responses=[_manifest("a/one", "title: First\ndetailed_info: New\n")],
        repo_snapshots=[metric, later, metric | {"url": "https://github.com/a/gone"}],
        portal_snapshots=[count, count | {"num_datasets": -1, "tstamp": DAY + dt.timedelta(7)}, count | {"name": "lost"}],
        featured_requests=[{"dataset_url": "https://c.org/site/city/", "is_featured": " true"},
                           {"dataset_url": "https://c.org/extension/two", "is_featured": "TRUE"},
                           {"dataset_url": "https://c.org/extension/two", "is_featured": "FALSE"},
                           {"dataset_url": "https://c.org/extension/two", "is_featured": "maybe"}],
        badge_requests=[{"url": "one"}, {"url": "https://c.org/extension/one?x=1"}, {"url": "nobody"}, {"url": None}])


def test_all_updates_merge_into_one_record_and_one_outbox_row(spark, catalog_root):
    out = run_dir(spark, "test_catalog")
    run = upkeep.update_catalog_run(spark, catalog_root, out, "w1", badge="[AI]")
    got = {r.name: r.asDict() for r in run["catalog"].collect()}
    assert set(got) == {"one", "two", "city"}
    assert {k: got["one"][k] for k in upkeep.CATALOG_FIELDS} == {
        "title": "First", "url": "https://github.com/a/one", "detailed_info": "[AI]\n\nNew", "is_featured": None,
        "stars": 7, "latest_release": "v1", "num_datasets": None}
    assert (got["city"]["is_featured"], got["city"]["num_datasets"]) == ("TRUE", 4)
    assert got["two"]["is_featured"] is None  # its two requests disagree
    sent = {r.id: json.loads(r.payload) for r in run["outbox"].collect()}
    assert sent == {"p1": {"id": "p1", "title": "First", "detailed_info": "[AI]\n\nNew", "stars": 7, "latest_release": "v1"},
                    "p3": {"id": "p3", "is_featured": "TRUE", "num_datasets": 4}}
    assert {tuple(r) for r in run["unmatched"].collect()} == {
        ("repository metrics", "https://github.com/a/gone", "not_found"), ("portal counts", "lost", "not_found"),
        ("featured flag", "https://c.org/extension/two", "bad_flag"), ("badge", "nobody", "not_found")}


def test_a_second_catalog_run_emits_nothing_and_later_changes_alone(spark, catalog_root):
    out = run_dir(spark, "test_catalog")
    first = upkeep.update_catalog_run(spark, catalog_root, out, "w1")["catalog"]
    assert upkeep.update_catalog_run(spark, catalog_root, out, "w2")["outbox"].isEmpty()
    table = VersionedTable(spark, out, first.schema)
    assert table.current().number == 1
    _rows(spark, "featured_requests", []).write.mode("overwrite").parquet(f"{catalog_root}/featured_requests.parquet")
    sent = upkeep.update_catalog_run(spark, catalog_root, out, "w3")["outbox"].collect()
    assert [json.loads(r.payload) for r in sent] == [{"id": "p3", "is_featured": "FALSE"}]
    assert table.current().number == 2


def test_the_merged_catalog_agrees_with_the_single_jobs(spark, sf001):
    merged = {r.package_id: r for r in upkeep.update_catalog(spark, sf001).collect()}
    for r in jobs.apply_catalog_patches(spark, sf001).collect():
        assert (merged[r.package_id].stars, merged[r.package_id].latest_release) == (r.stars, r.latest_release)
    for r in jobs.patch_site_catalog(spark, sf001).collect():
        assert r.num_datasets is None or merged[r.package_id].num_datasets == r.num_datasets


def test_each_chosen_reference_has_an_outcome_and_each_package_one_outbox_row(spark, catalog_root):
    refs = ["one", "https://c.org/extension/one/?a=b#c", " two ", "One", "hidden", "city", "", "http://c.org"]
    run = upkeep.sync_manifests_run(spark, catalog_root, refs, "r", run_dir(spark, "test_sync"))
    got = {r.ref: (r.package_id, r.outcome, r.title) for r in run["preview"].collect()}
    assert got == {"one": ("p1", "updated", "First"), "https://c.org/extension/one/?a=b#c": ("p1", "updated", "First"),
                   "two": ("p2", "no_repository", None),
                   **{r: (None, "not_found", None) for r in ["One", "hidden", "city", "http://c.org"]}}
    assert [r.id for r in run["outbox"].collect()] == ["p1"]
    assert {r.outcome: r.n for r in run["summary"].collect()} == {"updated": 2, "no_repository": 1, "not_found": 4}
    every = upkeep.sync_manifests_run(spark, catalog_root, "all", "r", run_dir(spark, "test_sync"))["preview"]
    assert {r.ref for r in every.collect()} == {"one", "two"}


@pytest.fixture
def history_root(spark, tmp_path):
    days = [DAY + dt.timedelta(7 * i) for i in range(4)]
    calls = [_answer("https://city.org", "package_search", {"count": 10 + i}, d) for i, d in enumerate(days)]
    calls += [_answer("https://city.org", "group_list", ["a", "b"], days[2]),
              _answer("https://down.org", "status_show", {}, days[1], status=500)]
    stored = {"tstamp": days[0], "name": "city", "url": "https://city.org//", "num_datasets": 1, "landed_at": DAY}
    return _landed(spark, tmp_path, responses=calls, portal_snapshots=[stored, stored],
                   packages=[_package(1, "city", "site", url="https://city.org/"), _package(2, "down", "site", url="down.org")])


def test_missing_days_are_filled_and_a_stopped_run_goes_on(spark, history_root, monkeypatch):
    out, commit, made = run_dir(spark, "test_history"), VersionedTable.commit, []

    def stops(self, parts, n_rows, note="", after=None):
        if len(made) == 2:
            raise KeyboardInterrupt
        made.append(note)
        return commit(self, parts, n_rows, note, after)
    monkeypatch.setattr(VersionedTable, "commit", stops)
    with pytest.raises(KeyboardInterrupt):
        upkeep.backfill_history_run(spark, history_root, out)
    monkeypatch.setattr(VersionedTable, "commit", commit)
    assert made == ["stored", "2025-03-09"]
    for _ in range(2):  # the second run adds nothing
        run = upkeep.backfill_history_run(spark, history_root, out)
        rows = sorted((str(r.tstamp)[:10], r.name, r.num_datasets, r.num_groups, r.source) for r in run["history"].collect())
        assert rows == [("2025-03-02", "city", 1, None, "stored")] * 2 + [
            ("2025-03-09", "city", 11, 0, "backfilled"), ("2025-03-09", "down", 0, 0, "backfilled"),
            ("2025-03-16", "city", 12, 2, "backfilled"), ("2025-03-23", "city", 13, 0, "backfilled")]
    assert {str(r.day): (r.stored, r.backfilled) for r in run["report"].collect()} == {
        "2025-03-02": (2, 0), "2025-03-09": (0, 2), "2025-03-16": (0, 1), "2025-03-23": (0, 1)}


def test_an_incomplete_history_stops_the_run(spark, history_root):
    out = run_dir(spark, "test_history")
    upkeep.backfill_history_run(spark, history_root, out)
    table = VersionedTable(spark, out, upkeep.HISTORY_SCHEMA)
    last = table.current()
    table.commit(last.parts[1:], last.n_rows, after=last)  # names fewer folders than it counts
    with pytest.raises(RuntimeError, match="incomplete"):
        upkeep.backfill_history_run(spark, history_root, out)
    with pytest.raises(RuntimeError, match="another run"):
        table.commit(last.parts, last.n_rows, after=last)


def test_backfilled_days_equal_the_run_days_job(spark, sf001):
    found = upkeep.X.collect_portal_days(D.discover_site_urls(jobs._t(spark, sf001, "packages")), jobs._t(spark, sf001, "responses"))
    columns = ["name", "url", "num_datasets", "num_groups", "num_organizations", "ckan_version", "extensions"]
    for day in ["2025-12-28", "2025-07-27"]:
        got = found.where(F.to_date("tstamp") == F.lit(day).cast("date")).select(columns)
        want = jobs.collect_portal_stats(spark, sf001, day)
        assert want.where("reachable").select(columns).exceptAll(got).isEmpty()
        assert got.exceptAll(want.select(columns)).isEmpty()


def test_new_portals_are_told_by_host_alone(spark, tmp_path):
    urls = [(1, "HTTP://City.org/data/"), (2, "new.org"), (3, " https://NEW.org/x?y "), (4, None), (5, " "), (6, "https://www.city.org"),
            (7, "https://new.org:80"), (8, "//")]
    root = _landed(spark, tmp_path, packages=[_package(1, "city", "site", url="https://city.org")],
                   seed_urls=[{"ord": o, "url": u} for o, u in urls],
                   responses=[_answer("https://new.org", "status_show", {"ckan_version": "2.10.1", "site_description": "d"}),
                              _answer("https://new.org", "package_list", ["a"])])
    got = {r.host: (r.ord, r.url, r.ckan_version, r.num_datasets) for r in upkeep.draft_new_portals(spark, root).collect()}
    assert got == {"new.org": (2, "https://new.org", "2.10.1", 1), "www.city.org": (6, "https://www.city.org", "", 0),
                   "new.org:80": (7, "https://new.org:80", "", 0)}


def test_calls_landed_twice_count_once(spark):
    ok = _answer("a", "group_list", [])
    calls = [ok, ok, ok | {"attempt": 2}, ok | {"key": "b", "status": None}, ok | {"key": "A", "content_type": "text/HTML"}]
    got = [r.asDict() for r in R.collection_health(_rows(spark, "responses", calls)).collect()]
    assert got == [{"day": DAY.date(), "endpoint": "group_list", "calls": 4, "ok": 2, "no_answer": 1, "http_error": 0, "challenge": 1,
                    "bad_json": 0, "api_error": 0, "entities": 3, "answered": 1, "answered_share": 1 / 3}]


def test_release_lines_are_ordered_as_numbers(spark):
    versions = {"a": "2.10.4", "b": "2.9", "c": "2.10", "d": "3.0a", "e": "v2.9", "f": None, "g": "2"}
    rows = [{"url": f"https://{k}.org/", "ckan_version": v, "num_datasets": 1, "tstamp": DAY, "landed_at": DAY} for k, v in versions.items()]
    rows += [{"url": "https://d.org", "num_datasets": 0, "tstamp": DAY + dt.timedelta(1), "landed_at": DAY}]
    got = {r.portal_url[8]: (r.release_line, r.lines_behind) for r in R.portal_release_lag(_rows(spark, "portal_snapshots", rows)).collect()}
    assert got == {"a": ("2.10", 1), "b": ("2.9", 2), "c": ("2.10", 1), "d": ("3.0", 0)}


def test_supported_lines_meet_the_lines_in_use(spark):
    patches = [("p1", "a", '{"ckan_version": ["2.9", "x", "2.10.1", "2.10"]}'), ("p2", "b", '{"ckan_version": ["1.8"]}'),
               ("p3", "c", '{"ckan_version": ["new"]}'), ("p4", "d", None)]
    synced = spark.createDataFrame(patches, "package_id string, name string, patch string")
    portals = spark.createDataFrame([("2.9",), ("2.10",), ("2.10",), ("2.11",)], "release_line string")
    got = {r.name: tuple(r)[2:] for r in R.extension_version_support(synced, portals).collect()}
    assert got == {"a": (["2.10", "2.9"], 3, 0.75, 1), "b": (["1.8"], 0, 0.0, 3)}
    alone = R.extension_version_support(synced, portals.limit(0)).where("name = 'a'").first()
    assert (alone.portals, alone.share, alone.lines_behind) == (0, None, 0)


def test_tables_of_an_empty_landing_stay_empty(spark, tmp_path):
    root = _landed(spark, tmp_path)
    for job in [upkeep.update_catalog, upkeep.sync_chosen_manifests, upkeep.backfill_portal_history, upkeep.draft_new_portals,
                upkeep.collection_health, upkeep.portal_release_lag, upkeep.check_catalog_scan,
                upkeep.extension_version_support, upkeep.weekly_growth, upkeep.complete_site_records,
                upkeep.build_portal_map, upkeep.repair_repository_links]:
        assert job(spark, root).count() == 0
    assert os.path.isdir(root)


def test_renamed_repositories_are_followed_to_their_end(spark, tmp_path):
    # Made-up renames: a chain, a cycle behind a tail, a repository that only changed its case.
    names = {"o/a": "o/b", "O/B": "o/c", "o/c": "O/D", "o/d": "O/D", "t/1": "x/1", "x/1": "x/2", "x/2": "X/3", "x/3": "X/1",
             "o/last": "o/gone", "o/blank": " ", "o/number": 5}
    answers = [{"key": k, "endpoint": "repo", "status": 200, "fetched_at": DAY + dt.timedelta(i), "body": json.dumps({"full_name": v})}
               for i, (k, v) in enumerate(names.items())]
    answers += [answers[0] | {"fetched_at": DAY - dt.timedelta(1), "body": '{"full_name": "o/old"}'}, answers[0] | {"status": 404, "fetched_at": None}]
    links = ["o/a", "o/b", "o/d", "O/D", "t/1", "x/1", "X/2", "o/last", "o/gone", "o/blank", "o/number"]
    root = _landed(spark, tmp_path, responses=answers,
                   packages=[_package(i, n, url=f"https://github.com/{n}") for i, n in enumerate(links)])
    got = {r.name: (r.present_url and r.present_url[19:], r.outcome) for r in upkeep.repair_repository_links(spark, root).collect()}
    assert got == {"o/a": ("O/D", "moved"), "o/b": ("O/D", "moved"), "o/d": ("O/D", "respelled"), "O/D": ("O/D", "current"),
                   "t/1": ("X/1", "moved"), "x/1": ("X/1", "respelled"), "X/2": ("X/1", "moved"), "o/last": ("o/gone", "moved"),
                   "o/gone": (None, "unknown"), "o/blank": (None, "unknown"), "o/number": (None, "unknown")}


def _located(key, place, lat):
    answer = {"choices": [{"message": {"content": f"LOCATION: {place}\nREGION: Europe\nPLACE: {place}\nCOUNTRY: "}}]}
    return [{"key": key, "endpoint": "location_model", "rank": 0, "attempt": 1, "status": 200, "body": json.dumps(answer), "fetched_at": DAY},
            {"key": place, "endpoint": "geocode_nominatim", "rank": 0, "attempt": 1, "status": 200, "fetched_at": DAY,
             "body": json.dumps([{"lat": str(lat), "lon": "0"}])}]


@pytest.fixture
def located_root(spark, tmp_path):
    count = {"name": "n", "url": "HTTP://a.org/x", "num_datasets": 4, "tstamp": DAY, "landed_at": DAY}
    return _landed(
        spark, tmp_path,
        seed_urls=[{"ord": 1, "url": "a.org"}, {"ord": 2, "url": "https://A.org/"}, {"ord": 3, "url": "b.org"}, {"ord": 4, "url": "c.org"}],
        responses=[*_located("https://a.org", "Bern", 46.9), *_located("https://b.org", "Bern", 46.9), *_located("https://A.org", "Oslo", 59.9),
                   _answer("https://a.org", "status_show", {"site_description": "From the portal"})],
        portal_snapshots=[count, count | {"url": "https://a.org", "num_datasets": 9, "tstamp": DAY + dt.timedelta(1)},
                          count | {"num_datasets": 0, "tstamp": DAY + dt.timedelta(2)}],
        packages=[_package(1, "a", "site", url="http://A.ORG/data/", notes=" "), _package(2, "a2", "site", url="a.org", notes=" kept "),
                  _package(3, "c", "site", url="c.org"), _package(4, "lost", "site", url="lost.org")])


def test_each_host_is_on_the_map_once(spark, located_root):
    assert [tuple(r) for r in upkeep.build_portal_map(spark, located_root).collect()] == [("Bern", 46.9, 0.0, 2, 9)]


def test_portal_records_gain_what_they_lack(spark, located_root):
    run = upkeep.complete_sites_run(spark, located_root, "r", run_dir(spark, "test_complete"))
    got = {r.name: (r.ord, r.notes, r.location, r.place, r.country, r.latitude) for r in run["sites"].collect()}
    assert got == {"a": (1, "From the portal", "Bern", "Bern", None, 46.9), "a2": (1, " kept ", "Bern", "Bern", None, 46.9),
                   "c": (4, None, None, None, None, None)}
    sent = {r.id: json.loads(r.payload) for r in run["outbox"].collect()}
    assert sent["p1"]["notes"] == "From the portal" and "notes" not in sent["p2"] and "country" not in sent["p1"]
    assert [r.name for r in run["without_seed"].collect()] == ["lost"]
