"""Landed remote answers turned into titles, texts, profiles, locations and points.

Every answer here is made up for the test; the portal is the one recorded
example (its title, profile and location), answered by canned rows.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from portolan.operators import geo as G
from portolan.operators import manifests as M
from portolan.operators import text as TX

RESP = ("key string, endpoint string, url string, rank int, attempt int, status int, "
        "content_type string, body string, fetched_at timestamp")
SITE = "http://datos.energia.gob.ar"
T0 = dt.datetime(2025, 12, 28, 2, 0, 0)


def _r(key, endpoint, body, rank=0, attempt=1, status=200, minutes=0, ctype="application/json"):
    return (key, endpoint, None, rank, attempt, status, ctype, body, T0 + dt.timedelta(minutes=minutes))


def _seeds(spark, *urls):
    return spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "ord long, url string")


def test_page_titles_prefer_status_answers(spark):
    status_ok = json.dumps({"success": True, "result": {"site_title": " Datos Abiertos ",
                                                        "locale_default": "es"}})
    rows = [_r(SITE, "status", "{broken", rank=0),
            _r(SITE, "status", status_ok, rank=1),
            _r(SITE, "home", "<title>Home page</title>", ctype="text/html"),
            _r("https://b.org", "status", json.dumps({"site_title": "", "locale_default": "en"})),
            _r("https://b.org", "home", "<title>Bee Portal</title>", ctype="text/html"),
            _r("https://b.org", "home", "<title>Later</title>", minutes=5, ctype="text/html")]
    out = {r["ord"]: r for r in TX.extract_page_titles(
        _seeds(spark, SITE + "/", " https://b.org", ""), spark.createDataFrame(rows, RESP)).collect()}
    assert (out[0]["title"], out[0]["locale"], out[0]["source"]) == ("Datos Abiertos", "es", "api")
    assert (out[1]["title"], out[1]["locale"], out[1]["source"]) == ("Bee Portal", None, "html")
    assert (out[2]["title"], out[2]["source"]) == (None, None)


def test_recorded_title_with_translation(spark):
    original = "Datos Abiertos de la Secretaria de Energia"
    rows = [_r(SITE, "status", json.dumps({"success": True, "result": {
        "site_title": original, "locale_default": "es"}}))]
    translations = spark.createDataFrame(
        [(original + " ", "es", "Open Data from the Secretary of Energy")],
        "text string, source_lang string, translated string")
    out = TX.resolve_site_titles(_seeds(spark, SITE, ""), spark.createDataFrame(rows, RESP),
                                 translations).orderBy("ord").collect()
    assert out[0]["title"] == ("Open Data from the Secretary of Energy "
                               "(Datos Abiertos de la Secretaria de Energia)")
    assert out[0]["name"] == ("open-data-from-the-secretary-of-energy-"
                              "datos-abiertos-de-la-secretaria-de-energia")
    assert (out[1]["title"], out[1]["name"]) == ("", "")


def test_placeholder_title_falls_back_to_address(spark):
    rows = [_r("https://x.example.org", "home", "<title>Welcome - CKAN</title>", ctype="text/html")]
    tr = spark.createDataFrame([], "text string, source_lang string, translated string")
    out = TX.resolve_site_titles(_seeds(spark, "https://x.example.org/"),
                                 spark.createDataFrame(rows, RESP), tr).collect()[0]
    assert (out["title"], out["name"]) == ("x.example.org", "x-example-org")


def test_recorded_location_and_point(spark):
    def answer(c):
        return json.dumps({"choices": [{"message": {"content": c}}]})
    tagged = ("LOCATION: Buenos Aires, Argentina\nREGION: South America\nPLACE: Buenos Aires\n"
              "COUNTRY: Argentina")
    rows = [_r(SITE, "location_model", answer("I cannot tell."), attempt=1),
            _r(SITE, "location_model", answer(tagged), attempt=2),
            _r("https://j.org", "location_model", answer(json.dumps(
                {"location": "Paris", "region": "Western Europe", "place": "Paris", "country": "France",
                 "coordinates": [1, 2]})), attempt=1),
            _r("Buenos Aires, Argentina", "geocode_nominatim",
               json.dumps([{"lat": "-34.6095579", "lon": "-58.3887904"}])),
            _r("Paris", "geocode_nominatim", "[]"),
            _r("Paris", "geocode_photon", json.dumps({"features": [{"geometry": {"coordinates": [2.35, 48.85]}}]}))]
    resp = spark.createDataFrame(rows, RESP)
    located = G.resolve_locations(_seeds(spark, SITE, "https://j.org", "https://none.org", ""), resp)
    loc = {r["ord"]: r for r in located.collect()}
    assert (loc[0]["location"], loc[0]["region"], loc[0]["place"], loc[0]["country"], loc[0]["error"]) == (
        "Buenos Aires, Argentina", "Latin America & Caribbean", "Buenos Aires", "Argentina", None)
    assert (loc[1]["region"], loc[1]["country"]) == ("Europe", "France")
    assert (loc[2]["location"], loc[2]["region"], loc[2]["error"] is not None) == ("", "Global / Uncertain", True)
    assert (loc[3]["location"], loc[3]["error"]) == ("", "No data available")
    pts = {r["ord"]: r for r in G.geocode_sites(located, resp).collect()}
    assert (str(pts[0]["latitude"]), str(pts[0]["longitude"]), pts[0]["geocode_source"]) == (
        "-34.60956", "-58.38879", "nominatim")
    assert (float(pts[1]["latitude"]), float(pts[1]["longitude"]), pts[1]["geocode_source"]) == (
        48.85, 2.35, "photon")
    assert pts[2]["geocode_source"] == "empty_location"
    assert pts[3]["geocode_source"] == "empty_location"


def test_geocode_report_rate_is_null_when_all_skipped(spark):
    df = spark.createDataFrame([(0, "Asia", "continent_skipped", False)],
                               "ord long, location string, geocode_source string, provider_error boolean")
    row = G.geocode_report(df).collect()[0]
    assert (row["total"], row["skipped"], row["rate"]) == (1, 1, None)


def test_manifests_keep_versions_as_written(spark):
    good = "title: Tool\ntags:\n  - ' a '\n  - ''\n  -\nckan_version:\n  - 2.10\n  - 2.9\n"
    rows = [("o/r", "manifest", "https://raw.githubusercontent.com/o/r/main/catalog_manifest.yaml", 0, 1,
             404, "text/plain", "", T0),
            ("o/r", "manifest", "https://raw.githubusercontent.com/o/r/master/catalog_manifest.yaml", 1, 1,
             200, "text/plain", good, T0),
            ("e/x", "manifest", "https://raw.githubusercontent.com/e/x/main/catalog_manifest.yaml", 0, 1,
             200, "text/plain", "", T0),
            ("b/y", "manifest", "u", 0, 1, 200, "text/plain", "title: [unclosed\n  - : :", T0)]
    out = {r["key"]: r for r in M.parse_manifests(spark.createDataFrame(rows, RESP)).collect()}
    assert out["o/r"]["has_manifest"] and out["o/r"]["ckan_version"] == ["2.10", "2.9"]
    assert out["o/r"]["tags"] == [" a ", "", None]
    assert not out["e/x"]["has_manifest"]
    assert not out["b/y"]["has_manifest"] and out["b/y"]["title"] is None


def test_manifest_overlay_patch(spark):
    pk = spark.createDataFrame(
        [("p1", "ext-a", "extension", False, "https://github.com/o/r/", 0),
         ("p2", "ext-b", "extension", False, "https://example.org/x", 1),
         ("p3", "ext-c", "extension", False, "github.com/e/x", 2)],
        "package_id string, name string, type string, private boolean, url string, ord long")
    body = "title: '  '\nnotes: ' New notes '\ntags: [' a ', '', null]\nckan_version: [2.10]\n"
    rows = [("o/r", "manifest", "https://raw.githubusercontent.com/o/r/main/catalog_manifest.yaml",
             0, 1, 200, "text/plain", body, T0)]
    out = {r["name"]: r for r in M.sync_manifests(pk, spark.createDataFrame(rows, RESP)).collect()}
    assert out["ext-a"]["outcome"] == "updated"
    assert json.loads(out["ext-a"]["patch"]) == {"notes": "New notes", "tags": [{"name": "a"}],
                                                 "ckan_version": ["2.10"]}
    assert (out["ext-b"]["outcome"], out["ext-b"]["patch"]) == ("no_repository", None)
    assert out["ext-c"]["outcome"] == "no_manifest"


def test_about_text_first_page_with_text(spark):
    rows = [_r(SITE, "about", "<div class='content'></div><p>tiny</p>", rank=0, ctype="text/html"),
            _r(SITE, "about", "<main><p>Real about text.</p></main>", rank=3, ctype="text/html"),
            _r(SITE, "about", "<main><p>Later page.</p></main>", rank=5, ctype="text/html")]
    out = TX.extract_about_text(_seeds(spark, SITE), spark.createDataFrame(rows, RESP)).collect()
    assert out[0]["about_text"] == "Real about text."


def test_descriptions_need_over_100_characters(spark):
    hundred = "a" * 100
    rows = [_r(SITE, "about", f"<main><p>{hundred}</p></main>", ctype="text/html")]
    tr = spark.createDataFrame([], "text string, source_lang string, translated string")
    out = TX.resolve_descriptions(_seeds(spark, SITE), spark.createDataFrame(rows, RESP), tr).collect()
    assert out[0]["detailed_description"] is None


def test_location_requests_skip_empty_rows(spark):
    seeds = _seeds(spark, "https://data.sugarlandtx.gov", "")
    titles = spark.createDataFrame([(0, "Sugar Land Data", "es"), (1, None, None)],
                                   "ord long, title string, locale string")
    about = spark.createDataFrame([(0, None), (1, " ")], "ord long, about_text string")
    out = G.build_location_requests(seeds, titles, about).collect()
    assert len(out) == 1
    assert (out[0]["host_hint"], out[0]["language_hint"], out[0]["tld_hint"]) == ("Sugarland, Texas", "es", None)
    assert "Sugar Land Data" in out[0]["prompt"] and "https://data.sugarlandtx.gov" in out[0]["prompt"]


def test_json_helpers_ignore_bad_bodies(spark):
    df = spark.createDataFrame([("{bad",), (None,)], "body string")
    assert df.select(F.try_parse_json("body")).collect() == [(None,), (None,)]
