"""Worked examples of the URL, classification, text and place rules.

Inputs are small rows built here, odd ones included (blanks, tabs, missing
schemes, repeated keys).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.functions import places as P
from portolan.functions.urls import clean_url, host_of, repo_link, site_key
from portolan.operators import geo as G


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,expected", [
    ("see http://github.com/a/b.git/ now", "https://github.com/a/b"),
    ("at https://github.com/a/b.", "https://github.com/a/b."),
    ("https://www.github.com/a/b", None),
    ("HTTP://GitHub.com/Owner/Repo", "HTTP://GitHub.com/Owner/Repo"),
    ("github.com/a/b", None),
    (None, None),
])
def test_repository_link(spark, text, expected):
    assert _one(spark, repo_link, text) == expected


@pytest.mark.parametrize("url,clean,key", [
    ("example.org/", "https://example.org/", "https://example.org"),
    ("\thttps://x.org \n", "https://x.org", "https://x.org"),
    ("HTTPS://X.ORG", "https://HTTPS://X.ORG", "https://HTTPS://X.ORG"),
    ("   ", None, ""),
    (None, None, ""),
    ("http://", None, "http:"),
])
def test_url_cleaning(spark, url, clean, key):
    assert _one(spark, clean_url, url) == clean
    assert _one(spark, site_key, url) == key


def test_normalizing_twice_changes_nothing(spark):
    df = spark.createDataFrame([("a.org//",), (" https://b.org/x/ ",), ("",)], "v string")
    once = df.select(site_key("v").alias("v"))
    twice = once.select(site_key("v").alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("url,country", [
    ("https://x.uk", "United Kingdom"), ("https://x.io", None), ("https://datos.gob.ar", "Argentina"),
    ("https://x.eu:8443", "European Union"), ("x.de", None),
])
def test_country_from_tld(spark, url, country):
    seeds = spark.createDataFrame([(0, url)], "ord long, url string")
    assert G.country_from_tld(seeds).collect()[0]["country"] == country


@pytest.mark.parametrize("url,place", [
    ("https://data.sugarlandtx.gov", "Sugarland, Texas"), ("https://newyork.example.org", "Newyork"),
    ("https://www.example.org", None), ("nohost", None),
])
def test_place_from_host(spark, url, place):
    assert _one(spark, lambda c: P.place_from_host(host_of(c)), url) == place


@pytest.mark.parametrize("raw,region", [
    ("Western Europe", "Europe"), ("Reunion", "Europe"), ("north america", "Global / Uncertain"),
    ("Brazil", "Global / Uncertain"), (" North America ", "North America"), (None, "Global / Uncertain"),
])
def test_region_normalization(spark, raw, region):
    assert _one(spark, P.normalize_region, raw) == region


@pytest.mark.parametrize("loc,broad", [
    ("Australia", True), ("Region of Waterloo", True), (None, True), ("  ", True),
    ("Buenos Aires, Argentina", False), ("ASIA ", True),
])
def test_broad_locations(spark, loc, broad):
    assert _one(spark, P.is_broad_location, loc) is broad
