"""Location enrichment: hints from hosts, landed model answers, landed geocodes.

Model and geocoder calls happen elsewhere; their answers arrive as rows of
``responses``.  Here they are parsed with built-in JSON and regex functions
and chosen with first-by-order aggregates, so no Python runs on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import places as P
from portolan.functions.answers import first_by, model_content, parsed, vget
from portolan.functions.urls import host_of, is_blank, site_key, trim_ws
from portolan.functions.cast import try_cast
from portolan.operators.discover import portal_host
from portolan.operators.reports import latest_per, reachable

NO_DATA = "No data available"
NO_LOCATION_ERROR = "no answer named a country or place"


def country_from_tld(seeds: DataFrame) -> DataFrame:
    tld = P.tld_of(host_of("url"))
    code = P.country_code_of(F.col("tld"))
    return (seeds.select("ord", tld.alias("tld"))
            .withColumn("country_code", code)
            .withColumn("country", P.country_name_of(F.col("country_code"))))


def place_from_host(seeds: DataFrame) -> DataFrame:
    return seeds.select("ord", P.place_from_host(host_of("url")).alias("place"))


def _tag(content: Column, tag: str) -> Column:
    v = F.regexp_extract(content, "(?m)" + tag + r":[ \t]*([^\r\n]*)", 1)
    return F.when(content.rlike("(?m)" + tag + ":"), trim_ws(v))


def _answer_fields(content: Column) -> dict[str, Column]:
    """Location fields of one model answer: a JSON object with a ``location``
    key, else the tagged lines."""
    js = F.try_parse_json(content)
    is_obj = F.regexp_like(F.coalesce(content, F.lit("")), F.lit(r"^\s*\{")) & \
        vget(js, "$.location", "variant").isNotNull()
    out = {}
    for name, tag in [("location", "LOCATION"), ("region", "REGION"), ("place", "PLACE"),
                      ("country", "COUNTRY")]:
        out[name] = F.when(is_obj, vget(js, f"$.{name}", "string")).otherwise(_tag(content, tag))
    return out


def parse_location_answers(responses: DataFrame) -> DataFrame:
    """Location, region, place and country out of every landed model answer."""
    rows = responses.where((F.col("endpoint") == "location_model") & (F.col("status") == 200))
    f = _answer_fields(model_content("body"))
    return rows.select("key", "attempt", "fetched_at", f["location"].alias("location"),
                       P.normalize_region(f["region"]).alias("region"),
                       f["place"].alias("place"), f["country"].alias("country"))


def raw_regions(responses: DataFrame) -> DataFrame:
    rows = responses.where((F.col("endpoint") == "location_model") & (F.col("status") == 200))
    return rows.select(_answer_fields(model_content("body"))["region"].alias("raw_region"))


def normalize_regions(responses: DataFrame) -> DataFrame:
    return (raw_regions(responses).distinct()
            .select("raw_region", P.normalize_region(F.col("raw_region")).alias("region")))


def _chosen_answers(responses: DataFrame, keys: DataFrame, after=None, until=None) -> DataFrame:
    rows = responses.where((F.col("endpoint") == "location_model") & (F.col("status") == 200))
    if after is not None:
        rows = rows.where(F.col("fetched_at") > F.lit(after).cast("timestamp"))
    if until is not None:
        rows = rows.where(F.col("fetched_at") <= F.lit(until).cast("timestamp"))
    rows = rows.join(keys, "key", "left_semi")
    f = _answer_fields(model_content("body"))

    def blank(c):
        return F.coalesce(c, F.lit(""))
    parsed_rows = rows.select("key", "attempt", "fetched_at", "body",
                              blank(f["location"]).alias("location"),
                              P.normalize_region(f["region"]).alias("region"),
                              blank(f["place"]).alias("place"), blank(f["country"]).alias("country"))
    # Unhelpful answers sort last and are dropped after the aggregate, so each
    # answer is parsed once.
    unhelpful = is_blank(F.col("country")) & is_blank(F.col("place"))
    best = first_by(parsed_rows, ["key"],
                    [unhelpful, F.col("attempt"), F.col("fetched_at"), F.xxhash64("body")],
                    {"unhelpful": unhelpful, **{c: F.col(c) for c in ["location", "region", "place", "country"]}})
    return best.where(~F.col("unhelpful")).drop("unhelpful")


def resolve_locations(seeds: DataFrame, responses: DataFrame, after=None, until=None) -> DataFrame:
    """Location, region, place and country per seed from its first helpful model
    answer; an ``error`` when none helps."""
    seeds_k = seeds.withColumn("key", site_key("url"))
    keys = seeds_k.select("key").where(F.col("key") != "").distinct()
    chosen = _chosen_answers(responses, keys, after, until).withColumn("_hit", F.lit(True))
    j = seeds_k.join(chosen, "key", "left")
    blank_key = F.col("key") == ""
    hit = F.col("_hit").isNotNull()
    return j.select(
        "ord", "url",
        F.when(hit & ~blank_key, F.col("location")).otherwise(F.lit("")).alias("location"),
        F.when(hit & ~blank_key, F.col("region")).otherwise(F.lit("Global / Uncertain")).alias("region"),
        F.when(hit & ~blank_key, F.col("place")).otherwise(F.lit("")).alias("place"),
        F.when(hit & ~blank_key, F.col("country")).otherwise(F.lit("")).alias("country"),
        F.when(hit & ~blank_key, F.lit(None).cast("string")).when(blank_key, F.lit(NO_DATA))
        .otherwise(F.lit(NO_LOCATION_ERROR)).alias("error"))


def retry_failed_locations(first_pass: DataFrame, seeds: DataFrame, responses: DataFrame,
                           after) -> DataFrame:
    """Resolve again, from answers fetched after ``after``, only the rows whose
    error is set; a retry that chooses nothing keeps the first-pass values."""
    failed = first_pass.where(~is_blank(F.col("error")))
    kept = first_pass.where(is_blank(F.col("error")))
    again_seeds = seeds.join(failed.select("ord"), "ord", "left_semi")
    again = resolve_locations(again_seeds, responses, after=after).where(F.col("error").isNull())
    cols = ["location", "region", "place", "country", "error"]
    redone = failed.alias("f").join(again.alias("a"), "ord", "left").select(
        "ord", F.col("f.url").alias("url"),
        *[F.when(F.col("a.ord").isNotNull(), F.col(f"a.{c}")).otherwise(F.col(f"f.{c}")).alias(c)
          for c in cols])
    return kept.unionByName(redone)


def flag_broad_locations(locations: DataFrame) -> DataFrame:
    return (locations.select("location").distinct()
            .select("location", P.is_broad_location(F.col("location")).alias("is_broad")))


def _dec(c: Column) -> Column:
    """Coordinates to five decimals as Python's formatting does: Java's decimal
    formatter rounds the exact binary value (Spark's ``round`` reads the
    shortest decimal text instead and differs in the last digit on values such
    as 4.358095)."""
    return F.regexp_replace(F.format_number(c, 5), ",", "").try_cast("decimal(8,5)")


def _geo_points(rows: DataFrame) -> DataFrame:
    v = parsed("body")
    nom_lat = try_cast(vget(v, "$[0].lat", "string"), "double")
    nom_lon = try_cast(vget(v, "$[0].lon", "string"), "double")
    ph_lon = vget(v, "$.features[0].geometry.coordinates[0]", "double")
    ph_lat = vget(v, "$.features[0].geometry.coordinates[1]", "double")
    nom = F.col("endpoint") == "geocode_nominatim"
    lat = F.when(nom, nom_lat).otherwise(ph_lat)
    lon = F.when(nom, nom_lon).otherwise(ph_lon)
    both = lat.isNotNull() & lon.isNotNull()
    return rows.withColumn("_lat", F.when(both, lat)).withColumn("_lon", F.when(both, lon))


def parse_geocodes(responses: DataFrame) -> DataFrame:
    rows = responses.where(F.col("endpoint").isin("geocode_nominatim", "geocode_photon")
                           & (F.col("status") == 200))
    return _geo_points(rows).select("key", "endpoint", "fetched_at",
                                    _dec(F.col("_lat")).alias("latitude"),
                                    _dec(F.col("_lon")).alias("longitude"))


def _latest_geocodes(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location text and provider: the latest answer, and its point when the
    answer has status 200 and a usable first hit."""
    rows = (responses.where(F.col("endpoint").isin("geocode_nominatim", "geocode_photon"))
            .join(locations.select(F.col("location").alias("key")).distinct(), "key", "left_semi"))
    pts = _geo_points(rows)
    ok = (F.col("status") == 200) & F.col("_lat").isNotNull()
    latest = (pts.groupBy("key", "endpoint")
              .agg(F.max(F.struct("fetched_at", "attempt", "rank", F.coalesce("status", F.lit(-1)).alias("s"),
                                  F.when(ok, F.col("_lat")).alias("lat"),
                                  F.when(ok, F.col("_lon")).alias("lon"))).alias("m"),
                   F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("bad")))
    return latest.groupBy("key").agg(
        F.max(F.when(F.col("endpoint") == "geocode_nominatim", F.col("m.lat"))).alias("n_lat"),
        F.max(F.when(F.col("endpoint") == "geocode_nominatim", F.col("m.lon"))).alias("n_lon"),
        F.max(F.when(F.col("endpoint") == "geocode_photon", F.col("m.lat"))).alias("p_lat"),
        F.max(F.when(F.col("endpoint") == "geocode_photon", F.col("m.lon"))).alias("p_lon"),
        (F.sum("bad") > 0).alias("provider_error"))


def geocode_sites(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Coordinates per located row, or the reason it has none."""
    geo = _latest_geocodes(responses, locations)
    j = locations.join(geo, locations["location"] == geo["key"], "left")
    loc = F.col("location")
    nom = F.col("n_lat").isNotNull()
    ph = F.col("p_lat").isNotNull()
    source = (F.when(is_blank(loc), F.lit("empty_location"))
              .when(P.is_broad_location(loc), F.lit("continent_skipped"))
              .when(nom, F.lit("nominatim")).when(ph, F.lit("photon"))
              .otherwise(F.lit("not_found")))
    found = source.isin("nominatim", "photon")
    lat = F.when(source == "nominatim", F.col("n_lat")).when(source == "photon", F.col("p_lat"))
    lon = F.when(source == "nominatim", F.col("n_lon")).when(source == "photon", F.col("p_lon"))
    return j.select("ord", "location", _dec(F.when(found, lat)).alias("latitude"),
                    _dec(F.when(found, lon)).alias("longitude"), source.alias("geocode_source"),
                    F.coalesce(F.col("provider_error"), F.lit(False)).alias("provider_error"))


def portal_map(hosts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One point per location with its portals and the datasets they publish.

    ``hosts`` has ``host``, ``ord``, ``location``, ``latitude`` and ``longitude`` of
    located seeds; a host counts once, where its first seed is.  Datasets come from
    each host's latest snapshot that answered."""
    placed = first_by(hosts, ["host"], [F.col("ord")], {c: F.col(c) for c in ["location", "latitude", "longitude"]})
    answered = snapshots.where(reachable()).select(portal_host("url").alias("host"), "tstamp", "landed_at", "url", "num_datasets")
    counts = latest_per(answered, ["host"], ["tstamp", "landed_at", "url"], ["num_datasets"])
    return placed.join(counts, "host", "left").groupBy("location").agg(
        F.max("latitude").cast("double").alias("latitude"), F.max("longitude").cast("double").alias("longitude"),
        F.count(F.lit(1)).alias("portals"), F.sum("num_datasets").alias("num_datasets"))


def geocode_report(geocoded: DataFrame) -> DataFrame:
    s = F.col("geocode_source")
    total = F.count(F.lit(1))
    return geocoded.agg(
        total.alias("total"),
        F.count_if(s.isin("nominatim", "photon")).alias("found"),
        F.count_if(s == "continent_skipped").alias("skipped"),
        F.count_if(s == "empty_location").alias("empty"),
        F.count_if(s == "not_found").alias("not_found"),
        F.count_if(F.col("provider_error")).alias("provider_errors"),
    ).withColumn("rate", F.try_divide(F.col("found").cast("double"),
                                      (F.col("total") - F.col("skipped")).cast("double")))


def location_coverage(located: DataFrame) -> DataFrame:
    out = located.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("error").isNull()).alias("succeeded"),
                      F.count_if(F.col("error").isNotNull()).alias("failed"),
                      F.count_if(~is_blank(F.col("country"))).alias("with_country"))

    def share(c):
        return F.try_divide(F.col(c).cast("double"), F.col("total").cast("double"))
    return out.select("*", share("succeeded").alias("succeeded_share"),
                      share("failed").alias("failed_share"), share("with_country").alias("country_share"))


def region_distribution(located: DataFrame) -> DataFrame:
    """Rows per region with their share of all rows, largest first.  The total
    is a one-row aggregate joined to the (at most eight) region rows."""
    counts = located.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    total = located.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(total).select("region", "n", (F.col("n") / F.col("_total")).alias("share"))
            .orderBy(F.col("n").desc(), F.col("region").asc()))


def build_location_requests(seeds: DataFrame, titles: DataFrame, about: DataFrame) -> DataFrame:
    """One location question per portal that has a url, title or description."""
    host = host_of("url")
    tld_country = P.country_name_of(P.country_code_of(P.tld_of(host)))
    locale = F.lower(F.coalesce(F.col("locale"), F.lit("")))
    lang_hint = F.when((locale != "") & ~locale.startswith("en"), F.col("locale"))
    j = (seeds.join(titles.select("ord", "title", "locale"), "ord", "left")
         .join(about.select("ord", "about_text"), "ord", "left")
         .withColumn("_url", site_key("url"))
         .where(~(is_blank(F.col("_url")) & is_blank(F.col("title")) & is_blank(F.col("about_text"))))
         .withColumn("tld_hint", tld_country)
         .withColumn("host_hint", P.place_from_host(host))
         .withColumn("language_hint", lang_hint))
    hints = F.concat_ws("\n",
                        F.when(F.col("tld_hint").isNotNull(),
                               F.concat(F.lit("- The country-code domain suggests: "), F.col("tld_hint"))),
                        F.when(F.col("host_hint").isNotNull(),
                               F.concat(F.lit("- The host name suggests: "), F.col("host_hint"))),
                        F.when(F.col("language_hint").isNotNull(),
                               F.concat(F.lit("- The site's default language is: "), F.col("language_hint"))))
    hints = F.when(hints == "", F.lit("- No hints are available.")).otherwise(hints)
    prompt = F.concat(
        F.lit("Which place does this open-data portal serve?\n"),
        F.lit("URL: "), F.coalesce(F.col("_url"), F.lit("")), F.lit("\n"),
        F.lit("Title: "), F.coalesce(F.col("title"), F.lit("")), F.lit("\n"),
        F.lit("Description: "), F.coalesce(F.col("about_text"), F.lit("")), F.lit("\n"),
        F.lit("Hints:\n"), hints, F.lit("\n"),
        F.lit("Answer with lines LOCATION:, REGION:, PLACE: and COUNTRY:."))
    return j.select("ord", F.col("_url").alias("url"), "tld_hint", "host_hint", "language_hint",
                    prompt.alias("prompt"))
