"""End-to-end weekly jobs: extension refresh, portal refresh and site enrichment.

Each pipeline is a chain of DataFrame operators with explicit outputs under
one run folder: the URL table, the dated snapshot, the outbox of catalog
patches, a new catalog version and the history.  Intermediate results that
several later steps read are written once and read back, which cuts lineage
and keeps retried tasks from recomputing the whole chain.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import catalog as C
from portolan.operators import classify as K
from portolan.operators import collect as X
from portolan.operators import discover as D
from portolan.operators import geo as G
from portolan.operators import history as H
from portolan.operators import language as L
from portolan.operators import text as TX
from portolan.functions.urls import site_key
from portolan.session import run_dir
from portolan.sources.stage import stamp_snapshot
from portolan.sources.tables import read_table
from portolan.sources.versions import VersionedTable


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_extensions(spark: SparkSession, root: str, day: str, run_id: str, out: str,
                       history_path: str | None = None, allow_incomplete: bool = False) -> dict[str, DataFrame]:
    """Discover repositories, collect metrics for ``day``, patch the catalog and
    append the dated snapshot to the keyed history.  Rerunning for the same
    day adds nothing to the history and yields the same catalog version.

    A catalog scan that lacks packages its pages reported stops the run before
    anything is patched, unless ``allow_incomplete``; ``scan`` has its counts."""
    responses = read_table(spark, root, "responses")
    scanned, counts = D.observed_scan(read_table(spark, root, "packages"), "extension")
    packages = _materialize(scanned, os.path.join(out, "scan"))
    scan = D.scan_counts(counts)
    if scan["missing"] and not allow_incomplete:
        raise RuntimeError(f"the catalog scan lacks {scan['missing']} of {scan['reported']} extensions; nothing was patched")
    repos = _materialize(D.discover_extension_repos(packages), os.path.join(out, "repo_urls"))
    snapshot = _materialize(X.collect_repo_metrics(D.repo_keys(repos), responses, day),
                            os.path.join(out, "snapshots", f"tstamp={day}"))
    metrics = snapshot.withColumn("landed_at", F.lit(None).cast("timestamp"))
    patches, unmatched = C.patch_extension_catalog(repos, metrics)
    ob = C.outbox(patches, "package_patch", run_id, C.EXTENSION_PATCH_FIELDS)
    ob.write.mode("overwrite").json(os.path.join(out, "outbox", f"run_id={run_id}"))
    catalog = D.catalog_packages(packages, "extension", columns=["name"])
    patched, outcomes = C.apply_patches(catalog, patches.withColumn("tstamp", F.lit(day).cast("date")),
                                        C.EXTENSION_PATCH_FIELDS, ["tstamp"])
    patched.write.mode("overwrite").parquet(os.path.join(out, "catalog", "versions", run_id))
    history_path = history_path or os.path.join(out, "history")
    if VersionedTable(spark, history_path, snapshot.schema).current() is None:
        H.keyed_append(spark, read_table(spark, root, "repo_snapshots"), history_path)
    history, load = H.keyed_append(spark, snapshot, history_path)
    stamp = H.stamp_description(spark.createDataFrame([("repository-history",)], "resource_id string"),
                                F.current_timestamp()).select(
        F.lit("resource_patch").alias("action"), F.col("resource_id").alias("id"),
        F.to_json(F.struct("description")).alias("payload"), F.lit(run_id).alias("run_id"))
    stamp.write.mode("overwrite").json(os.path.join(out, "resource_outbox", f"run_id={run_id}"))
    return {"snapshot": snapshot, "repos": repos, "scan": scan, "patches": patches,
            "unmatched": unmatched, "outbox": ob, "outcomes": outcomes, "history": history,
            "load_report": load, "resource_stamp": stamp}


def refresh_extensions_job(spark: SparkSession, root: str, day: str = "2025-12-28",
                           run_id: str = "weekly") -> DataFrame:
    out = run_dir(spark, "refresh_extensions")
    return refresh_extensions(spark, root, day, run_id, out, allow_incomplete=True)["snapshot"]


def refresh_sites(spark: SparkSession, root: str, day: str, run_id: str, out: str,
                  expected_history_rows: int | None = None,
                  history_root: str | None = None) -> dict[str, DataFrame]:
    """Discover portal URLs, collect counts for ``day``, patch site packages and
    rewrite the portal history as old plus new rows (written before it is
    switched to, and refused when the old history is incomplete).  The history
    below ``history_root`` goes on from its current version; the first run
    starts from the landed snapshots."""
    packages = read_table(spark, root, "packages")
    responses = read_table(spark, root, "responses")
    sites = _materialize(D.discover_site_urls(packages), os.path.join(out, "site_urls"))
    stats = _materialize(X.collect_portal_stats(sites, responses, day), os.path.join(out, "stats"))
    site_pkgs = D.catalog_packages(packages, "site", columns=["name"])
    patches, unknown = C.patch_site_catalog(site_pkgs, stats, order_col="ord")
    ob = C.outbox(patches, "package_patch", run_id, C.SITE_COUNTS)
    ob.write.mode("overwrite").json(os.path.join(out, "outbox", f"run_id={run_id}"))
    history_root = history_root or os.path.join(out, "history")
    old = H.read_current(spark, history_root)
    if old is None:
        old = read_table(spark, root, "portal_snapshots")
    if expected_history_rows is not None:
        seen = old.count()
        if seen != expected_history_rows:
            raise RuntimeError(f"portal history scan is incomplete ({seen} of "
                               f"{expected_history_rows} rows); not rewriting it")
    new = stats.select(F.col("tstamp").cast("timestamp").alias("tstamp"), "name", "url",
                       "num_datasets", "num_groups", "num_organizations", "ckan_version",
                       "extensions")
    history, version = H.rewrite_history(spark, old, new, history_root, run_id)
    totals = X.portal_totals(stats)
    return {"stats": stats.drop("ord"), "sites": sites, "patches": patches, "unknown": unknown,
            "outbox": ob, "history": history, "totals": totals}


def refresh_sites_job(spark: SparkSession, root: str, day: str = "2025-12-28",
                      run_id: str = "weekly") -> DataFrame:
    out = run_dir(spark, "refresh_sites")
    return refresh_sites(spark, root, day, run_id, out)["stats"]


SITE_ENDPOINTS = ["status", "home", "about", "status_show", "group_list", "organization_list",
                  "package_list", "location_model"]
GEOCODE_ENDPOINTS = ["geocode_nominatim", "geocode_photon"]

ENRICHED_COLUMNS = ["tstamp", "ord", "url", "title", "name", "ckan_version", "description",
                    "api_title", "contact_email", "primary_language", "extensions", "num_groups",
                    "num_organizations", "num_datasets", "site_type", "type_confidence",
                    "detailed_description", "location", "region", "place", "country", "error",
                    "latitude", "longitude", "geocode_source"]


def enrich_sites(seeds: DataFrame, responses: DataFrame, translations: DataFrame,
                 run_time: str, work: str | None = None) -> DataFrame:
    """Bare portal URLs -> the enriched record: title and name, API profile,
    sector, description, location, coordinates and the run date first.

    With a ``work`` folder, the answers of the seed portals (one scan of the
    large answer table instead of one per stage), the page titles, about
    texts and language model (each read by two later stages) are written
    once and read back."""
    keys = seeds.select(site_key("url").alias("key")).where(F.col("key") != "").distinct()
    responses = (responses.where(F.col("endpoint").isin(*SITE_ENDPOINTS)).join(keys, "key", "left_semi")
                 .unionByName(responses.where(F.col("endpoint").isin(*GEOCODE_ENDPOINTS))))
    if work is not None:
        responses = _materialize(responses, os.path.join(work, "answers"))
    titles = TX.extract_page_titles(seeds, responses)
    about = TX.extract_about_text(seeds, responses)
    model = L.train(translations)
    if work is not None:
        titles = _materialize(titles, os.path.join(work, "titles"))
        about = _materialize(about, os.path.join(work, "about"))
        model = _materialize(model, os.path.join(work, "language_model"))
    named = TX.resolve_site_titles(seeds, responses, translations, titles=titles, model=model)
    profile = X.profile_portals(seeds, responses).drop("url")
    sector = K.classify(seeds).select("ord", "site_type", "type_confidence")
    desc = TX.resolve_descriptions(seeds, responses, translations, about=about, model=model)
    located = G.resolve_locations(seeds, responses)
    coords = G.geocode_sites(located, responses).select("ord", "latitude", "longitude", "geocode_source")
    rec = (seeds.select("ord", "url").join(named.select("ord", "title", "name"), "ord", "left")
           .join(profile, "ord", "left").join(sector, "ord", "left")
           .join(desc.select("ord", "detailed_description"), "ord", "left")
           .join(located.drop("url"), "ord", "left").join(coords, "ord", "left"))
    return stamp_snapshot(rec, run_time, "tstamp", "date").select(*ENRICHED_COLUMNS)


def enrich_sites_job(spark: SparkSession, root: str, run_time: str = "2026-01-04 02:00:00") -> DataFrame:
    return enrich_sites(read_table(spark, root, "seed_urls"), read_table(spark, root, "responses"),
                        read_table(spark, root, "translations"), run_time,
                        work=run_dir(spark, "enrich_sites"))
