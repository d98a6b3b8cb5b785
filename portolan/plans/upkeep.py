"""Runs that keep the whole catalog and its histories current, and reports on them.

Each run writes below a folder of its own or continues from the last committed
version there, and gives back its result together with its reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import vocab
from portolan.functions.urls import is_blank, site_key
from portolan.operators import catalog as C
from portolan.operators import classify as K
from portolan.operators import collect as X
from portolan.operators import discover as D
from portolan.operators import geo as G
from portolan.operators import manifests as M
from portolan.operators import repair as RP
from portolan.operators import reports as R
from portolan.operators import text as TX
from portolan.session import run_dir
from portolan.sources.tables import SCHEMAS, read_table
from portolan.sources.versions import VersionedTable


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, as several steps use it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ the whole catalog

CATALOG_FIELDS = ["title", "url", "detailed_info", "is_featured", "stars", "latest_release", "num_datasets"]


def update_catalog_run(spark: SparkSession, root: str, catalog_root: str, run_id: str,
                       badge: str = vocab.DEFAULT_BADGE) -> dict[str, DataFrame]:
    """Merge all five kinds of updates into one record per package and commit a new catalog version.

    Updates are matched to the packages as landed: the latest repository metrics
    and portal counts, manifests, then badges and featured flags.  ``outbox`` has
    one row per package that differs from the last version (from the landed
    record in the first run), with its changed fields alone.  ``unmatched`` lists
    metrics, counts and requests that name no package, and invalid requests.  A
    run that changes nothing writes no version.
    """
    t = {n: read_table(spark, root, n) for n in ["packages", "responses", "repo_snapshots", "portal_snapshots",
                                                 "featured_requests", "badge_requests"]}
    work = os.path.join(catalog_root, "runs", os.path.basename(run_dir(spark, "update_catalog")))
    packages = t["packages"]
    landed = _written(D.catalog_packages(
        packages.where(F.col("type").isin("extension", "site")),
        columns=["name", "type", "title", "url", "detailed_info", "is_featured"]).drop("ord"), os.path.join(work, "landed"))
    every = D.catalog_packages(packages, public_only=False, columns=["type", "name", "is_featured", "detailed_info"])

    repos = D.discover_extension_repos(packages)
    metrics = C.latest_metrics(repos, t["repo_snapshots"]).select("package_id", "stars", "latest_release")
    sites = D.catalog_packages(packages, "site", columns=["name"]).select("package_id", "name")
    counts = sites.join(C.latest_datasets(t["portal_snapshots"]), "name").select("package_id", "num_datasets")
    synced = M.sync_manifests(packages, t["responses"]).where(F.col("patch").isNotNull())
    patch = F.from_json("patch", M.PATCH_SCHEMA)
    texts = synced.select("package_id", *[patch[f].alias(f"new_{f}") for f in ["title", "url", "detailed_info"]])
    flags = _written(C.set_featured_flags(t["featured_requests"], every), os.path.join(work, "flags"))
    agreed = (flags.where(F.col("error").isNull()).groupBy("package_id")
              .agg(F.min("new_value").alias("flag"), F.max("new_value").alias("other"))
              .where(F.col("flag") == F.col("other")).select("package_id", "flag"))
    badged = C.prepend_badges(t["badge_requests"], every, badge)

    j = landed
    for update in [metrics, counts, texts, agreed, badged.select("package_id", F.lit(True).alias("badge"))]:
        j = j.join(update, "package_id", "left")
    text = F.coalesce("new_detailed_info", "detailed_info")
    merged = _written(j.select(
        "package_id", "name", "type", F.coalesce("new_title", "title").alias("title"),
        F.coalesce("new_url", "url").alias("url"),
        F.when(F.col("badge"), C.with_badge(text, badge)).otherwise(text).alias("detailed_info"),
        F.coalesce("flag", "is_featured").alias("is_featured"), "stars", "latest_release", "num_datasets"),
        os.path.join(work, "merged"))

    table = VersionedTable(spark, catalog_root, merged.schema)
    last = table.current()
    before = table.read(last) if last else landed.select(
        "package_id", *[F.col(f) if f in landed.columns else F.lit(None).cast(merged.schema[f].dataType).alias(f)
                        for f in CATALOG_FIELDS])
    outbox = _written(C.changed_fields(merged, before, CATALOG_FIELDS, run_id), os.path.join(work, "outbox"))
    same = last is not None and outbox.isEmpty() and last.n_rows == merged.count()
    if not same:
        table.replace(merged, run_id)

    links = repos.where(F.col("github_url").isNotNull()).select(F.col("github_url").alias("url"))
    names = t["portal_snapshots"].select("name").distinct()
    bad_badges = C.badge_outcomes(t["badge_requests"], badged).where(F.col("outcome") == "failed")
    unmatched = (
        t["repo_snapshots"].select("url").distinct().join(links, "url", "left_anti")
        .select(F.lit("repository metrics").alias("update"), F.col("url").alias("ref"), F.lit("not_found").alias("reason"))
        .unionByName(names.join(sites, "name", "left_anti").select(
            F.lit("portal counts").alias("update"), F.col("name").alias("ref"), F.lit("not_found").alias("reason")))
        .unionByName(flags.where(F.col("error").isNotNull()).select(
            F.lit("featured flag").alias("update"), F.col("dataset_url").alias("ref"), F.col("error").alias("reason")).distinct())
        .unionByName(bad_badges.select(
            F.lit("badge").alias("update"), F.col("name").alias("ref"), F.lit("not_found").alias("reason"))))
    return {"catalog": merged, "outbox": outbox, "unmatched": _written(unmatched, os.path.join(work, "unmatched"))}


def update_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every public extension and portal package with all its updates merged."""
    return update_catalog_run(spark, root, run_dir(spark, "catalog"), "weekly")["catalog"]


# ------------------------------------------------------------------ manifests of chosen packages

def sync_manifests_run(spark: SparkSession, root: str, refs: DataFrame | list[str] | str, run_id: str, out: str,
                       file_name: str = M.DEFAULT_MANIFEST_FILE) -> dict[str, DataFrame]:
    """Overlay manifests on chosen extensions: package names or catalog addresses, or ``all``.

    ``preview`` has a row per reference with the fields that its manifest sets,
    ``outbox`` one row per updated package however many references name it, and
    ``summary`` the references by outcome.
    """
    packages = read_table(spark, root, "packages")
    if isinstance(refs, str) and refs.strip() == "all":
        refs = D.catalog_packages(packages, "extension", columns=["name"]).select(F.col("name").alias("ref")).distinct()
    elif not isinstance(refs, DataFrame):
        refs = spark.createDataFrame([(r,) for r in (refs.split(",") if isinstance(refs, str) else refs)], "ref string")
    chosen = M.chosen_packages(refs, packages)
    wanted = packages.join(chosen.where(F.col("package_id").isNotNull()).select("package_id").distinct(),
                           "package_id", "left_semi")
    synced = _written(M.sync_manifests(wanted, read_table(spark, root, "responses"), file_name), os.path.join(out, "synced"))
    preview = _written(M.patches_by_reference(chosen, synced), os.path.join(out, "preview"))
    outbox = _written(M.manifest_outbox(synced, run_id), os.path.join(out, "outbox"))
    summary = M.outcome_summary(preview.select(F.col("ref").alias("name"), "outcome"))
    return {"preview": preview, "outbox": outbox, "summary": summary}


def sync_chosen_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The manifest sync for the packages that badge requests name."""
    refs = read_table(spark, root, "badge_requests").select(F.col("url").alias("ref"))
    return sync_manifests_run(spark, root, refs, "chosen", run_dir(spark, "sync_chosen_manifests"))["preview"]


# ------------------------------------------------------------------ portal history

HISTORY_SCHEMA = SCHEMAS["portal_snapshots"][:-1].add("source", "string")


def backfill_history_run(spark: SparkSession, root: str, history_root: str) -> dict[str, DataFrame]:
    """Add the days that the portal history lacks, each as a version of its own.

    The history starts from the landed snapshots (source ``stored``).  All
    missing rows are computed and written in one pass; then each day is
    committed on top of the last version, so a run that stops between two days
    goes on with the next one.  An incomplete history stops the run untouched.
    ``report`` counts stored and backfilled rows per day.
    """
    history = VersionedTable(spark, history_root, HISTORY_SCHEMA)
    if history.current() is None:
        history.append(read_table(spark, root, "portal_snapshots").withColumn("source", F.lit("stored")), "stored")
    version = history.current()
    known = history.read(version).select(F.to_date("tstamp").alias("day"), R.portal_url("url").alias("key")).distinct()
    sites = D.discover_site_urls(read_table(spark, root, "packages"))
    found = X.collect_portal_days(sites, read_table(spark, root, "responses")).withColumn("source", F.lit("backfilled"))
    missing = (found.withColumn("day", F.to_date("tstamp")).withColumn("key", site_key("url"))
               .join(known, ["day", "key"], "left_anti").drop("key"))
    staged = os.path.join(history_root, "parts", os.path.basename(run_dir(spark, "backfill")))
    missing.repartition("day").write.partitionBy("day").parquet(staged)
    if not missing.isEmpty():
        days = spark.read.parquet(staged).groupBy(F.date_format("day", "yyyy-MM-dd").alias("day")).count().orderBy("day")
        for day, n in days.collect():
            version = history.commit([*version.parts, os.path.join(staged, f"day={day}")], version.n_rows + n, day, version)
    rows = history.read(version)
    report = rows.groupBy(F.to_date("tstamp").alias("day")).agg(
        F.count_if(F.col("source") == "stored").alias("stored"), F.count_if(F.col("source") == "backfilled").alias("backfilled"))
    return {"history": rows, "report": report}


def backfill_portal_history(spark: SparkSession, root: str) -> DataFrame:
    """The portal history with the missing days filled from all landed answers."""
    return backfill_history_run(spark, root, run_dir(spark, "portal_history"))["history"]


# ------------------------------------------------------------------ new portals, reports

def draft_new_portals(spark: SparkSession, root: str) -> DataFrame:
    """A draft catalog record for each seed portal whose host no catalog portal has."""
    seeds, responses = read_table(spark, root, "seed_urls"), read_table(spark, root, "responses")
    new = _written(D.new_hosts(seeds, D.discover_site_urls(read_table(spark, root, "packages"))),
                   os.path.join(run_dir(spark, "draft_new_portals"), "new"))
    picked = new.select("ord", "url")
    titles = TX.slugify_titles(TX.extract_page_titles(picked, responses))
    profile = X.profile_portals(picked, responses).select("ord", "ckan_version", "description", "num_datasets")
    return (new.select("host", "ord", site_key("url").alias("url")).join(titles, "ord", "left")
            .join(K.classify_sites(picked).select("ord", "site_type"), "ord", "left").join(profile, "ord", "left")
            .select("host", "ord", "url", "title", "name", "site_type", "ckan_version", "description", "num_datasets"))


def _first_of_host(seeds: DataFrame) -> DataFrame:
    """(``host``, ``ord``, ``url``) of the first seed of each host."""
    return (seeds.select(D.portal_host("url").alias("host"), "ord", "url").where(F.col("host") != "")
            .groupBy("host").agg(F.min_by("url", "ord").alias("url"), F.min("ord").alias("ord")))


def complete_sites_run(spark: SparkSession, root: str, run_id: str, out: str) -> dict[str, DataFrame]:
    """Fill what portal records lack from the seed portal of the same host.

    ``sites`` has the completed records, ``outbox`` a row per package that gains a
    field, with the gained fields alone, and ``without_seed`` the portals whose host
    no seed has.  Only seeds that serve a portal are enriched."""
    packages, responses = read_table(spark, root, "packages"), read_table(spark, root, "responses")
    record = D.catalog_packages(packages, "site", columns=["notes", "extras"]).drop("ord")
    sites = D.discover_site_urls(packages).drop("ord").withColumn("host", D.portal_host("url"))
    firsts = _first_of_host(read_table(spark, root, "seed_urls"))
    picked = _written(firsts.join(sites.select("host").distinct(), "host", "left_semi"), os.path.join(out, "picked"))
    seeds = picked.select("ord", "url")
    located = _written(G.resolve_locations(seeds, responses).drop("url", "error"), os.path.join(out, "located"))
    points = G.geocode_sites(located, responses).select("ord", "latitude", "longitude")
    enriched = (picked.select("host", "ord").join(located, "ord", "left").join(points, "ord", "left")
                .join(K.classify_sites(seeds).select("ord", "site_type"), "ord", "left")
                .join(X.profile_portals(seeds, responses).select("ord", "description"), "ord", "left"))
    completed = _written(C.complete_sites(sites.join(record.select("package_id", "notes"), "package_id"), enriched),
                         os.path.join(out, "sites"))
    outbox = C.outbox(C.completion_patches(completed, record), "package_patch", run_id, C.SITE_FIELDS)
    return {"sites": completed, "outbox": _written(outbox, os.path.join(out, "outbox")),
            "without_seed": sites.join(firsts, "host", "left_anti").select("package_id", "name", "url")}


def complete_site_records(spark: SparkSession, root: str) -> DataFrame:
    """Portal records of the catalog with notes, sector, place and coordinates filled in."""
    return complete_sites_run(spark, root, "complete", run_dir(spark, "complete_site_records"))["sites"]


def build_portal_map(spark: SparkSession, root: str) -> DataFrame:
    """One map point per location, with its portals and their datasets."""
    seeds, responses = read_table(spark, root, "seed_urls"), read_table(spark, root, "responses")
    located = _written(G.resolve_locations(seeds, responses), os.path.join(run_dir(spark, "build_portal_map"), "located"))
    points = G.geocode_sites(located, responses).where(F.col("latitude").isNotNull())
    hosts = (points.join(seeds.select("ord", D.portal_host("url").alias("host")), "ord")
             .where(F.col("host") != "").select("host", "ord", "location", "latitude", "longitude"))
    return G.portal_map(hosts, read_table(spark, root, "portal_snapshots"))


def repair_repository_links(spark: SparkSession, root: str) -> DataFrame:
    """The present address of every extension's repository, renames followed to their end."""
    repos = D.discover_extension_repos(read_table(spark, root, "packages"))
    names = RP.latest_names(read_table(spark, root, "responses"))
    return RP.repair_links(repos, RP.present_names(names, run_dir(spark, "repair_repository_links")))


def collection_health(spark: SparkSession, root: str) -> DataFrame:
    """Calls by outcome, entities asked and entities answered, per day and endpoint."""
    return R.collection_health(read_table(spark, root, "responses"))


def portal_release_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many release lines in use are newer than each portal's."""
    return R.portal_release_lag(read_table(spark, root, "portal_snapshots"))


def check_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Whether the landed catalog scan holds all packages that its pages reported."""
    return D.check_catalog_scan(read_table(spark, root, "packages"))


def extension_version_support(spark: SparkSession, root: str) -> DataFrame:
    """Release lines each extension supports, and how many portals run one of them."""
    synced = M.sync_manifests(read_table(spark, root, "packages"), read_table(spark, root, "responses"))
    return R.extension_version_support(synced, portal_release_lag(spark, root))


def weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, all portals, datasets, repositories and stars by their last known values."""
    return R.weekly_growth(read_table(spark, root, "portal_snapshots"), read_table(spark, root, "repo_snapshots"))
