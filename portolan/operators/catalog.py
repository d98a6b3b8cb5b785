"""Catalog updates: sparse patches, an outbox of intended writes, and curation.

A patch is a struct of nullable fields where null means "leave alone".
Applying patches is a join and a new catalog version; nothing is updated in
place and packages are never inserted.  Every intended remote write leaves
as one ``outbox`` row (action, id, JSON payload, run id).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.urls import is_blank, trim_ws
from portolan.functions.cast import try_cast


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_count(c) -> Column:
    """A count as an integer: null or unparsable gives 0; decimals truncate."""
    c = _c(c)
    return F.coalesce(try_cast(try_cast(c.cast("string"), "double"), "bigint"), F.lit(0).cast("bigint"))


def patch_release_date(c) -> Column:
    """Null for ``No releases``; ``yyyy-MM-dd`` when it reads year-month-day with
    one- or two-digit month and day; otherwise unchanged."""
    c = _c(c)
    d = F.try_to_date(c, "yyyy-M-d")
    ok = c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    return (F.when(c == "No releases", F.lit(None).cast("string"))
            .when(ok & d.isNotNull(), F.date_format(d, "yyyy-MM-dd")).otherwise(c))


EXTENSION_PATCH_FIELDS = ["forks_count", "total_releases", "latest_release", "release_date", "stars",
                          "open_issues", "contributors_count", "discussions"]


def extension_patch_fields() -> dict[str, Column]:
    return {
        "forks_count": as_count("forks_count"),
        "total_releases": as_count("total_releases"),
        "latest_release": F.col("latest_release"),
        "release_date": patch_release_date("release_date"),
        "stars": as_count("stars"),
        "open_issues": as_count("open_issues"),
        "contributors_count": as_count("contributors_count"),
        "discussions": F.when(F.coalesce(F.col("discussions").cast("boolean"), F.lit(False)),
                              F.lit("TRUE")).otherwise(F.lit("FALSE")),
    }


def package_name_from_catalog_url(c) -> Column:
    c = _c(c)
    return F.when(c.contains("/extension/"), F.substring_index(c, "/extension/", -1))


def patch_extension_catalog(repos: DataFrame, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sparse patch per extension package whose repository link equals a metrics
    url exactly; shared links reach only the package of highest ord; later
    metrics rows win.  Returns (patches, unmatched metrics rows)."""
    owners = (repos.where(F.col("github_url").isNotNull())
              .groupBy("github_url")
              .agg(F.max_by(F.struct("package_id", "name", "catalog_url"), F.col("ord")).alias("p"))
              .select("github_url", "p.*")
              .withColumn("name", package_name_from_catalog_url("catalog_url"))
              .where(~is_blank(F.col("name"))))
    fields = extension_patch_fields()
    latest = (metrics.groupBy("url")
              .agg(F.max_by(F.struct(*[v.alias(k) for k, v in fields.items()]),
                            F.struct("landed_at", "tstamp")).alias("m"))
              .select(F.col("url").alias("github_url"), "m.*"))
    patches = owners.join(latest, "github_url", "inner").select(
        "package_id", "name", "github_url", *EXTENSION_PATCH_FIELDS)
    unmatched = metrics.join(repos.where(F.col("github_url").isNotNull())
                             .select(F.col("github_url").alias("url")).distinct(), "url", "left_anti")
    return patches.select("package_id", "name", "github_url", "forks_count", "total_releases",
                          "latest_release", "release_date", "stars", "open_issues",
                          "contributors_count", "discussions"), unmatched


def unmatched_metrics(repos: DataFrame, metrics: DataFrame) -> DataFrame:
    links = repos.where(F.col("github_url").isNotNull()).select(F.col("github_url").alias("url")).distinct()
    return (metrics.join(links, "url", "left_anti")
            .groupBy("repository_name", "url").agg(F.count(F.lit(1)).alias("n_rows")))


def outbox(patches: DataFrame, action: str, run_id: str, fields: list[str]) -> DataFrame:
    """One outbox row per patch: the package id and a JSON payload of its
    non-null fields.  A patch with no field to send becomes an ``error`` row."""
    empty = reduce(lambda a, b: a & b, [F.col(f).isNull() for f in fields])
    payload = F.to_json(F.struct(F.col("package_id").alias("id"), *[F.col(f) for f in fields]))
    return patches.select(
        F.when(empty, F.lit("error")).otherwise(F.lit(action)).alias("action"),
        F.col("package_id").alias("id"),
        F.when(empty, F.to_json(F.struct(F.col("package_id").alias("id"),
                                         F.lit("empty patch").alias("error")))).otherwise(payload).alias("payload"),
        F.lit(run_id).alias("run_id"))


SITE_COUNTS = ["num_datasets", "num_groups", "num_organizations"]


def patch_site_catalog(sites: DataFrame, stats: DataFrame,
                       order_col: str = "landed_at") -> tuple[DataFrame, DataFrame]:
    """Count patches for site packages matched by exact name; negative counts are
    left out; later stats rows of a package win.  Returns (patches, stats
    names with no package)."""
    named = stats.where(~is_blank(F.col("name")))
    counts = {c: F.when(as_count(c) >= 0, as_count(c)) for c in SITE_COUNTS}
    latest = (named.groupBy("name")
              .agg(F.max_by(F.struct(*[v.alias(k) for k, v in counts.items()]), F.col(order_col))
                   .alias("m"))
              .select("name", "m.*"))
    pk = sites.select("package_id", "name")
    patches = pk.join(latest, "name", "inner").select("package_id", "name", *SITE_COUNTS)
    unknown = latest.select("name").join(pk, "name", "left_anti")
    return patches, unknown


def apply_patches(catalog: DataFrame, patches: DataFrame, fields: list[str],
                  order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per package and field the latest non-null patched value (by ``order``),
    joined to the catalog: existing packages only.  Returns (patched catalog,
    outcome per patch).  Applying the same patches twice gives the same rows."""
    o = F.struct(*[F.col(c) for c in order])
    agg = patches.groupBy("package_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), o)).alias(f) for f in fields],
        F.lit(True).alias("patched"))
    base = catalog.select("package_id", "name")
    merged = base.join(agg, "package_id", "left").select(
        "package_id", "name", *fields, F.coalesce(F.col("patched"), F.lit(False)).alias("patched"))
    outcome = patches.join(base.select("package_id", F.lit(True).alias("_k")), "package_id", "left").select(
        "package_id", *order,
        F.when(F.col("_k").isNotNull(), F.lit("updated")).otherwise(F.lit("not_found")).alias("outcome"))
    return merged, outcome


def latest_metrics(repos: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each extension package's newest value of every patched field over all snapshot days.

    A day's patch is its last landed row, nulls included; the newest day with a value counts."""
    patches = dated_patches(repos, metrics)
    order = F.struct("tstamp", "landed_at")
    return patches.groupBy("package_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in EXTENSION_PATCH_FIELDS])


def dated_patches(repos: DataFrame, metrics: DataFrame) -> DataFrame:
    """One extension patch per repository link and snapshot day, for the package that gets it."""
    owners = (repos.where(F.col("github_url").isNotNull()).groupBy("github_url")
              .agg(F.max_by(F.struct("package_id", "catalog_url"), F.col("ord")).alias("p"))
              .select("github_url", "p.*")
              .withColumn("name", package_name_from_catalog_url("catalog_url"))
              .where(F.col("name").isNotNull() & (F.trim("name") != "")))
    fields = extension_patch_fields()
    # The day's last landed row, whole (its nulls included), as the day's patch job would emit it.
    daily = (metrics.groupBy(F.col("url").alias("github_url"), "tstamp")
             .agg(F.max_by(F.struct(F.col("landed_at"), *[v.alias(k) for k, v in fields.items()]),
                           F.col("landed_at")).alias("p"))
             .select("github_url", "tstamp", "p.*"))
    return owners.select("github_url", "package_id").join(daily, "github_url", "inner")


def latest_datasets(snapshots: DataFrame) -> DataFrame:
    """(``name``, ``num_datasets``): the count of the newest day whose last landed row has one, by package name."""
    count = as_count("num_datasets")
    daily = (snapshots.where(~is_blank(F.col("name"))).groupBy("name", F.to_date("tstamp").alias("day"))
             .agg(F.max_by(count, F.col("landed_at")).alias("n")))
    return daily.where(F.col("n") >= 0).groupBy("name").agg(F.max_by("n", "day").alias("num_datasets"))


def changed_fields(now: DataFrame, before: DataFrame, fields: list[str], run_id: str) -> DataFrame:
    """One outbox row per package that differs from ``before``, its changed fields merged.

    A field that lost its value is named in ``cleared``."""
    old = before.select("package_id", F.struct(*fields).alias("old"))
    differs = {f: ~F.col(f).eqNullSafe(F.col("old")[f]) for f in fields}
    cleared = F.filter(F.array(*[F.when(d & F.col(f).isNull(), F.lit(f)) for f, d in differs.items()]), lambda f: f.isNotNull())
    payload = F.struct(F.col("package_id").alias("id"), *[F.when(d, F.col(f)).alias(f) for f, d in differs.items()],
                       F.when(F.size(cleared) > 0, cleared).alias("cleared"))
    return now.join(old, "package_id", "left").where(reduce(lambda a, b: a | b, differs.values())).select(
        F.lit("package_patch").alias("action"), F.col("package_id").alias("id"), F.to_json(payload).alias("payload"),
        F.lit(run_id).alias("run_id"))


SITE_TEXTS = ["site_type", "location", "region", "place", "country"]
SITE_FIELDS = ["notes", *SITE_TEXTS, "latitude", "longitude"]


def complete_sites(sites: DataFrame, enriched: DataFrame) -> DataFrame:
    """Portal packages with what the enriched seed portal of the same ``host`` adds.

    Notes that the catalog has stay as they are; blank ones give way to the
    seed's ``description``.  Other blank texts become null."""
    def text(c: str):
        return F.when(~is_blank(F.col(c)), F.col(c))
    return sites.join(enriched, "host").select(
        "package_id", "name", "ord", F.coalesce(text("notes"), text("description")).alias("notes"),
        *[text(c).alias(c) for c in SITE_TEXTS], F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"))


def completion_patches(completed: DataFrame, before: DataFrame) -> DataFrame:
    """The fields of completed portals that the catalog record lacks, for packages with any.

    Fields other than notes are kept among the record's ``extras``."""
    old = before.select("package_id", F.col("notes").alias("old_notes"), "extras")

    def known(f: str):
        return F.exists(F.coalesce("extras", F.array()), lambda e: (e["key"] == f) & (e["value"] == F.col(f).cast("string")))
    news = [F.when(~F.col("notes").eqNullSafe(F.col("old_notes")), F.col("notes")).alias("notes"),
            *[F.when(~F.coalesce(known(f), F.lit(False)), F.col(f)).alias(f) for f in SITE_FIELDS[1:]]]
    return completed.join(old, "package_id", "left").select("package_id", *news).dropna("all", subset=SITE_FIELDS)


def set_featured_flags(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each featured-flag request and resolve it to a package."""
    flag = F.upper(trim_ws(F.col("is_featured")))
    u = F.regexp_replace(trim_ws(F.col("dataset_url")), "/+$", "")
    path = F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    n = F.size(segs)
    typ = F.when(n >= 2, F.element_at(segs, -2))
    name = F.when(n >= 2, F.element_at(segs, -1))
    ok_url = typ.isin("extension", "site") & F.col("dataset_url").isNotNull()
    req = requests.select("dataset_url", "is_featured",
                          flag.alias("_flag"), F.when(ok_url, typ).alias("_type"),
                          F.when(ok_url, name).alias("_name"))
    pk = (catalog.select(F.col("type").alias("_type"), F.col("name").alias("_name"),
                         F.col("package_id"), F.col("is_featured").alias("_old"), "ord")
          .groupBy("_type", "_name").agg(F.min_by(F.struct("package_id", "_old"), F.col("ord")).alias("p"))
          .select("_type", "_name", "p.*"))
    j = req.join(pk, ["_type", "_name"], "left")
    err = (F.when(~F.col("_flag").isin("TRUE", "FALSE") | F.col("_flag").isNull(), F.lit("bad_flag"))
           .when(F.col("_type").isNull(), F.lit("bad_url"))
           .when(F.col("package_id").isNull(), F.lit("not_found")))
    return j.select("dataset_url",
                    F.col("package_id"), F.col("_old").alias("old_value"),
                    F.when(err.isNull(), F.col("_flag")).alias("new_value"),
                    err.alias("error"))


def with_badge(text: Column, badge: str) -> Column:
    """``text`` with the badge before it, unless it already holds the badge."""
    return (F.when(F.coalesce(text.contains(badge), F.lit(False)), text)
            .when(is_blank(text), F.lit(badge))
            .otherwise(F.concat(F.lit(badge), F.lit("\n\n"), text)))


def prepend_badges(requests: DataFrame, catalog: DataFrame, badge: str) -> DataFrame:
    """Badge before ``detailed_info`` of requested packages, idempotently."""
    u = trim_ws(F.col("url"))
    u2 = F.regexp_replace(F.regexp_replace(u, r"[?#].*$", ""), "/+$", "")
    name = F.when(u2.contains("/"), F.substring_index(u2, "/", -1)).otherwise(u2)
    names = requests.where(~is_blank(F.col("url"))).select(name.alias("name")).distinct()
    pk = catalog.select("package_id", "name", "detailed_info")
    j = pk.join(names, "name", "left_semi")
    old = F.col("detailed_info")
    new = with_badge(old, badge)
    return j.select("package_id", "name", new.alias("new_detailed_info"),
                    (~new.eqNullSafe(old)).alias("changed"))


def badge_outcomes(requests: DataFrame, badged: DataFrame) -> DataFrame:
    """Updated, skipped and failed names of one badge run."""
    u = trim_ws(F.col("url"))
    u2 = F.regexp_replace(F.regexp_replace(u, r"[?#].*$", ""), "/+$", "")
    name = F.when(u2.contains("/"), F.substring_index(u2, "/", -1)).otherwise(u2)
    names = requests.where(~is_blank(F.col("url"))).select(name.alias("name")).distinct()
    j = names.join(badged.select("name", "changed"), "name", "left")
    outcome = (F.when(F.col("changed").isNull(), F.lit("failed"))
               .when(F.col("changed"), F.lit("updated")).otherwise(F.lit("skipped")))
    return j.select("name", outcome.alias("outcome"))


def featured_outbox(flags: DataFrame, run_id: str) -> DataFrame:
    """One outbox row per valid featured-flag request."""
    ok = flags.where(F.col("error").isNull())
    return ok.select(F.lit("package_patch").alias("action"), F.col("package_id").alias("id"),
                     F.to_json(F.struct(F.col("package_id").alias("id"),
                                        F.col("new_value").alias("is_featured"))).alias("payload"),
                     F.lit(run_id).alias("run_id"))


def badge_outbox(badged: DataFrame, run_id: str) -> DataFrame:
    """One outbox row per package whose text the badge changed."""
    return badged.where(F.col("changed")).select(
        F.lit("package_patch").alias("action"), F.col("package_id").alias("id"),
        F.to_json(F.struct(F.col("package_id").alias("id"),
                           F.col("new_detailed_info").alias("detailed_info"))).alias("payload"),
        F.lit(run_id).alias("run_id"))


def resolve_package_refs(catalog: DataFrame, refs: str) -> DataFrame:
    """Resolve ``all`` or a comma-separated list of names or catalog URLs."""
    spark = catalog.sparkSession
    if refs.strip() == "all":
        return catalog.select(F.col("name").alias("ref"), "name", "package_id", F.lit(True).alias("found"))
    items = sorted({r.strip() for r in refs.split(",") if r.strip()})
    req = spark.createDataFrame([(r,) for r in items], "ref string")
    stripped = F.regexp_replace(F.col("ref"), "/+$", "")
    has = stripped.rlike(r"/(?:extension|site)/")
    name = F.when(has, F.regexp_extract(stripped, r".*/(?:extension|site)/(.*)$", 1)).otherwise(F.col("ref"))
    req = req.withColumn("name", name)
    pk = catalog.groupBy("name").agg(F.min_by("package_id", "ord").alias("package_id"))
    j = req.join(pk, "name", "left")
    return j.select("ref", "name", "package_id", F.col("package_id").isNotNull().alias("found"))


def find_history_resources(catalog: DataFrame, wanted: str) -> DataFrame:
    """Per package the first resource whose name starts with ``wanted``, else whose
    name equals it, else whose id equals it."""
    res = F.coalesce(F.col("resources"), F.array())
    pick = F.coalesce(
        F.get(F.filter(res, lambda r: F.startswith(r["name"], F.lit(wanted))), 0),
        F.get(F.filter(res, lambda r: r["name"] == F.lit(wanted)), 0),
        F.get(F.filter(res, lambda r: r["id"] == F.lit(wanted)), 0))
    return (catalog.select("package_id", pick.alias("r")).where(F.col("r").isNotNull())
            .select("package_id", F.col("r.id").alias("resource_id"),
                    F.col("r.name").alias("resource_name"), F.col("r.datastore_active").alias("datastore_active")))


def catalog_slugs(requests: DataFrame) -> DataFrame:
    """Package type and name out of catalog page addresses, four ways."""
    u = F.regexp_replace(trim_ws(F.col("dataset_url")), "/+$", "")
    path = F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    n = F.size(segs)
    typ = F.when(n >= 2, F.element_at(segs, -2))
    ok = typ.isin("extension", "site") & F.col("dataset_url").isNotNull()
    after = F.when(u.contains("/extension/"), F.substring_index(u, "/extension/", -1))
    last = F.when(u.contains("/"), F.element_at(F.split(path, "/"), -1)).otherwise(u)
    return requests.select(
        "dataset_url", F.when(ok, typ).alias("slug_type"),
        F.when(ok, F.element_at(segs, -1)).alias("slug_name"),
        after.alias("after_extension"), last.alias("last_segment"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("bad_url")).alias("error"))


__all__ = ["patch_extension_catalog", "patch_site_catalog", "apply_patches", "outbox",
           "set_featured_flags", "prepend_badges", "resolve_package_refs",
           "find_history_resources", "catalog_slugs", "unmatched_metrics",
           "featured_outbox", "badge_outbox", "badge_outcomes"]
