"""Manifest sync: overlay each extension's repository manifest on its record.

Candidates are planned with built-in expressions, answers are chosen with a
first-by-order aggregate, and only the YAML parse runs in Python (an Arrow
batched UDF over manifest rows with status 200).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.answers import first_by
from portolan.functions.urls import trim_ws
from portolan.operators.discover import catalog_packages
from portolan.sources.manifests import LIST_FIELDS, SCALAR_FIELDS, parsed_manifest

DEFAULT_MANIFEST_FILE = "catalog_manifest.yaml"
BRANCHES = ["main", "master"]
RAW_BASE = "https://raw.githubusercontent.com"


def _two_segments(url: Column) -> tuple[Column, Column]:
    u = F.regexp_replace(url, "/+$", "")
    has_scheme = u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    path = F.when(has_scheme, F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
                  ).otherwise(F.regexp_extract(u, r"^([^?#]*)", 1))
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.get(segs, 0), F.get(segs, 1)


def plan_manifest_requests(packages: DataFrame, file_name: str = DEFAULT_MANIFEST_FILE) -> DataFrame:
    """Ranked raw manifest addresses (main, then master) per extension package."""
    ext = catalog_packages(packages, "extension", columns=["url"]).where(F.col("url").contains("github.com"))
    a, b = _two_segments(F.col("url"))
    plans = F.array(*[F.struct(F.lit(i).alias("rank"), F.concat_ws(
        "/", F.lit(RAW_BASE), F.col("_a"), F.col("_b"), F.lit(br), F.lit(file_name)).alias("url"))
        for i, br in enumerate(BRANCHES)])
    return (ext.withColumn("_a", a).withColumn("_b", b)
            .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
            .select("package_id", F.explode(plans).alias("p"))
            .select("package_id", F.col("p.rank").cast("int").alias("rank"), F.col("p.url").alias("url")))


def _parsed_rows(responses: DataFrame) -> DataFrame:
    rows = responses.where((F.col("endpoint") == "manifest") & (F.col("status") == 200))
    return rows.withColumn("m", parsed_manifest(F.col("body"))).where(F.col("m.ok"))


def parse_manifests(responses: DataFrame) -> DataFrame:
    """Per key, the first branch (by rank, attempt) that answered with valid YAML."""
    keys = responses.where(F.col("endpoint") == "manifest").select("key").distinct()
    win = first_by(_parsed_rows(responses), ["key"],
                   [F.col("rank"), F.col("attempt"), F.col("fetched_at"), F.xxhash64("body")],
                   {"m": F.col("m")})
    j = keys.join(win, "key", "left")
    mapping = F.coalesce(F.col("m.is_mapping"), F.lit(False))
    fields = ["title", "notes", "publisher", "extension_type", "license", "contact_email",
              "tags", "ckan_version"]
    return j.select("key", mapping.alias("has_manifest"),
                    *[F.when(mapping, F.col(f"m.{f}")).alias(f) for f in fields])


def _clean_list(c: Column) -> Column:
    return F.filter(F.transform(c, lambda x: trim_ws(x)), lambda x: x.isNotNull() & (x != ""))


def sync_manifests(packages: DataFrame, responses: DataFrame,
                   file_name: str = DEFAULT_MANIFEST_FILE, refs: str = "all") -> DataFrame:
    """Per selected extension package: outcome (updated, no_repository,
    no_manifest, or not_found for an unknown reference) and a JSON patch of
    the manifest fields that override the record.  ``refs`` is ``all`` or a
    comma list of package names or catalog URLs."""
    ext = catalog_packages(packages, "extension", columns=["name"])
    missing = None
    if refs.strip() != "all":
        from portolan.operators.catalog import resolve_package_refs
        resolved = resolve_package_refs(ext, refs)
        ext = ext.join(resolved.where(F.col("found")).select("package_id"), "package_id", "left_semi")
        missing = resolved.where(~F.col("found")).select(
            F.lit(None).cast("string").alias("package_id"), "name",
            F.lit("not_found").alias("outcome"), F.lit(None).cast("string").alias("patch"))
    plans = plan_manifest_requests(packages, file_name).join(ext.select("package_id"), "package_id",
                                                             "left_semi")
    answers = _parsed_rows(responses).select("url", "rank", "attempt", "fetched_at", "body", "m")
    cand = plans.join(answers.withColumnRenamed("rank", "_arank"), "url", "inner")
    win = first_by(cand, ["package_id"],
                   [F.col("rank"), F.col("attempt"), F.col("fetched_at"), F.xxhash64("body")],
                   {"m": F.col("m")})
    planned = plans.select("package_id").distinct().withColumn("_planned", F.lit(True))
    j = ext.select("package_id", "name").join(planned, "package_id", "left").join(win, "package_id", "left")
    mapping = F.coalesce(F.col("m.is_mapping"), F.lit(False))
    scalars = [F.when(trim_ws(F.col(f"m.{f}")) != "", trim_ws(F.col(f"m.{f}"))).alias(f)
               for f in SCALAR_FIELDS]
    tags = _clean_list(F.col("m.tags"))
    vers = _clean_list(F.col("m.ckan_version"))
    tag_structs = F.when(F.size(tags) > 0, F.transform(tags, lambda t: F.struct(t.alias("name"))))
    patch_struct = F.struct(*scalars, tag_structs.alias("tags"),
                            F.when(F.size(vers) > 0, vers).alias("ckan_version"))
    patch = F.to_json(patch_struct)
    outcome = (F.when(F.col("_planned").isNull(), F.lit("no_repository"))
               .when(~mapping, F.lit("no_manifest")).otherwise(F.lit("updated")))
    out = j.select("package_id", "name", outcome.alias("outcome"),
                   F.when(mapping & (patch != "{}"), patch).alias("patch"))
    return out if missing is None else out.unionByName(missing)


PATCH_SCHEMA = ("struct<" + ",".join(f"{f}:string" for f in SCALAR_FIELDS)
                + ",tags:array<struct<name:string>>,ckan_version:array<string>>")


def manifest_outbox(synced: DataFrame, run_id: str) -> DataFrame:
    """One outbox row per updated package: its id and only the manifest fields."""
    upd = synced.where((F.col("outcome") == "updated") & F.col("patch").isNotNull())
    fields = F.from_json("patch", PATCH_SCHEMA)
    payload = F.to_json(F.struct(F.col("package_id").alias("id"),
                                 *[fields[f].alias(f) for f in SCALAR_FIELDS + LIST_FIELDS]))
    return upd.select(F.lit("package_patch").alias("action"), F.col("package_id").alias("id"),
                      payload.alias("payload"), F.lit(run_id).alias("run_id"))


def chosen_packages(refs: DataFrame, packages: DataFrame) -> DataFrame:
    """(``ref``, ``package_id``) for each distinct reference; a null id when no public extension has that name.

    A reference that starts with ``http`` names the last segment of its path,
    any other is the name itself.  Blank references are dropped."""
    ref = trim_ws(F.col("ref"))
    path = F.regexp_extract("ref", r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    name = F.when(F.col("ref").startswith("http"),
                  F.substring_index(F.regexp_replace(path, "/+$", ""), "/", -1)).otherwise(F.col("ref"))
    wanted = refs.select(ref.alias("ref")).where(F.col("ref") != "").distinct().select("ref", name.alias("name"))
    named = (catalog_packages(packages, "extension", columns=["name"]).groupBy("name")
             .agg(F.min_by("package_id", "ord").alias("package_id")))
    return wanted.join(named, "name", "left").select("ref", "package_id")


def patches_by_reference(chosen: DataFrame, synced: DataFrame) -> DataFrame:
    """The outcome of each chosen reference and the fields that its package's manifest sets."""
    patch = F.from_json("patch", PATCH_SCHEMA)
    return (chosen.join(synced.select("package_id", "outcome", patch.alias("p")), "package_id", "left").select(
        "ref", "package_id", F.coalesce("outcome", F.lit("not_found")).alias("outcome"),
        *[F.col("p")[f].alias(f) for f in SCALAR_FIELDS], F.col("p.tags.name").alias("tags"),
        F.col("p.ckan_version").alias("ckan_version")))


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per outcome: rows, share of all rows and the sorted package names."""
    n = outcomes.agg(F.count(F.lit(1)).alias("_total"))
    per = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"),
                                          F.array_sort(F.collect_list("name")).alias("names"))
    return per.crossJoin(n).select("outcome", "n", (F.col("n") / F.col("_total")).alias("share"), "names")


__all__ = ["plan_manifest_requests", "parse_manifests", "sync_manifests", "outcome_summary",
           "manifest_outbox"]
