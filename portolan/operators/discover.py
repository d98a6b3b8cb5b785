"""Catalog discovery: packages -> repository and portal address tables.

The landed search results may repeat a package (a page landed twice, or a
package shown again at a later position).  ``catalog_packages`` keeps each
package once, from its lowest scan position, with a partial-then-final
``min_by`` aggregate, so no package's copies have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from portolan.functions import vocab
from portolan.functions.urls import clean_url, repo_full_name, repo_link, trim_ws


def catalog_packages(packages: DataFrame, ptype: str | None = None,
                     public_only: bool = True, columns: list[str] | None = None) -> DataFrame:
    """One row per package_id, taken from its row of lowest ``ord``.

    ``columns`` names the fields the caller needs (``ord`` is always kept);
    only those are carried through the aggregate, so the scan reads only them."""
    df = packages
    if ptype is not None:
        df = df.where(F.col("type") == ptype)
    if public_only:
        df = df.where(F.col("private") == F.lit(False))
    if columns is None:
        cols = [c for c in df.columns if c != "package_id"]
    else:
        cols = list(dict.fromkeys([c for c in columns if c != "package_id"] + ["ord"]))
    return (df.groupBy("package_id")
            .agg(F.min_by(F.struct(*cols), F.col("ord")).alias("_p"))
            .select("package_id", "_p.*"))


def observed_scan(packages: DataFrame, ptype: str) -> tuple[DataFrame, Observation]:
    """Public packages of one type, each from its row of lowest ``ord``, and counts taken on the way.

    ``scan_counts`` reads the counts after the first action on the rows, so
    telling whether the scan is complete needs no scan of its own."""
    seen = Observation()
    fields = F.struct(*[c for c in packages.columns if c != "package_id"])
    public = F.when(F.col("private") == F.lit(False), F.col("ord"))
    every = (packages.where(F.col("type") == ptype).groupBy("package_id")
             .agg(F.min_by(fields, public).alias("_p"), F.max(F.struct("ord", "page_count")).alias("_last"))
             .observe(seen, F.count("package_id").alias("packages"), F.max("_last").alias("last")))
    return every.where(F.col("_p").isNotNull()).select("package_id", "_p.*"), seen


def scan_counts(seen: Observation) -> dict[str, int]:
    """Packages seen, the total that the end of the scan reported, and how many are missing."""
    counts = seen.get
    reported = (counts["last"]["page_count"] if counts["last"] else None) or 0
    return {"packages": counts["packages"], "reported": reported, "missing": max(reported - counts["packages"], 0)}


def check_catalog_scan(packages: DataFrame) -> DataFrame:
    """Per type: positions and packages that the scan landed, against the total its last page reported.

    Private packages count, pages that landed twice and packages shown again don't."""
    missing = F.greatest(F.col("reported") - F.col("packages"), F.lit(0))
    return (packages.groupBy("type").agg(
        F.countDistinct("ord").alias("positions"), F.countDistinct("package_id").alias("packages"),
        F.max_by("page_count", "ord").alias("reported"))
        .withColumn("missing", missing).withColumn("complete", F.col("missing") == 0))


def _first_non_null(arr: Column) -> Column:
    return F.get(F.filter(arr, lambda x: x.isNotNull()), 0)


def discover_extension_repos(packages: DataFrame,
                             base: str = vocab.DEFAULT_CATALOG_BASE) -> DataFrame:
    """Each public extension's repository link and catalog page address."""
    ext = catalog_packages(packages, "extension", columns=["name", "url", "notes", "extras", "resources"])
    extras_text = F.array_join(F.transform(F.coalesce("extras", F.array()),
                                           lambda e: e["value"]), " ")
    from_resources = _first_non_null(F.transform(F.coalesce("resources", F.array()),
                                                 lambda r: repo_link(r["url"])))
    github = F.coalesce(repo_link("url"), repo_link("notes"), repo_link(extras_text),
                        from_resources)
    return ext.select(
        "package_id", "name",
        F.concat(F.lit(base.rstrip("/") + "/extension/"), F.col("name")).alias("catalog_url"),
        github.alias("github_url"), "ord")


def repo_keys(repos: DataFrame) -> DataFrame:
    """Distinct ``owner/repo`` keys of the discovered repository links."""
    return (repos.where(F.col("github_url").isNotNull())
            .select(repo_full_name("github_url").alias("repo_key")).distinct())


# Characters besides white space that end a link in free text, and those that
# belong to the sentence when a link ends in them.
LINK_DELIMITERS = '<>"{}|\\^`[]'
SENTENCE_END = ".,;!?"


def links_in_text(c) -> Column:
    """All http and https links of a free text, in order."""
    ends = "".join("\\" + x for x in LINK_DELIMITERS)
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit("(?i)https?://[^\\s" + ends + "]+"), 0)
    return F.transform(found, lambda u: F.rtrim(u, F.lit(SENTENCE_END)))


def _no_file_ext(c: Column) -> Column:
    low = F.lower(c)
    cond = None
    for ext in vocab.FILE_EXTENSIONS:
        hit = low.contains(ext)
        cond = hit if cond is None else (cond | hit)
    return ~cond


def discover_site_urls(packages: DataFrame) -> DataFrame:
    """The visit address of each public portal package; packages with none are left out.

    The address is computed before the per-package aggregate and packages
    without one are dropped after it; a filter on the computed address would
    be pushed below its projection and evaluate the candidate search twice."""
    res = _first_non_null(F.transform(F.coalesce("resources", F.array()), lambda r: F.when(
        clean_url(r["url"]).isNotNull() & _no_file_ext(clean_url(r["url"])), clean_url(r["url"]))))
    extra = _first_non_null(F.transform(F.coalesce("extras", F.array()), lambda e: F.when(
        F.lower(e["key"]).isin(*vocab.WEBSITE_KEYS), clean_url(e["value"]))))
    links = links_in_text(F.col("notes"))
    note = _first_non_null(F.transform(links, lambda u: F.when(
        clean_url(u).isNotNull() & _no_file_ext(clean_url(u)), clean_url(u))))
    url = F.coalesce(clean_url("url"), res, extra, note)
    sites = packages.where((F.col("type") == "site") & (F.col("private") == F.lit(False)))
    firsts = (sites.select("package_id", "name", "ord", url.alias("site_url"))
              .groupBy("package_id")
              .agg(F.min_by(F.struct("name", "site_url", "ord"), F.col("ord")).alias("_p")))
    return (firsts.where(F.col("_p.site_url").isNotNull())
            .select("package_id", F.col("_p.name").alias("name"), F.col("_p.site_url").alias("url"),
                    F.col("_p.ord").alias("ord")))


def portal_host(c) -> Column:
    """The host of an address with or without a scheme, lower-cased, port and ``www.`` kept."""
    text = trim_ws(c)
    after = F.when(text.contains("://"), F.regexp_extract(text, r"(?s)^.*?://(.*)$", 1)).otherwise(text)
    return F.lower(F.regexp_extract(after, r"^([^/?#]*)", 1))


def new_hosts(seeds: DataFrame, sites: DataFrame) -> DataFrame:
    """(``host``, ``ord``, ``url``) of the first seed of each host that no catalog portal has."""
    known = sites.select(portal_host("url").alias("host")).distinct()
    firsts = (seeds.select(portal_host("url").alias("host"), "ord", "url").groupBy("host")
              .agg(F.min_by("url", "ord").alias("url"), F.min("ord").alias("ord")))
    return firsts.where(F.col("host") != "").join(known, "host", "left_anti").select("host", "ord", "url")


def url_coverage(packages: DataFrame) -> DataFrame:
    """Packages, packages with a link, and the percentage, for extensions and sites."""
    repos = discover_extension_repos(packages).agg(
        F.count(F.lit(1)).alias("packages"), F.count("github_url").alias("with_url")
    ).withColumn("type", F.lit("extension"))
    n_sites = catalog_packages(packages, "site", columns=[]).agg(F.count(F.lit(1)).alias("packages"))
    n_urls = discover_site_urls(packages).agg(F.count(F.lit(1)).alias("with_url"))
    sites = n_sites.crossJoin(n_urls).withColumn("type", F.lit("site"))
    both = repos.select("type", "packages", "with_url").unionByName(
        sites.select("type", "packages", "with_url"))
    return both.withColumn("pct", F.try_divide(F.col("with_url") * F.lit(100.0),
                                               F.col("packages")).cast("double"))


def catalog_counts(packages: DataFrame) -> DataFrame:
    """Distinct public packages per type."""
    return (packages.where(F.col("private") == F.lit(False))
            .groupBy("type").agg(F.countDistinct("package_id").alias("n")))


def shared_repositories(repos: DataFrame) -> DataFrame:
    """Repository links carried by two or more packages; the highest-ord one gets patched."""
    return (repos.where(F.col("github_url").isNotNull())
            .groupBy("github_url")
            .agg(F.count(F.lit(1)).alias("n_packages"),
                 F.array_sort(F.collect_list("name")).alias("names"),
                 F.max_by("name", "ord").alias("patched_name"))
            .where(F.col("n_packages") >= 2))
